SELECT tax_code, office_id, capacity FROM staff JOIN offices ON site_id = office_id
