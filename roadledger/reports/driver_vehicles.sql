SELECT tax_code, licence_no, plate FROM drivers SEMI JOIN stored_vehicles USING (plate)
