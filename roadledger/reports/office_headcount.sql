SELECT office_id, count(*) AS headcount
FROM staff SEMI JOIN offices ON site_id = office_id
GROUP BY ALL
