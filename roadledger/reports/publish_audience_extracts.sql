SELECT unnest(['director', 'manager'] || others) AS audience, report, n_rows
FROM (
    SELECT 'office_roster' AS report, ['clerk'] AS others, count(*) AS n_rows
    FROM staff SEMI JOIN offices ON site_id = office_id
    UNION ALL SELECT 'office_headcount', ['clerk'], count(DISTINCT office_id)
    FROM staff SEMI JOIN offices ON site_id = office_id
    UNION ALL SELECT 'driver_vehicles', ['driver'], count(*)
    FROM drivers SEMI JOIN stored_vehicles USING (plate)
    UNION ALL SELECT 'available_vehicles', [], count(*)
    FROM stored_vehicles ANTI JOIN drivers USING (plate)
    UNION ALL SELECT 'trip_history', ['driver'], count(*)
    FROM stored_shipments SEMI JOIN stored_trips USING (depart_ts, tax_code)
)
