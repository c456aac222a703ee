SELECT tax_code, plate, lower(v.vehicle_type) AS vehicle_type,
       upper(d.licence_class) AS licence_class, count(depart_ts) AS n_trips,
       coalesce(sum(km), 0)::BIGINT AS total_km
FROM drivers d JOIN stored_vehicles v USING (plate) LEFT JOIN stored_trips USING (tax_code)
WHERE CASE lower(v.vehicle_type) WHEN 'motrice' THEN upper(d.licence_class) = 'B1'
                                 WHEN 'bilico' THEN upper(d.licence_class) IN ('B1', 'C1')
                                 WHEN 'autotreno' THEN upper(d.licence_class) != 'CE' END
GROUP BY ALL
