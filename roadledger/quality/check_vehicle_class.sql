WITH classes (kind, most) AS (
    VALUES ('furgone', 100), ('motrice', 200), ('bilico', 450), ('autotreno', 700)
)
SELECT seq, plate, vehicle_type, max_load,
       (SELECT most FROM classes WHERE kind = lower(vehicle_type)) AS expected_load
FROM vehicles_records
WHERE NOT EXISTS (
    SELECT 1 FROM classes
    WHERE kind = coalesce(lower(vehicle_type), kind) AND most = coalesce(max_load, most)
)
