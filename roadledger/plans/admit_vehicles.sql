WITH screened AS (
    SELECT *, (regexp_full_match(plate, '[A-Z]{2}\d{3}[A-Z]{2}') AND purchase_cost IS NOT NULL
               AND lower(make) IN ('mercedes', 'iveco', 'scania', 'daf')
               AND max_load = MAP {'furgone': 100, 'motrice': 200, 'bilico': 450,
                                   'autotreno': 700}[lower(vehicle_type)]) IS TRUE AS sound
    FROM vehicles_records
)
SELECT seq, CASE WHEN NOT sound THEN 'INVALID'
                 WHEN seq > min(seq) OVER (PARTITION BY sound, plate) THEN 'DUPLICATE'
                 ELSE 'ACCEPTED' END AS status
FROM screened
