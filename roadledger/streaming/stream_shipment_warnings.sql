SELECT tracking_id, depart_ts, tax_code,
       row_number() OVER (PARTITION BY depart_ts, tax_code ORDER BY seq) AS trip_position
FROM stored_shipments
WHERE depart_ts IS NOT NULL AND tax_code IS NOT NULL
QUALIFY trip_position > 3
