SELECT waybill_id, depart_ts, tax_code, (sum(weight) OVER trip)::BIGINT AS running_load, max_load,
       (running_load >= max_load AND row_number() OVER trip > 1) IS TRUE AS overweight
FROM stored_lots lot
JOIN stored_shipments USING (tracking_id)
JOIN stored_trips USING (depart_ts, tax_code)
JOIN drivers USING (tax_code)
JOIN stored_vehicles USING (plate)
WHERE weight IS NOT NULL
WINDOW trip AS (PARTITION BY depart_ts, tax_code ORDER BY lot.seq)
