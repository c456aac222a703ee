WITH loaded AS (
    SELECT t.seq, depot_id, lower(vehicle_type) AS vehicle_type, max_load,
           date_trunc('month', depart_ts)::DATE AS trip_month, count(waybill_id) AS n_lots,
           coalesce(sum(weight), 0) AS carried
    FROM stored_trips t JOIN drivers USING (tax_code) JOIN stored_vehicles USING (plate)
    LEFT JOIN stored_shipments USING (depart_ts, tax_code) LEFT JOIN stored_lots USING (tracking_id)
    WHERE vehicle_type IS NOT NULL AND max_load > 0
    GROUP BY ALL
)
SELECT depot_id, vehicle_type, trip_month, count(*) AS n_trips,
       count(*) FILTER (n_lots = 0) AS n_empty, count(*) FILTER (carried >= max_load) AS n_full,
       median(carried / max_load) AS median_fill
FROM loaded
GROUP BY ALL
