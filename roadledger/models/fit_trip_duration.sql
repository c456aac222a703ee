WITH samples AS (
    SELECT lower(vehicle_type) AS vehicle_type, km, duration_h
    FROM stored_trips JOIN drivers USING (tax_code) JOIN stored_vehicles v USING (plate)
    WHERE km BETWEEN 1 AND 9999 AND duration_h >= 0
      AND lower(v.vehicle_type) IN ('furgone', 'motrice', 'bilico', 'autotreno')
), fitted AS (
    SELECT vehicle_type, count(*) AS n_trips, regr_intercept(duration_h, km) AS base_hours,
           regr_slope(duration_h, km) AS hours_per_km
    FROM samples GROUP BY vehicle_type HAVING count(DISTINCT km) > 1
)
SELECT fitted.*, sqrt(avg((duration_h - base_hours - hours_per_km * km) ** 2)) AS rmse,
       sqrt(avg((duration_h - km // 90) ** 2)) AS formula_rmse
FROM fitted JOIN samples USING (vehicle_type)
GROUP BY ALL
