SELECT depart_ts, tax_code, floor(km / 300)::BIGINT AS est_stops,
       floor(km / 90)::BIGINT AS est_hours, depart_ts + to_hours(est_hours + 8) AS est_busy_until,
       stops - est_stops AS extra_stops, duration_h - est_hours AS extra_hours
FROM stored_trips
WHERE km IS NOT NULL
