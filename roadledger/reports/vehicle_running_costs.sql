WITH bills AS (
    SELECT plate, count(*) AS jobs, sum(job_cost) AS cost FROM stored_maintenance GROUP BY ALL
), downtime AS (
    SELECT plate, count(DISTINCT today) AS lost FROM (
        SELECT plate, start_date + unnest(range(end_date - start_date + 1))::INTEGER AS today
        FROM stored_maintenance WHERE start_date <= end_date
    ) GROUP BY ALL
), distances AS (
    SELECT plate, sum(km) AS km FROM stored_trips JOIN drivers USING (tax_code) GROUP BY ALL
)
SELECT plate, coalesce(jobs, 0) AS n_jobs, coalesce(cost, 0)::BIGINT AS repair_cost,
       coalesce(lost, 0) AS down_days, coalesce(km, 0)::BIGINT AS total_km,
       CASE WHEN km > 0 THEN repair_cost / km END AS cost_per_km
FROM stored_vehicles
LEFT JOIN bills USING (plate) LEFT JOIN downtime USING (plate) LEFT JOIN distances USING (plate)
