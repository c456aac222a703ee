WITH daily AS (
    SELECT workshop_vat, today, count(*) AS n_open FROM (
        SELECT workshop_vat, start_date + unnest(range(end_date - start_date + 1))::INTEGER AS today
        FROM stored_maintenance WHERE start_date <= end_date AND workshop_vat IS NOT NULL
    ) GROUP BY ALL
)
SELECT workshop_vat, max(n_open) AS peak_jobs,
       first(today ORDER BY n_open DESC, today) AS peak_date,
       count(*) AS busy_days, count(*) FILTER (n_open > 3) AS days_over_limit
FROM daily
GROUP BY ALL
