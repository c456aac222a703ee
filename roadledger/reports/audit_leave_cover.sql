WITH days_off AS (
    SELECT office_id, tax_code,
           start_date + unnest(range(end_date - start_date + 1))::INTEGER AS today
    FROM stored_leaves JOIN staff USING (tax_code)
    WHERE start_date <= end_date
), daily AS (
    SELECT office_id, today, count(DISTINCT tax_code) AS n_away FROM days_off GROUP BY ALL
)
SELECT office_id, headcount, max(n_away) AS peak_away,
       count(*) FILTER (n_away > 2) AS days_over_limit,
       count(*) FILTER (n_away = headcount) AS days_deserted
FROM daily JOIN (SELECT office_id, count(*) AS headcount FROM staff GROUP BY ALL) USING (office_id)
GROUP BY ALL
