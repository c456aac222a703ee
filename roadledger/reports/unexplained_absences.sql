WITH calendar AS (
    SELECT tax_code,
           min(work_date) + unnest(range(max(work_date) - min(work_date) + 1))::INTEGER AS today
    FROM stored_attendance SEMI JOIN staff USING (tax_code)
    GROUP BY tax_code
), working_days AS (
    SELECT *, row_number() OVER (PARTITION BY tax_code ORDER BY today) AS nth
    FROM calendar WHERE isodow(today) <= 5
), absent AS (
    SELECT d.*, nth - row_number() OVER (PARTITION BY d.tax_code ORDER BY today) AS run
    FROM working_days d
    ANTI JOIN stored_attendance a ON a.tax_code = d.tax_code AND work_date = today
    ANTI JOIN stored_leaves l ON l.tax_code = d.tax_code AND today BETWEEN start_date AND end_date
)
SELECT tax_code, min(today) AS first_day, max(today) AS last_day, count(*)::INTEGER AS n_days
FROM absent
GROUP BY tax_code, run
