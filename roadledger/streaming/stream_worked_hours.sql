SELECT tax_code, count(*) AS n_days,
       sum(paid_hours)::BIGINT AS hours,
       max(work_date) AS last_day
FROM stored_attendance SEMI JOIN staff USING (tax_code)
GROUP BY ALL
