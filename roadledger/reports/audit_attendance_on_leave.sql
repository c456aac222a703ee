SELECT tax_code, work_date, count(*) AS n_leaves, min(start_date) AS leave_start
FROM stored_attendance JOIN stored_leaves USING (tax_code)
WHERE work_date BETWEEN start_date AND end_date
GROUP BY ALL
