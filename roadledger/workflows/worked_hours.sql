SELECT r.seq, if(count(work_date) = 0, 'NOT_FOUND', 'FOUND') AS status, count(work_date) AS n_days,
       sum(paid_hours)::BIGINT AS hours
FROM requests_records r
LEFT JOIN staff s USING (depot_id, first_name, last_name)
LEFT JOIN stored_attendance a ON a.tax_code = s.tax_code
WHERE kind = 'count_hours'
GROUP BY r.seq
