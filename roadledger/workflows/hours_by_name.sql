SELECT depot_id, first_name, last_name, count(*) AS n_days,
       sum(paid_hours)::BIGINT AS hours
FROM staff JOIN stored_attendance USING (tax_code)
GROUP BY ALL
