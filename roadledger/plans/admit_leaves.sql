WITH screened AS (
    SELECT l.*,
           CASE WHEN start_date IS NULL OR l.tax_code IS NULL OR end_date IS NULL
                  OR length(l.tax_code) > 16 OR length(leave_type) > 30 THEN 'INVALID'
                WHEN e.seq IS NULL THEN 'ORPHAN'
                WHEN NOT e.is_staff THEN 'NOT_STAFF' END AS fault,
           (SELECT count(*) FROM staff s WHERE s.office_id = e.office_id AND s.seq != e.seq) AS n
    FROM leaves_records l LEFT JOIN stored_employees e ON e.tax_code = l.tax_code
), covered AS (
    SELECT *, coalesce(fault, CASE WHEN n > 2 THEN 'NO_COVER' END) AS refusal FROM screened
)
SELECT seq, CASE WHEN fault IS NULL THEN n END AS colleagues,
       coalesce(refusal, if(seq > min(seq) OVER (PARTITION BY refusal, start_date, tax_code),
                            'DUPLICATE', 'ACCEPTED')) AS status
FROM covered
