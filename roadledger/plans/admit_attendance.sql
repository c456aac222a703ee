WITH screened AS (
    SELECT *, CASE WHEN (regexp_full_match(tax_code, '[A-Z]{6}\d\d[A-Z]\d\d[A-Z]\d{3}[A-Z]')
                         AND work_date > DATE '1990-01-01') IS NOT TRUE THEN 'INVALID'
                   WHEN tax_code NOT IN (SELECT tax_code FROM staff) THEN 'ORPHAN' END AS fault,
           EXISTS (SELECT 1 FROM stored_leaves l WHERE l.tax_code = a.tax_code
                   AND a.work_date BETWEEN l.start_date AND l.end_date) AS on_leave
    FROM attendance_records a
), present AS (
    SELECT *, coalesce(fault, CASE WHEN on_leave AND seq > min(seq) OVER person
                                   THEN 'ON_LEAVE' END) AS refusal
    FROM screened
    WINDOW person AS (PARTITION BY fault, tax_code)
)
SELECT seq, coalesce(refusal, if(seq > min(seq) OVER (PARTITION BY refusal, work_date, tax_code),
                                 'DUPLICATE', 'ACCEPTED')) AS status
FROM present
