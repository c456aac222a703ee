WITH asked AS (
    SELECT *, CASE set_column
        WHEN 'job_role'
        THEN lower(set_value) IN ('segretario', 'manager', 'analista', 'legale', 'direttore')
        WHEN 'office_id' THEN set_value IN (SELECT site_id FROM offices)
    END IS TRUE AS sound
    FROM requests_records WHERE kind = 'update' AND entity = 'staff'
)
SELECT s.tax_code,
       coalesce(arg_max(set_value, asked.seq) FILTER (sound AND set_column = 'office_id'),
                s.office_id) AS office_id,
       coalesce(arg_max(set_value, asked.seq) FILTER (sound AND set_column = 'job_role'),
                s.job_role) AS job_role,
       count(*) FILTER (sound) AS n_applied, count(*) FILTER (NOT sound) AS n_refused
FROM staff s LEFT JOIN asked ON row_key = s.tax_code
GROUP BY s.tax_code, s.office_id, s.job_role
