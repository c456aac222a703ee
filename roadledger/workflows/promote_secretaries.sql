WITH newest AS (
    SELECT depot_id, first_name, last_name, tax_code, contract_id,
           (lower(job_role) = 'segretario'
            AND contract_type IN ('Indeterminato', 'Determinato')) IS TRUE AS eligible
    FROM staff JOIN stored_contracts USING (tax_code)
    WHERE start_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY depot_id, first_name, last_name
                               ORDER BY start_ts DESC, contract_id DESC) = 1
)
SELECT seq, CASE WHEN contract_id IS NULL THEN 'NOT_FOUND'
                 WHEN NOT eligible THEN 'INELIGIBLE'
                 WHEN seq > min(seq) OVER (PARTITION BY newest.tax_code) THEN 'CONFLICT'
                 ELSE 'PROMOTED' END AS status, newest.tax_code, contract_id
FROM requests_records LEFT JOIN newest USING (depot_id, first_name, last_name)
WHERE kind = 'promote'
