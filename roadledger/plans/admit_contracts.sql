WITH screened AS (
    SELECT *, CASE WHEN (regexp_full_match(contract_id, '[A-Z]{3}\d{7}')
                         AND regexp_full_match(tax_code, '[A-Z]{6}\d\d[A-Z]\d\d[A-Z]\d{3}[A-Z]')
                         AND start_ts >= TIMESTAMP '1990-01-02'
                         AND if(duration_years IS NULL, lower(contract_type) = 'indeterminato',
                                lower(contract_type)
                                IN ('determinato', 'part-time', 'apprendistato'))
                        ) IS NOT TRUE THEN 'INVALID'
                   WHEN tax_code NOT IN (SELECT tax_code FROM stored_employees) THEN 'ORPHAN'
              END AS fault
    FROM contracts_records
)
SELECT seq, coalesce(fault, if(seq > min(seq) OVER (PARTITION BY fault, contract_id),
                               'DUPLICATE', 'ACCEPTED')) AS status
FROM screened
