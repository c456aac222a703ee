SELECT seq, contract_id,
       CASE WHEN lower(contract_type) = 'indeterminato'
            THEN CASE WHEN duration_years IS NOT NULL THEN 'UNEXPECTED_DURATION' END
            WHEN lower(contract_type) IN ('determinato', 'part-time', 'apprendistato')
            THEN CASE WHEN duration_years IS NULL THEN 'MISSING_DURATION' END
            WHEN contract_type IS NOT NULL THEN 'UNKNOWN_TYPE' END AS reason
FROM contracts_records
WHERE reason IS NOT NULL
