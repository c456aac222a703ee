SELECT contract_id, tax_code, (row_number() OVER career)::INTEGER AS contract_no, contract_type,
       lag(contract_type) OVER career AS previous_type, start_ts AS valid_from,
       lead(start_ts) OVER career AS valid_to, valid_to IS NULL AS is_current
FROM stored_contracts
WHERE tax_code IS NOT NULL AND start_ts IS NOT NULL
WINDOW career AS (PARTITION BY tax_code ORDER BY start_ts, contract_id)
