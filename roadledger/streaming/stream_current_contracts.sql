SELECT tax_code, contract_id, contract_type, duration_years, start_ts
FROM stored_contracts
WHERE tax_code IS NOT NULL AND start_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tax_code ORDER BY start_ts DESC, contract_id DESC) = 1
