SELECT * FROM (
    SELECT 'employees' AS table_name, seq, 'tax_code' AS column_name, tax_code AS bad_value
    FROM employees_records
    UNION ALL SELECT 'contracts', seq, 'tax_code', tax_code FROM contracts_records
    UNION ALL SELECT 'attendance', seq, 'tax_code', tax_code FROM attendance_records
    UNION ALL SELECT 'trips', seq, 'tax_code', tax_code FROM trips_records
    UNION ALL SELECT 'vehicles', seq, 'plate', plate FROM vehicles_records
    UNION ALL SELECT 'maintenance', seq, 'plate', plate FROM maintenance_records
    UNION ALL SELECT 'employees', seq, 'plate', plate FROM employees_records
    UNION ALL SELECT 'contracts', seq, 'contract_id', contract_id FROM contracts_records
    UNION ALL SELECT 'payslips', seq, 'contract_id', contract_id FROM payslips_records
    UNION ALL SELECT 'employees', seq, 'licence_no', licence_no FROM employees_records
    UNION ALL SELECT 'lots', seq, 'waybill_id', waybill_id FROM lots_records
    UNION ALL SELECT 'sites', seq, 'email', email FROM sites_records WHERE kind = 'consignee'
)
WHERE NOT CASE column_name
    WHEN 'tax_code' THEN regexp_matches(bad_value, '[A-Z]{6}\d\d[A-Z]\d\d[A-Z]\d{3}[A-Z]')
    WHEN 'plate' THEN regexp_matches(bad_value, '[A-Z]{2}\d{3}[A-Z]{2}')
    WHEN 'contract_id' THEN regexp_matches(bad_value, '[A-Z]{3}\d{7}')
    WHEN 'licence_no' THEN regexp_matches(bad_value, '[A-Z]{2}\d{7}[A-Z]')
    WHEN 'waybill_id' THEN regexp_matches(bad_value, '[A-Z]{4}\d{6}')
    ELSE regexp_full_match(bad_value, '[\pL\p{Nd}_].*@[\pL\p{Nd}_].*')
END
