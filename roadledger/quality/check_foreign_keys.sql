SELECT 'employees' AS table_name, seq, 'offices' AS parent
FROM employees_records ANTI JOIN offices ON site_id = office_id WHERE office_id IS NOT NULL
UNION ALL SELECT 'employees', seq, 'vehicles'
FROM employees_records ANTI JOIN stored_vehicles USING (plate) WHERE plate IS NOT NULL
UNION ALL SELECT 'contracts', seq, 'employees'
FROM contracts_records ANTI JOIN stored_employees USING (tax_code) WHERE tax_code IS NOT NULL
UNION ALL SELECT 'leaves', seq, 'employees'
FROM leaves_records ANTI JOIN stored_employees USING (tax_code) WHERE tax_code IS NOT NULL
UNION ALL SELECT 'payslips', seq, 'contracts'
FROM payslips_records ANTI JOIN stored_contracts USING (contract_id) WHERE contract_id IS NOT NULL
UNION ALL SELECT 'attendance', seq, 'staff'
FROM attendance_records ANTI JOIN staff USING (tax_code) WHERE tax_code IS NOT NULL
UNION ALL SELECT 'maintenance', seq, 'vehicles'
FROM maintenance_records ANTI JOIN stored_vehicles USING (plate) WHERE plate IS NOT NULL
UNION ALL SELECT 'maintenance', seq, 'workshops'
FROM maintenance_records ANTI JOIN workshops ON site_id = workshop_vat
WHERE workshop_vat IS NOT NULL
UNION ALL SELECT 'trips', seq, 'drivers'
FROM trips_records ANTI JOIN drivers USING (tax_code) WHERE tax_code IS NOT NULL
UNION ALL SELECT 'trips', seq, 'suppliers'
FROM trips_records ANTI JOIN suppliers ON site_id = supplier_vat WHERE supplier_vat IS NOT NULL
UNION ALL SELECT 'shipments', seq, 'trips'
FROM shipments_records ANTI JOIN stored_trips USING (depart_ts, tax_code)
WHERE depart_ts IS NOT NULL AND tax_code IS NOT NULL
UNION ALL SELECT 'shipments', seq, 'consignees'
FROM shipments_records ANTI JOIN consignees ON site_id = consignee_vat
WHERE consignee_vat IS NOT NULL
UNION ALL SELECT 'lots', seq, 'shipments'
FROM lots_records ANTI JOIN stored_shipments USING (tracking_id) WHERE tracking_id IS NOT NULL
