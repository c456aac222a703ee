WITH records AS (
    SELECT 'employees' AS table_name, * FROM employees_records
    UNION ALL BY NAME SELECT 'sites' AS table_name, * FROM sites_records
    UNION ALL BY NAME SELECT 'vehicles' AS table_name, * FROM vehicles_records
    UNION ALL BY NAME SELECT 'contracts' AS table_name, * FROM contracts_records
    UNION ALL BY NAME SELECT 'payslips' AS table_name, * FROM payslips_records
    UNION ALL BY NAME SELECT 'leaves' AS table_name, * FROM leaves_records
    UNION ALL BY NAME SELECT 'attendance' AS table_name, * FROM attendance_records
    UNION ALL BY NAME SELECT 'maintenance' AS table_name, * FROM maintenance_records
    UNION ALL BY NAME SELECT 'trips' AS table_name, * FROM trips_records
    UNION ALL BY NAME SELECT 'shipments' AS table_name, * FROM shipments_records
    UNION ALL BY NAME SELECT 'lots' AS table_name, * FROM lots_records
), cells AS (
    UNPIVOT (
        SELECT table_name, seq, kind, COLUMNS(* EXCLUDE (table_name, seq, kind))::VARCHAR
        FROM records
    ) ON COLUMNS(* EXCLUDE (table_name, seq, kind)) INTO NAME column_name VALUE content
), limits (most, is_number, names) AS (
    VALUES (30, false, ['site_name', 'street', 'product_type', 'email', 'job_role', 'leave_type']),
           (25, false, ['contract_type']),
           (20, false, ['first_name', 'last_name', 'vehicle_type', 'city']),
           (16, false, ['tax_code']),
           (11, false, ['site_id', 'office_id', 'workshop_vat', 'supplier_vat', 'consignee_vat']),
           (10, false, ['contract_id', 'licence_no', 'tracking_id', 'waybill_id', 'make']),
           (7, false, ['plate']), (6, false, ['invoice_id']), (5, false, ['badge', 'postcode']),
           (3, false, ['licence_class']),
           (4, true, ['amount', 'job_cost', 'km']), (3, true, ['max_load', 'deductions'])
)
SELECT table_name, seq, column_name,
       length(if(is_number, ltrim(content, '-'), content))::INTEGER AS found_size
FROM cells JOIN (SELECT *, unnest(names) AS column_name FROM limits) USING (column_name)
WHERE found_size > if(column_name = 'site_name' AND kind = 'workshop', 20, most)
