WITH records AS (
    SELECT 'employees' AS table_name, [tax_code] AS key_parts, * FROM employees_records
    UNION ALL BY NAME
    SELECT 'sites' AS table_name, [kind, site_id] AS key_parts, * FROM sites_records
    UNION ALL BY NAME
    SELECT 'vehicles' AS table_name, [plate] AS key_parts, * FROM vehicles_records
    UNION ALL BY NAME
    SELECT 'contracts' AS table_name, [contract_id] AS key_parts, * FROM contracts_records
    UNION ALL BY NAME
    SELECT 'payslips' AS table_name, [pay_date::VARCHAR, contract_id] AS key_parts, *
    FROM payslips_records
    UNION ALL BY NAME
    SELECT 'leaves' AS table_name, [start_date::VARCHAR, tax_code] AS key_parts, *
    FROM leaves_records
    UNION ALL BY NAME
    SELECT 'attendance' AS table_name, [work_date::VARCHAR, tax_code] AS key_parts, *
    FROM attendance_records
    UNION ALL BY NAME
    SELECT 'maintenance' AS table_name, [invoice_id] AS key_parts, * FROM maintenance_records
    UNION ALL BY NAME
    SELECT 'trips' AS table_name, [depart_ts::VARCHAR, tax_code] AS key_parts, * FROM trips_records
    UNION ALL BY NAME
    SELECT 'shipments' AS table_name, [tracking_id] AS key_parts, * FROM shipments_records
    UNION ALL BY NAME
    SELECT 'lots' AS table_name, [waybill_id] AS key_parts, * FROM lots_records
), contents AS (
    SELECT table_name, key_parts, seq, row(*COLUMNS(* EXCLUDE (seq))) AS content
    FROM records WHERE list_count(key_parts) = len(key_parts)
)
SELECT table_name, seq, min(seq) OVER (PARTITION BY table_name, key_parts) AS first_seq,
       first_seq != min(seq) OVER (PARTITION BY content) AS differs
FROM contents
QUALIFY seq > first_seq
