WITH gaps AS (
    SELECT 'employees' AS table_name, seq, MAP {
        'tax_code': tax_code IS NULL, 'first_name': first_name IS NULL,
        'last_name': last_name IS NULL, 'birth_date': birth_date IS NULL,
        'office_id': is_staff AND office_id IS NULL, 'badge': is_staff AND badge IS NULL,
        'job_role': is_staff AND job_role IS NULL,
        'licence_class': is_driver AND licence_class IS NULL,
        'licence_no': is_driver AND licence_no IS NULL, 'plate': is_driver AND plate IS NULL
    } AS missing FROM employees_records
    UNION ALL SELECT 'sites', seq, MAP {
        'site_id': site_id IS NULL, 'floor_no': kind = 'office' AND floor_no IS NULL,
        'capacity': kind = 'office' AND capacity IS NULL,
        'product_type': kind = 'supplier' AND product_type IS NULL,
        'email': kind = 'consignee' AND email IS NULL
    } FROM sites_records
    UNION ALL SELECT 'sites', seq, MAP {
        'site_name': site_name IS NULL, 'street': street IS NULL, 'city': city IS NULL,
        'postcode': postcode IS NULL
    } FROM sites_records WHERE kind IN ('workshop', 'supplier', 'consignee')
    UNION ALL SELECT 'vehicles', seq, MAP {
        'plate': plate IS NULL, 'purchase_cost': purchase_cost IS NULL,
        'max_load': max_load IS NULL, 'vehicle_type': vehicle_type IS NULL, 'make': make IS NULL
    } FROM vehicles_records
    UNION ALL SELECT 'contracts', seq, MAP {
        'contract_id': contract_id IS NULL, 'tax_code': tax_code IS NULL,
        'contract_type': contract_type IS NULL, 'start_ts': start_ts IS NULL
    } FROM contracts_records
    UNION ALL SELECT 'payslips', seq, MAP {
        'pay_date': pay_date IS NULL, 'contract_id': contract_id IS NULL, 'amount': amount IS NULL,
        'deductions': deductions IS NULL
    } FROM payslips_records
    UNION ALL SELECT 'leaves', seq, MAP {
        'start_date': start_date IS NULL, 'tax_code': tax_code IS NULL, 'end_date': end_date IS NULL
    } FROM leaves_records
    UNION ALL SELECT 'attendance', seq, MAP {
        'work_date': work_date IS NULL, 'tax_code': tax_code IS NULL
    } FROM attendance_records
    UNION ALL SELECT 'maintenance', seq, MAP {
        'invoice_id': invoice_id IS NULL, 'plate': plate IS NULL,
        'workshop_vat': workshop_vat IS NULL, 'job_cost': job_cost IS NULL,
        'start_date': start_date IS NULL, 'end_date': end_date IS NULL
    } FROM maintenance_records
    UNION ALL SELECT 'trips', seq, MAP {
        'depart_ts': depart_ts IS NULL, 'tax_code': tax_code IS NULL,
        'supplier_vat': supplier_vat IS NULL, 'km': km IS NULL, 'stops': stops IS NULL,
        'duration_h': duration_h IS NULL
    } FROM trips_records
    UNION ALL SELECT 'shipments', seq, MAP {
        'tracking_id': tracking_id IS NULL, 'depart_ts': depart_ts IS NULL,
        'tax_code': tax_code IS NULL, 'deliver_ts': deliver_ts IS NULL,
        'consignee_vat': consignee_vat IS NULL
    } FROM shipments_records
    UNION ALL SELECT 'lots', seq, MAP {
        'waybill_id': waybill_id IS NULL, 'tracking_id': tracking_id IS NULL,
        'weight': weight IS NULL
    } FROM lots_records
)
SELECT table_name, seq, cell.key AS column_name
FROM (SELECT *, unnest(map_entries(missing)) AS cell FROM gaps)
WHERE cell.value
