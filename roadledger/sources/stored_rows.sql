-- <table>_records has one row per seq, with empty text as null. stored_<table> has the first record
-- of each complete key. The entities that share a file follow under their own names.
WITH employees_records AS (
    SELECT seq, depot_id, nullif(tax_code, '') AS tax_code, nullif(first_name, '') AS first_name,
           nullif(last_name, '') AS last_name, birth_date,
           staff IS NOT NULL AS is_staff, nullif(staff.office_id, '') AS office_id,
           nullif(staff.badge, '') AS badge, nullif(staff.job_role, '') AS job_role,
           driver IS NOT NULL AS is_driver, nullif(driver.licence_class, '') AS licence_class,
           nullif(driver.licence_no, '') AS licence_no, nullif(driver.plate, '') AS plate
    FROM employees
), sites_records AS (
    SELECT seq, nullif(kind, '') AS kind, nullif(site_id, '') AS site_id,
           nullif(site_name, '') AS site_name, nullif(street, '') AS street,
           nullif(city, '') AS city, nullif(postcode, '') AS postcode,
           nullif(product_type, '') AS product_type, nullif(email, '') AS email, floor_no, capacity
    FROM sites
), vehicles_records AS (
    SELECT seq, nullif(plate, '') AS plate, purchase_cost, max_load,
           nullif(vehicle_type, '') AS vehicle_type, nullif(make, '') AS make
    FROM vehicles
), contracts_records AS (
    SELECT seq, nullif(contract_id, '') AS contract_id, nullif(tax_code, '') AS tax_code,
           duration_years, nullif(contract_type, '') AS contract_type, start_ts
    FROM contracts
), payslips_records AS (
    SELECT DISTINCT seq, pay_date, nullif(contract_id, '') AS contract_id, amount, deductions
    FROM payslips
), leaves_records AS (
    SELECT DISTINCT seq, start_date, nullif(tax_code, '') AS tax_code, end_date, pay,
           nullif(leave_type, '') AS leave_type
    FROM leaves
), attendance_records AS (
    SELECT DISTINCT seq, work_date, nullif(tax_code, '') AS tax_code, clock_in, clock_out
    FROM attendance
), maintenance_records AS (
    SELECT DISTINCT seq, nullif(invoice_id, '') AS invoice_id, nullif(plate, '') AS plate,
           nullif(workshop_vat, '') AS workshop_vat, job_cost, start_date, end_date
    FROM maintenance
), trips_records AS (
    SELECT DISTINCT seq, depart_ts, nullif(tax_code, '') AS tax_code,
           nullif(supplier_vat, '') AS supplier_vat, km, stops, duration_h
    FROM trips
), shipments_records AS (
    SELECT DISTINCT seq, nullif(tracking_id, '') AS tracking_id, depart_ts,
           nullif(tax_code, '') AS tax_code, deliver_ts, nullif(consignee_vat, '') AS consignee_vat
    FROM shipments
), lots_records AS (
    SELECT DISTINCT seq, nullif(waybill_id, '') AS waybill_id,
           nullif(tracking_id, '') AS tracking_id, weight, nullif(product_type, '') AS product_type
    FROM lots
), requests_records AS (
    SELECT seq, depot_id, kind, nullif(tax_code, '') AS tax_code,
           nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
           nullif(contract_type, '') AS contract_type, duration_years, entity,
           nullif(row_key, '') AS row_key, nullif(set_column, '') AS set_column,
           nullif(set_value, '') AS set_value, literals
    FROM requests
), bookings AS (
    SELECT seq, depot_id, booking.depart_ts, booking.km,
           nullif(booking.supplier_vat, '') AS supplier_vat,
           nullif(booking.consignee_vat, '') AS consignee_vat, booking.deliver_ts, booking.weight,
           nullif(booking.product_type, '') AS product_type
    FROM requests WHERE kind = 'book'
), stored_employees AS (
    SELECT * FROM employees_records WHERE tax_code IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY tax_code)
), stored_sites AS (
    SELECT * FROM sites_records WHERE kind IS NOT NULL AND site_id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY kind, site_id)
), stored_vehicles AS (
    SELECT * FROM vehicles_records WHERE plate IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY plate)
), stored_contracts AS (
    SELECT * FROM contracts_records WHERE contract_id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY contract_id)
), stored_payslips AS (
    SELECT * FROM payslips_records WHERE pay_date IS NOT NULL AND contract_id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY pay_date, contract_id)
), stored_leaves AS (
    SELECT * FROM leaves_records WHERE start_date IS NOT NULL AND tax_code IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY start_date, tax_code)
), stored_attendance AS (
    SELECT *, date_sub('hour', clock_in, clock_out) AS whole_hours,
           whole_hours - (clock_out < clock_in + to_hours(whole_hours))::INTEGER - 1 AS paid_hours
    FROM attendance_records WHERE work_date IS NOT NULL AND tax_code IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY work_date, tax_code)
), stored_maintenance AS (
    SELECT * FROM maintenance_records WHERE invoice_id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY invoice_id)
), stored_trips AS (
    SELECT * FROM trips_records WHERE depart_ts IS NOT NULL AND tax_code IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY depart_ts, tax_code)
), stored_shipments AS (
    SELECT * FROM shipments_records WHERE tracking_id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY tracking_id)
), stored_lots AS (
    SELECT * FROM lots_records WHERE waybill_id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY waybill_id)
),
staff AS (SELECT * FROM stored_employees WHERE is_staff),
drivers AS (SELECT * FROM stored_employees WHERE is_driver),
offices AS (SELECT * FROM stored_sites WHERE kind = 'office'),
workshops AS (SELECT * FROM stored_sites WHERE kind = 'workshop'),
suppliers AS (SELECT * FROM stored_sites WHERE kind = 'supplier'),
consignees AS (SELECT * FROM stored_sites WHERE kind = 'consignee')
