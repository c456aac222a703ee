SELECT 'vehicles' AS table_name, seq, 'vehicle_type' AS column_name, vehicle_type AS bad_value
FROM vehicles_records WHERE lower(vehicle_type) NOT IN ('furgone', 'motrice', 'bilico', 'autotreno')
UNION ALL SELECT 'vehicles', seq, 'make', make
FROM vehicles_records WHERE lower(make) NOT IN ('mercedes', 'iveco', 'scania', 'daf')
UNION ALL SELECT 'employees', seq, 'job_role', job_role FROM employees_records
WHERE lower(job_role) NOT IN ('segretario', 'manager', 'analista', 'legale', 'direttore')
UNION ALL SELECT 'employees', seq, 'licence_class', licence_class
FROM employees_records WHERE lower(licence_class) NOT IN ('b1', 'c1', 'c', 'ce')
