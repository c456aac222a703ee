SELECT * FROM (
    SELECT 'contracts' AS table_name, seq, start_ts::DATE AS found_date FROM contracts_records
    UNION ALL SELECT 'attendance', seq, work_date FROM attendance_records
)
WHERE found_date <= DATE '1990-01-01'
