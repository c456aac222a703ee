SELECT * FROM (
    SELECT 'attendance' AS table_name, seq, clock_in AS start_ts, clock_out AS end_ts
    FROM stored_attendance
    UNION ALL SELECT 'shipments', seq, depart_ts, deliver_ts FROM stored_shipments
    UNION ALL SELECT 'leaves', seq, start_date, end_date FROM stored_leaves
    UNION ALL SELECT 'maintenance', seq, start_date, end_date FROM stored_maintenance
)
WHERE end_ts < start_ts
