SELECT table_name, coalesce(strftime(dated, '%Y-%m'), 'unknown') AS data_month, count(*) AS n_rows,
       min(seq) AS min_seq, max(seq) AS max_seq
FROM (
    SELECT 'payslips' AS table_name, seq, pay_date AS dated FROM stored_payslips
    UNION ALL SELECT 'attendance', seq, work_date FROM stored_attendance
    UNION ALL SELECT 'trips', seq, depart_ts::DATE FROM stored_trips
    UNION ALL SELECT 'shipments', seq, depart_ts::DATE FROM stored_shipments
)
GROUP BY ALL
