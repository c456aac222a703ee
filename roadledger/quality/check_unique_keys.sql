SELECT *, min(seq) OVER (PARTITION BY column_name, shared_value) AS first_seq
FROM (
    SELECT 'employees' AS table_name, seq, 'badge' AS column_name, badge AS shared_value FROM staff
    UNION ALL SELECT 'employees', seq, 'licence_no', licence_no FROM drivers
    UNION ALL SELECT 'employees', seq, 'plate', plate FROM drivers
    UNION ALL SELECT 'sites', seq, 'email', email FROM consignees
)
WHERE shared_value IS NOT NULL
QUALIFY seq > first_seq
