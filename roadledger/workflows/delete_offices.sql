SELECT r.seq, row_key AS office_id, coalesce(n, 0) AS headcount,
       CASE WHEN site_id IS NULL THEN 'NOT_FOUND'
            WHEN n > 0 THEN 'OCCUPIED'
            WHEN r.seq > min(r.seq) OVER (PARTITION BY row_key) THEN 'NOT_FOUND'
            ELSE 'DELETED' END AS status
FROM requests_records r LEFT JOIN offices ON site_id = row_key
LEFT JOIN (SELECT office_id AS row_key, count(*) AS n FROM staff GROUP BY ALL) USING (row_key)
WHERE r.kind = 'delete' AND entity = 'offices'
