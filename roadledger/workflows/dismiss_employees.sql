WITH screened AS (
    SELECT r.*, CASE WHEN sitting IS NULL THEN 'NO_DIRECTOR'
                     WHEN len(sitting) > 1 THEN 'AMBIGUOUS'
                     WHEN r.tax_code = sitting[1] THEN 'IS_DIRECTOR'
                     WHEN e.seq IS NULL THEN 'NOT_FOUND' END AS fault
    FROM requests_records r LEFT JOIN stored_employees e USING (depot_id, tax_code) LEFT JOIN (
        SELECT depot_id, list(tax_code) AS sitting FROM staff WHERE job_role = 'Direttore'
        GROUP BY ALL
    ) USING (depot_id)
    WHERE kind = 'dismiss'
), judged AS (
    SELECT seq, coalesce(fault, if(seq > min(seq) OVER (PARTITION BY fault, tax_code),
                                   'CONFLICT', 'DISMISSED')) AS status,
           CASE WHEN status = 'DISMISSED' THEN tax_code END AS person
    FROM screened
)
SELECT seq, status,
       (SELECT count(*) FROM stored_contracts WHERE tax_code = person) AS n_contracts,
       (SELECT count(*) FROM stored_contracts JOIN stored_payslips USING (contract_id)
        WHERE tax_code = person) AS n_payslips,
       (SELECT count(*) FROM stored_leaves WHERE tax_code = person) AS n_leaves,
       (SELECT count(*) FROM stored_attendance WHERE tax_code = person) AS n_attendance,
       (SELECT count(*) FROM stored_trips WHERE tax_code = person) AS n_trips,
       (SELECT count(*) FROM stored_trips JOIN stored_shipments USING (depart_ts, tax_code)
        WHERE tax_code = person) AS n_shipments,
       (SELECT count(*) FROM stored_trips JOIN stored_shipments USING (depart_ts, tax_code)
        JOIN stored_lots USING (tracking_id) WHERE tax_code = person) AS n_lots
FROM judged
