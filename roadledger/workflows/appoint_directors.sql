WITH screened AS (
    SELECT r.*, sitting,
           CASE WHEN sitting IS NULL THEN 'NO_DIRECTOR'
                WHEN len(sitting) > 1 THEN 'AMBIGUOUS'
                WHEN r.tax_code = sitting[1] THEN 'ALREADY_DIRECTOR'
                WHEN NOT EXISTS (
                    SELECT 1 FROM staff s JOIN stored_contracts c USING (tax_code)
                    WHERE s.tax_code = r.tax_code AND s.depot_id = r.depot_id
                      AND job_role != 'Segretario' AND c.contract_type = 'Indeterminato'
                ) THEN 'INELIGIBLE' END AS fault
    FROM requests_records r LEFT JOIN (
        SELECT depot_id, list(tax_code) AS sitting FROM staff WHERE job_role = 'Direttore'
        GROUP BY ALL
    ) USING (depot_id)
    WHERE kind = 'appoint'
)
SELECT seq, coalesce(fault, if(seq > min(seq) OVER (PARTITION BY fault, depot_id),
                               'CONFLICT', 'APPOINTED')) AS status,
       CASE WHEN status = 'APPOINTED' THEN tax_code END AS new_director,
       CASE WHEN status = 'APPOINTED' THEN sitting[1] END AS old_director
FROM screened
