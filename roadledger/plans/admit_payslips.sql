WITH screened AS (
    SELECT p.*,
           CASE WHEN (pay_date IS NOT NULL AND regexp_full_match(p.contract_id, '[A-Z]{3}\d{7}')
                      AND amount BETWEEN -9999 AND 9999
                      AND deductions BETWEEN -999 AND 999) IS NOT TRUE THEN 'INVALID'
                WHEN c.seq IS NULL THEN 'ORPHAN' END AS fault,
           CASE WHEN fault IS NOT NULL THEN NULL WHEN s.seq IS NULL THEN 1200
                ELSE MAP {'Segretario': 1200, 'Manager': 1300, 'Analista': 1950, 'Legale': 2300,
                          'Direttore': 3000}[job_role] END AS min_pay,
           coalesce(fault, CASE WHEN amount < min_pay THEN 'UNDERPAID' END) AS refusal
    FROM payslips_records p
    LEFT JOIN stored_contracts c ON c.contract_id = p.contract_id
    LEFT JOIN staff s ON s.tax_code = c.tax_code
)
SELECT seq, min_pay,
       coalesce(refusal, if(seq > min(seq) OVER (PARTITION BY refusal, pay_date, contract_id),
                            'DUPLICATE', 'ACCEPTED')) AS status
FROM screened
