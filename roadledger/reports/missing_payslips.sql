WITH due AS (
    SELECT tax_code, make_date(2022, unnest(range(1, 13)), 1) AS pay_month, depot_id
    FROM stored_employees
)
SELECT * FROM due
WHERE EXISTS (
    SELECT 1 FROM stored_contracts c
    WHERE c.tax_code = due.tax_code AND date_trunc('month', start_ts) <= pay_month
) AND NOT EXISTS (
    SELECT 1 FROM stored_contracts c JOIN stored_payslips USING (contract_id)
    WHERE c.tax_code = due.tax_code AND date_trunc('month', pay_date) = pay_month
)
