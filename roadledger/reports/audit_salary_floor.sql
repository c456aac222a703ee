SELECT tax_code, min_pay, count(*) AS n_payslips, sum(min_pay::BIGINT - amount)::BIGINT AS back_pay,
       min(pay_date) AS first_date, max(pay_date) AS last_date
FROM stored_payslips JOIN stored_contracts USING (contract_id) JOIN (
    SELECT tax_code, if(is_staff, MAP {'segretario': 1200, 'manager': 1300, 'analista': 1950,
                                       'legale': 2300, 'direttore': 3000}[lower(job_role)],
                        1200) AS min_pay
    FROM stored_employees
) USING (tax_code)
WHERE amount < min_pay
GROUP BY ALL
