WITH reached AS (
    SELECT *, round(amount::DECIMAL(18, 0) * 1.3) AS raised
    FROM stored_payslips JOIN stored_contracts USING (contract_id)
    JOIN stored_employees USING (tax_code)
    SEMI JOIN (FROM requests_records WHERE kind = 'bonus') USING (depot_id, first_name, last_name)
    WHERE year(pay_date) = 2022 AND month(pay_date) IN (6, 12) AND amount IS NOT NULL
)
SELECT contract_id, pay_date, tax_code, amount AS old_amount,
       if(abs(raised) > 9999, amount, raised)::INTEGER AS new_amount,
       if(abs(raised) > 9999, 'OVERFLOW', 'RAISED') AS status
FROM reached
