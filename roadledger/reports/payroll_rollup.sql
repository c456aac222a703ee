WITH paid AS (
    SELECT *, strftime(pay_date, '%Y-%m') AS period,
           CASE WHEN is_staff THEN coalesce(lower(job_role), 'unknown')
                WHEN is_driver THEN 'driver' ELSE 'other' END AS job
    FROM stored_payslips JOIN stored_contracts USING (contract_id)
    JOIN stored_employees USING (tax_code)
    WHERE amount IS NOT NULL
)
SELECT depot_id, coalesce(period, 'ALL') AS pay_month, coalesce(job, 'ALL') AS pay_group,
       count(DISTINCT tax_code) AS n_people, sum(amount)::BIGINT AS gross,
       (sum(amount) - coalesce(sum(deductions), 0))::BIGINT AS net
FROM paid
GROUP BY depot_id, ROLLUP (period, job)
