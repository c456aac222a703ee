WITH worked AS (
    SELECT tax_code, date_trunc('month', work_date)::DATE AS work_month, count(*) AS n_days,
           sum(paid_hours)::BIGINT AS hours
    FROM stored_attendance GROUP BY ALL
), paid AS (
    SELECT tax_code, date_trunc('month', pay_date)::DATE AS work_month, sum(amount)::BIGINT AS gross
    FROM stored_payslips JOIN stored_contracts USING (contract_id) GROUP BY ALL
)
SELECT tax_code, work_month, coalesce(n_days, 0) AS n_days, hours, gross,
       CASE WHEN hours > 0 THEN gross / hours END AS pay_per_hour
FROM worked FULL JOIN paid USING (tax_code, work_month)
WHERE tax_code IN (SELECT tax_code FROM staff)
