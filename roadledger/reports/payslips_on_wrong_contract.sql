SELECT own.contract_id, pay_date, own.tax_code,
       first(rival.contract_id ORDER BY rival.start_ts DESC, rival.contract_id DESC) AS in_force_id,
       if(own.start_ts::DATE > pay_date, 'NOT_STARTED', 'SUPERSEDED') AS reason
FROM stored_payslips JOIN stored_contracts own USING (contract_id)
LEFT JOIN stored_contracts rival
       ON rival.tax_code = own.tax_code AND rival.start_ts::DATE <= pay_date
WHERE own.tax_code IS NOT NULL AND own.start_ts IS NOT NULL
GROUP BY own.contract_id, pay_date, own.tax_code, own.start_ts
HAVING in_force_id IS DISTINCT FROM own.contract_id
