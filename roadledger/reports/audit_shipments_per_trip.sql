SELECT depart_ts, tax_code, count(*) AS n_shipments, count(*) - 3 AS n_surplus
FROM stored_shipments SEMI JOIN stored_trips USING (depart_ts, tax_code)
GROUP BY depart_ts, tax_code
HAVING count(*) > 3
