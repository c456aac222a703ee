SELECT consignee_vat, deliver_ts::DATE AS deliver_date, count(*) AS n_shipments,
       min(deliver_ts) AS first_ts, max(deliver_ts) AS last_ts
FROM stored_shipments
WHERE consignee_vat IS NOT NULL AND deliver_ts IS NOT NULL
GROUP BY ALL
