SELECT seq, nullif(tracking_id, '') AS tracking_id, depart_ts, nullif(tax_code, '') AS tax_code,
       deliver_ts, nullif(consignee_vat, '') AS consignee_vat
FROM shipments
