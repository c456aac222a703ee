SELECT supplier_vat,
       row_number() OVER (PARTITION BY supplier_vat ORDER BY sum(weight) DESC, consignee_vat)
           ::INTEGER AS place,
       consignee_vat, sum(weight)::BIGINT AS total_weight,
       sum(weight) / sum(sum(weight)) OVER (PARTITION BY supplier_vat) AS weight_share
FROM stored_lots JOIN stored_shipments USING (tracking_id)
JOIN stored_trips USING (depart_ts, tax_code)
WHERE weight > 0 AND supplier_vat IS NOT NULL AND consignee_vat IS NOT NULL
GROUP BY supplier_vat, consignee_vat
QUALIFY place <= 3
