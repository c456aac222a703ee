SELECT coalesce(lower(suppliers.city), 'unknown') AS from_city,
       coalesce(lower(consignees.city), 'unknown') AS to_city, count(DISTINCT t.seq) AS n_trips,
       count(DISTINCT s.seq) AS n_shipments, count(waybill_id) AS n_lots,
       coalesce(sum(weight), 0)::BIGINT AS total_weight
FROM stored_shipments s JOIN stored_trips t USING (depart_ts, tax_code)
LEFT JOIN stored_lots USING (tracking_id)
LEFT JOIN suppliers ON suppliers.site_id = supplier_vat
LEFT JOIN consignees ON consignees.site_id = consignee_vat
GROUP BY ALL
