SELECT waybill_id, weight, s.depart_ts, s.tax_code, depot_id, v.plate,
       suppliers.site_name AS supplier_name, consignees.site_name AS consignee_name,
       CASE WHEN s.seq IS NULL THEN 'shipment' WHEN t.seq IS NULL THEN 'trip'
            WHEN d.seq IS NULL THEN 'driver' WHEN v.seq IS NULL THEN 'vehicle' END AS broken_at
FROM stored_lots
LEFT JOIN stored_shipments s USING (tracking_id)
LEFT JOIN stored_trips t ON t.depart_ts = s.depart_ts AND t.tax_code = s.tax_code
LEFT JOIN drivers d ON d.tax_code = t.tax_code
LEFT JOIN stored_vehicles v ON v.plate = d.plate
LEFT JOIN suppliers ON suppliers.site_id = supplier_vat
LEFT JOIN consignees ON consignees.site_id = consignee_vat
