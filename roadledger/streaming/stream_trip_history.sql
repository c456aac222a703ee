SELECT tracking_id, depart_ts, tax_code, supplier_vat, consignee_vat
FROM stored_shipments JOIN stored_trips USING (depart_ts, tax_code)
