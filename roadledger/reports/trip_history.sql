SELECT depart_ts, tax_code FROM stored_shipments SEMI JOIN stored_trips USING (depart_ts, tax_code)
