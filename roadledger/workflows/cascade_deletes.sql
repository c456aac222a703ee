WITH RECURSIVE links (entity, seq, parent, parent_seq) AS (
    SELECT 'maintenance', c.seq, 'vehicles', p.seq
    FROM stored_maintenance c JOIN stored_vehicles p USING (plate)
    UNION ALL SELECT 'drivers', c.seq, 'vehicles', p.seq
    FROM drivers c JOIN stored_vehicles p USING (plate)
    UNION ALL SELECT 'maintenance', c.seq, 'workshops', p.seq
    FROM stored_maintenance c JOIN workshops p ON site_id = workshop_vat
    UNION ALL SELECT 'trips', c.seq, 'drivers', p.seq
    FROM stored_trips c JOIN drivers p USING (tax_code)
    UNION ALL SELECT 'trips', c.seq, 'suppliers', p.seq
    FROM stored_trips c JOIN suppliers p ON site_id = supplier_vat
    UNION ALL SELECT 'shipments', c.seq, 'trips', p.seq
    FROM stored_shipments c JOIN stored_trips p USING (depart_ts, tax_code)
    UNION ALL SELECT 'shipments', c.seq, 'consignees', p.seq
    FROM stored_shipments c JOIN consignees p ON site_id = consignee_vat
    UNION ALL SELECT 'lots', c.seq, 'shipments', p.seq
    FROM stored_lots c JOIN stored_shipments p USING (tracking_id)
    UNION ALL SELECT 'payslips', c.seq, 'contracts', p.seq
    FROM stored_payslips c JOIN stored_contracts p USING (contract_id)
), removed AS (
    SELECT entity, seq, true AS requested FROM (
        SELECT 'vehicles' AS entity, seq, plate AS row_key FROM stored_vehicles
        UNION ALL SELECT 'workshops', seq, site_id FROM workshops
        UNION ALL SELECT 'suppliers', seq, site_id FROM suppliers
        UNION ALL SELECT 'consignees', seq, site_id FROM consignees
        UNION ALL SELECT 'contracts', seq, contract_id FROM stored_contracts
        UNION ALL SELECT 'shipments', seq, tracking_id FROM stored_shipments
    ) SEMI JOIN (FROM requests_records WHERE kind = 'delete') USING (entity, row_key)
    UNION
    SELECT links.entity, links.seq, false
    FROM removed JOIN links ON parent = removed.entity AND parent_seq = removed.seq
)
SELECT entity, seq, bool_or(requested) AS requested FROM removed GROUP BY ALL
