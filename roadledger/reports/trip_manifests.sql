WITH items AS (
    SELECT s.*, count(waybill_id) AS pieces, coalesce(sum(weight), 0)::BIGINT AS weight
    FROM stored_shipments s LEFT JOIN stored_lots USING (tracking_id)
    GROUP BY ALL
)
SELECT depart_ts, tax_code, coalesce(sum(pieces), 0)::BIGINT AS n_lots,
       coalesce(sum(weight), 0)::BIGINT AS total_weight,
       coalesce(list(struct_pack(tracking_id, consignee_vat, deliver_ts, n_lots := pieces, weight)
                     ORDER BY deliver_ts NULLS LAST, tracking_id)
                FILTER (tracking_id IS NOT NULL), []) AS deliveries
FROM stored_trips LEFT JOIN items USING (depart_ts, tax_code)
GROUP BY ALL
