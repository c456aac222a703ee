SELECT seq, nullif(waybill_id, '') AS waybill_id, nullif(tracking_id, '') AS tracking_id, weight,
       nullif(product_type, '') AS product_type
FROM lots
