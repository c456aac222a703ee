WITH logged AS (
    SELECT depot_id, tax_code, depart_ts, depart_ts + to_hours(duration_h + 8) AS over_ts
    FROM stored_trips JOIN drivers USING (tax_code) WHERE duration_h >= 0
), sound AS (
    SELECT * FROM bookings
    WHERE depart_ts IS NOT NULL AND deliver_ts IS NOT NULL AND weight IS NOT NULL
      AND km BETWEEN 0 AND 9999 AND coalesce(length(product_type), 0) <= 30
      AND supplier_vat IN (SELECT site_id FROM suppliers)
      AND consignee_vat IN (SELECT site_id FROM consignees)
), picked AS (
    SELECT seq, km, sound.depart_ts AS asked_ts, logged.*
    FROM sound JOIN logged USING (depot_id)
    WHERE over_ts < sound.depart_ts + INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY seq
                               ORDER BY over_ts >= sound.depart_ts, logged.depart_ts, tax_code) = 1
), slots AS (
    SELECT seq, tax_code, (km // 300)::BIGINT AS stops, (km // 90)::BIGINT AS duration_h,
           greatest(asked_ts, arg_min(anchor.over_ts, anchor.depart_ts)) AS slot_ts
    FROM picked JOIN logged anchor USING (tax_code)
    WHERE if(picked.depart_ts = asked_ts, anchor.depart_ts = asked_ts, anchor.depart_ts <= asked_ts)
    GROUP BY seq, tax_code, km, asked_ts
)
SELECT b.seq,
       CASE WHEN b.seq NOT IN (SELECT seq FROM sound) THEN 'INVALID'
            WHEN slot_ts IS NULL THEN 'NO_CANDIDATE'
            WHEN t.seq IS NOT NULL
              OR b.seq > min(b.seq) OVER (PARTITION BY slots.tax_code, slot_ts) THEN 'DUPLICATE'
            ELSE 'BOOKED' END AS status,
       slots.tax_code, slot_ts, slots.stops, slots.duration_h
FROM bookings b LEFT JOIN slots USING (seq)
LEFT JOIN stored_trips t ON t.tax_code = slots.tax_code AND t.depart_ts = slot_ts
