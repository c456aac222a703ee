WITH offers AS (
    SELECT b.seq, tax_code, depart_ts, depart_ts + to_hours(km // 90 + 8) AS needed_until
    FROM bookings b JOIN drivers USING (depot_id)
    WHERE depart_ts IS NOT NULL AND km BETWEEN 0 AND 9999
)
SELECT seq, tax_code, needed_until
FROM offers ANTI JOIN stored_trips t
  ON t.tax_code = offers.tax_code AND duration_h >= 0 AND t.depart_ts <= needed_until
 AND offers.depart_ts <= t.depart_ts + to_hours(duration_h + 8)
