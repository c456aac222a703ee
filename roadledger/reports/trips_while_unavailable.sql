WITH spans AS (
    SELECT tax_code, depart_ts, plate, depart_ts::DATE AS first_day,
           (depart_ts + to_hours(greatest(coalesce(duration_h, 0), 0)))::DATE AS last_day
    FROM stored_trips LEFT JOIN drivers USING (tax_code)
), counted AS (
    SELECT tax_code, depart_ts,
           (SELECT count(*) FROM stored_leaves l WHERE l.tax_code = spans.tax_code
            AND start_date <= end_date AND start_date <= last_day AND first_day <= end_date
           ) AS n_leaves,
           (SELECT count(*) FROM stored_maintenance m WHERE m.plate = spans.plate
            AND start_date <= end_date AND start_date <= last_day AND first_day <= end_date
           ) AS n_repairs
    FROM spans
)
SELECT * FROM counted WHERE n_leaves > 0 OR n_repairs > 0
