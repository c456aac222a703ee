WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY tax_code ORDER BY depart_ts) AS nth FROM stored_trips
), moved AS (
    SELECT *, depart_ts AS new_depart_ts FROM numbered WHERE nth = 1
    UNION ALL
    SELECT trip.*, greatest(trip.depart_ts, moved.new_depart_ts
                            + to_hours(greatest(coalesce(moved.duration_h, 0), 0) + 8))
    FROM moved JOIN numbered trip ON trip.tax_code = moved.tax_code AND trip.nth = moved.nth + 1
)
SELECT depart_ts, tax_code, new_depart_ts,
       date_sub('minute', depart_ts, new_depart_ts) AS delay_minutes
FROM moved
