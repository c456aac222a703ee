SELECT tax_code, one.depart_ts AS first_ts, other.depart_ts AS second_ts,
       if(second_ts <= first_ts + to_hours(one.duration_h), 'DRIVING', 'REST') AS clash,
       date_sub('minute', second_ts, first_ts + to_hours(one.duration_h + 8)) AS minutes_early
FROM stored_trips one JOIN stored_trips other USING (tax_code)
WHERE one.duration_h >= 0 AND other.duration_h >= 0 AND one.depart_ts < other.depart_ts
  AND other.depart_ts <= one.depart_ts + to_hours(one.duration_h + 8)
