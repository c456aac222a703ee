WITH screened AS (
    SELECT s.*,
           CASE WHEN (length(tracking_id) <= 10 AND length(s.tax_code) <= 16
                      AND length(consignee_vat) <= 11 AND s.depart_ts IS NOT NULL
                      AND deliver_ts IS NOT NULL) IS NOT TRUE THEN 'INVALID'
                WHEN t.seq IS NULL OR consignee_vat NOT IN (SELECT site_id FROM consignees)
                THEN 'ORPHAN' END AS fault
    FROM shipments_records s LEFT JOIN stored_trips t USING (depart_ts, tax_code)
), keyed AS (
    SELECT *, coalesce(fault, CASE WHEN seq > min(seq) OVER (PARTITION BY fault, tracking_id)
                                   THEN 'DUPLICATE' END) AS refusal
    FROM screened
)
SELECT seq, CASE WHEN refusal IS NULL THEN row_number() OVER trip END AS trip_position,
       coalesce(refusal, if(trip_position > 3, 'WARNED', 'ACCEPTED')) AS status
FROM keyed
WINDOW trip AS (PARTITION BY refusal, depart_ts, tax_code ORDER BY seq)
