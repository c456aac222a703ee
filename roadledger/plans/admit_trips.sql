WITH screened AS (
    SELECT *, CASE WHEN (regexp_full_match(tax_code, '[A-Z]{6}\d\d[A-Z]\d\d[A-Z]\d{3}[A-Z]')
                         AND depart_ts IS NOT NULL AND stops IS NOT NULL AND duration_h IS NOT NULL
                         AND km BETWEEN -9999 AND 9999 AND length(supplier_vat) <= 11) IS NOT TRUE
                   THEN 'INVALID'
                   WHEN tax_code NOT IN (SELECT tax_code FROM drivers)
                     OR supplier_vat NOT IN (SELECT site_id FROM suppliers) THEN 'ORPHAN'
              END AS fault
    FROM trips_records
)
SELECT seq, coalesce(fault, if(seq > min(seq) OVER (PARTITION BY fault, depart_ts, tax_code),
                               'DUPLICATE', 'ACCEPTED')) AS status
FROM screened
