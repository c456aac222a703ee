WITH screened AS (
    SELECT *, length(street) <= 30 AND length(city) <= 20 AND length(postcode) <= 5 AS located,
           (length(site_id) <= 11 AND CASE kind
               WHEN 'office' THEN floor_no IS NOT NULL AND capacity IS NOT NULL
               WHEN 'workshop' THEN located AND length(site_name) <= 20
               WHEN 'supplier' THEN located AND length(site_name) <= 30
                    AND length(product_type) <= 30
               WHEN 'consignee' THEN located AND length(site_name) <= 30 AND length(email) <= 30
                    AND regexp_full_match(email, '[\pL\p{Nd}_].*@[\pL\p{Nd}_].*')
           END) IS TRUE AS sound
    FROM sites_records
)
SELECT seq, CASE WHEN NOT sound THEN 'INVALID'
                 WHEN seq > min(seq) OVER (PARTITION BY sound, kind, site_id)
                   OR kind = 'consignee' AND seq > min(seq) OVER (PARTITION BY sound, kind, email)
                 THEN 'DUPLICATE' ELSE 'ACCEPTED' END AS status
FROM screened
