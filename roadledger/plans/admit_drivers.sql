WITH screened AS (
    SELECT d.*,
           CASE WHEN (upper(licence_class) IN ('B1', 'C1', 'C', 'CE')
                      AND regexp_full_match(tax_code, '[A-Z]{6}\d\d[A-Z]\d\d[A-Z]\d{3}[A-Z]')
                      AND regexp_full_match(licence_no, '[A-Z]{2}\d{7}[A-Z]')
                      AND regexp_full_match(d.plate, '[A-Z]{2}\d{3}[A-Z]{2}')) IS NOT TRUE
                THEN 'INVALID'
                WHEN v.seq IS NULL THEN 'ORPHAN'
                WHEN vehicle_type = 'motrice' AND licence_class = 'B1'
                  OR vehicle_type = 'bilico' AND licence_class IN ('B1', 'C1')
                  OR vehicle_type = 'autotreno' AND licence_class != 'CE'
                THEN 'WRONG_LICENCE' END AS fault
    FROM drivers d LEFT JOIN stored_vehicles v ON v.plate = d.plate
)
SELECT seq, tax_code,
       coalesce(fault, if(seq > min(seq) OVER (PARTITION BY fault, licence_no)
                          OR seq > min(seq) OVER (PARTITION BY fault, plate),
                          'DUPLICATE', 'ACCEPTED')) AS status
FROM screened
