WITH screened AS (
    SELECT *, floor((DATE '2023-01-01' - birth_date) / 365)::INTEGER AS age,
           CASE WHEN (regexp_full_match(tax_code, '[A-Z]{6}\d\d[A-Z]\d\d[A-Z]\d{3}[A-Z]')
                      AND length(first_name) <= 20 AND length(last_name) <= 20
                      AND birth_date IS NOT NULL) IS NOT TRUE THEN 'INVALID'
                WHEN age NOT BETWEEN 18 AND 60 THEN 'AGE' END AS fault
    FROM employees_records
), keyed AS (
    SELECT *, coalesce(fault, CASE WHEN seq > min(seq) OVER (PARTITION BY fault, tax_code)
                                   THEN 'DUPLICATE' END) AS refusal
    FROM screened
)
SELECT seq, depot_id, age,
       coalesce(refusal, if(row_number() OVER (PARTITION BY refusal, depot_id ORDER BY seq) > 40,
                            'DEPOT_FULL', 'ACCEPTED')) AS status
FROM keyed
