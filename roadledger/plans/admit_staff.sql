WITH screened AS (
    SELECT s.*, o.capacity,
           CASE WHEN (length(office_id) <= 11 AND length(badge) <= 5 AND lower(job_role) IN
                      ('segretario', 'manager', 'analista', 'legale', 'direttore')) IS NOT TRUE
                THEN 'INVALID'
                WHEN o.seq IS NULL THEN 'ORPHAN' END AS fault
    FROM staff s LEFT JOIN offices o ON o.site_id = s.office_id
), keyed AS (
    SELECT *, coalesce(fault, CASE WHEN seq > min(seq) OVER (PARTITION BY fault, badge)
                                   THEN 'DUPLICATE' END) AS clash
    FROM screened
), seated AS (
    SELECT *, coalesce(clash, CASE WHEN job_role = 'Direttore'
                                    AND seq > min(seq) OVER (PARTITION BY clash, depot_id, job_role)
                                   THEN 'SECOND_DIRECTOR' END) AS refusal
    FROM keyed
)
SELECT seq, tax_code,
       coalesce(refusal,
                if(row_number() OVER desks > capacity, 'OFFICE_FULL', 'ACCEPTED')) AS status
FROM seated
WINDOW desks AS (PARTITION BY refusal, office_id ORDER BY seq)
