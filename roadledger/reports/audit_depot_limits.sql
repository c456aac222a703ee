SELECT depot_id, count(*) AS n_employees, greatest(count(*) - 40, 0) AS n_over_cap,
       count(*) FILTER (lower(job_role) = 'direttore') AS n_directors,
       count(*) FILTER (DATE '2023-01-01' - birth_date < 18 * 365) AS n_too_young,
       count(*) FILTER (DATE '2023-01-01' - birth_date >= 61 * 365) AS n_too_old,
       n_directors = 1 AND n_over_cap = 0 AND n_too_young = 0 AND n_too_old = 0 AS compliant
FROM stored_employees
GROUP BY depot_id
