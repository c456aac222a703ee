SELECT site_id AS office_id, capacity, count(tax_code) AS headcount,
       capacity - count(tax_code) AS free_desks,
       coalesce(list(tax_code ORDER BY desk) FILTER (desk > capacity), []) AS surplus
FROM offices LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY office_id ORDER BY seq) AS desk FROM staff
) seated ON seated.office_id = site_id
GROUP BY site_id, capacity
