WITH days_off AS (
    SELECT DISTINCT tax_code,
           start_date + unnest(range(end_date - start_date + 1))::INTEGER AS day_off
    FROM stored_leaves WHERE start_date <= end_date
), spells AS (
    SELECT tax_code, min(day_off) AS spell_start, max(day_off) AS spell_end,
           count(*)::INTEGER AS n_days
    FROM (SELECT *, row_number() OVER (PARTITION BY tax_code ORDER BY day_off) AS nth FROM days_off)
    GROUP BY tax_code, day_off - nth::INTEGER
)
SELECT spells.*, count(*) AS n_leaves, coalesce(sum(pay), 0)::BIGINT AS total_pay
FROM spells JOIN stored_leaves USING (tax_code)
WHERE start_date BETWEEN spell_start AND spell_end AND start_date <= end_date
GROUP BY ALL
