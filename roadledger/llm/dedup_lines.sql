WITH
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13) || chr(160)) AS content
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents WHERE text != ''))),
spread AS (
    SELECT content, content != '' AND count(DISTINCT source) >= 10 AS is_boilerplate
    FROM lines GROUP BY content)
SELECT doc_id,
    coalesce(
        string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate),
        left(any_value(documents.text), 0)) AS text,
    count(line) AS n_lines,
    count(line) FILTER (is_boilerplate) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN spread USING (content)
GROUP BY doc_id
