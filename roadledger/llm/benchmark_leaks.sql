WITH
texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark),
words AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM texts),
windows AS (
    SELECT item_id, least(len(w), 10) AS width, array_to_string(w[i:i + 9], ' ') AS run
    FROM (SELECT *, unnest(generate_series(1, greatest(len(w) - 9, 1))) AS i FROM words
          WHERE doc_id IS NULL AND len(w) > 0)),
ahead AS (
    SELECT doc_id, i,
        list(word) OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS w
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM words
          WHERE doc_id IS NOT NULL)),
runs AS (
    SELECT doc_id, i, width, array_to_string(w[1:width], ' ') AS run
    FROM ahead JOIN (SELECT DISTINCT width FROM windows) ON width <= len(w)),
hits AS (
    SELECT doc_id, item_id, unnest(range(i, i + width)) AS place
    FROM runs JOIN windows USING (width, run))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM words WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
