WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
), worded AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), occurrences AS (
    SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM worded, range(1, 4) AS sizes(size)
), counts AS (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang
), candidates AS (
    SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS cut FROM candidates
), scored AS (
    SELECT c.lang, c.words, a, head.f AS l, tail.f AS r,
        (1000000::HUGEINT * a * a // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:cut]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1
), contained AS (
    SELECT lang, unnest([words[2:], words[:2]]) AS inside, unnest([1, 0]) AS on_left, a
    FROM candidates WHERE len(words) = 3
), extensions AS (
    SELECT lang, inside AS words, sum(on_left) AS n_left, sum(1 - on_left) AS n_right,
        max(a) AS most
    FROM contained GROUP BY ALL
)
SELECT lang,
    row_number() OVER (
        PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(words, ' ')
    ) AS rank,
    array_to_string(words, ' ') AS phrase, a, l, r, n, score,
    coalesce(n_left, 0)::BIGINT AS n_left, coalesce(n_right, 0)::BIGINT AS n_right
FROM scored JOIN totals USING (lang) LEFT JOIN extensions USING (lang, words)
WHERE most IS NULL OR 100 * most < 50 * a
QUALIFY rank <= 2000
