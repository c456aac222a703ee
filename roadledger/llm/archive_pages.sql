WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex,
        max(page_id) OVER (PARTITION BY payload) AS original
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        substr(
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
            1 + (('0x' || substr(hex, 1 + i // 8 * 10, 10))::BIGINT >> (35 - i % 8 * 5)) % 32,
            1)
        FOR i IN range(32)], '') AS payload_digest,
    IF(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
