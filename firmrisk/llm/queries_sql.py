"""What some of the corpus queries return, stated in SQL for DuckDB. The tests compare the two."""

DOCUMENT_SHARDS = """
WITH sized AS (
    SELECT doc_id, coalesce(text, '') AS body, strlen(body) + 1 AS size, min(doc_id) OVER (PARTITION BY body) AS lead
    FROM documents
), summed AS (
    SELECT *, (sum(size) OVER (ORDER BY lead, doc_id) - size)::BIGINT AS byte_offset,
        sum(size) OVER (PARTITION BY lead) AS group_size, sum(size) OVER () AS total
    FROM sized
), cut AS (
    SELECT *, (16 * CASE
        WHEN group_size <= total // 16 THEN 2 * min(byte_offset) OVER (PARTITION BY lead) + group_size
        ELSE 2 * byte_offset + size
    END // (2 * total))::INT AS shard
    FROM summed
)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY byte_offset) - 1 AS slot, byte_offset
FROM cut
"""

ARCHIVE_RECORDS = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type
FROM payloads
"""

# DuckDB has no CRC-32, so `documents` must come with its `held_out` flags.
WORD_BASELINE = r"""
WITH lowered AS (
    SELECT doc_id, held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(body, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM lowered
), counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

VERBATIM_LEAKS = """
SELECT doc_id, item_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)
"""
