"""DuckDB reference SQL that tests use to verify corpus query results."""

WORD_BASELINE_SCORES = r"""
WITH checksums AS (
    SELECT doc_id, text, list_reduce(
        [4294967295::BIGINT] || flatten([
            [(ascii(digit) >> bit & 1)::BIGINT FOR bit IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')
        ]),
        lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384)
    ) AS inverted_crc32
    FROM documents
),
tokens AS (
    SELECT doc_id, xor(inverted_crc32, 4294967295) % 10 = 0 AS held_out, unnest(
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) || [' end']
    ) AS token
    FROM checksums
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
training AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), training
GROUP BY doc_id, held_out, train_tokens
"""
