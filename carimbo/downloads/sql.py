"""DuckDB SQL versions of the queries that need no ZIP reader, run on snapshot tables as a cross-check."""

LISTED_KEYS = """
SELECT row_no, trim(ltrim(raw_key, ' '), '"') AS chave_acesso FROM key_list WHERE chave_acesso <> ''
"""

STATE_KEYS = """
SELECT DISTINCT trim(raw_key, '"') AS chave_acesso FROM processed_keys WHERE chave_acesso <> ''
"""

PENDING_KEY_BATCHES = f"""
WITH pending AS (
    SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS place
    FROM ({LISTED_KEYS})
    WHERE chave_acesso NOT IN ({STATE_KEYS})
)
SELECT row_no, chave_acesso, place // 500 + 1 AS batch_no, (place % 500 + 1)::INT AS slot FROM pending
"""

KEY_RECONCILIATION = f"""
WITH listed AS (SELECT chave_acesso AS access_key, count(*) AS n FROM ({LISTED_KEYS}) GROUP BY 1),
marked AS (SELECT chave_acesso AS access_key, 1 AS n FROM ({STATE_KEYS})),
files AS (
    SELECT regexp_extract(string_split(file_path, '/')[-1], '[0-9]{{44}}') AS access_key, count(*) AS n
    FROM xml_files WHERE lower(file_path) LIKE '%.xml' GROUP BY 1
),
items AS (SELECT regexp_extract(chave_acesso, '[0-9]{{44}}') AS access_key, count(*) AS n
          FROM fiscal_lines GROUP BY 1)
SELECT access_key, coalesce(listed.n, 0) AS times_listed, marked.n IS NOT NULL AS in_state,
       coalesce(files.n, 0) AS file_count, coalesce(items.n, 0) AS line_count,
       CASE WHEN listed.n IS NULL THEN 'unlisted'
            WHEN files.n > 0 OR items.n > 0 THEN 'present'
            WHEN marked.n > 0 THEN 'lost'
            ELSE 'pending' END AS status
FROM listed FULL JOIN marked USING (access_key) FULL JOIN files USING (access_key)
FULL JOIN items USING (access_key)
WHERE access_key <> ''
"""
