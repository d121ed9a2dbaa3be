"""DuckDB SQL over the snapshot tables, used to cross-check the queries that need no XML parsing."""

XML_FILE_INVENTORY = """
WITH named AS (
    SELECT *, lower(file_path) LIKE '%.xml' AS is_xml,
           substr(string_split(file_path, '/')[-1], 21, 2) AS digits
    FROM xml_files
)
SELECT CASE WHEN file_path LIKE '%/%' THEN string_split(file_path, '/')[1] ELSE '' END AS folder,
       CASE WHEN regexp_full_match(digits, '[0-9]{2}') THEN digits ELSE 'none' END AS model,
       count(*) FILTER (is_xml) AS xml_count,
       count(*) FILTER (NOT is_xml) AS other_count,
       coalesce(sum(strlen(xml_text)) FILTER (is_xml), 0)::BIGINT AS xml_bytes,
       min(landed_at) AS first_landed,
       max(landed_at) AS last_landed
FROM named
GROUP BY 1, 2
"""

PROCESSING_FOLDERS = """
WITH dated AS (
    SELECT file_path, landed_at::DATE AS run_date,
           strftime(CASE WHEN day(landed_at) = 1 THEN landed_at - INTERVAL 1 MONTH ELSE landed_at END, '%Y%m')
               AS folder
    FROM xml_files
    WHERE lower(file_path) LIKE '%.xml'
)
SELECT run_date, folder, count(*) AS file_count,
       count(*) FILTER (NOT starts_with(file_path, folder || '/')) AS misfiled_count
FROM dated
GROUP BY 1, 2
"""
