"""DuckDB SQL reference queries for cross-checking the answer pipeline on snapshot tables."""

IS_APPROVAL = "(flag_causa_raiz_util AND flag_correcao_util)"
_CAUSE_SUGGESTED = "(NOT flag_causa_raiz_util AND sugestao_causa_raiz <> '')"
_CORRECTION_SUGGESTED = "(NOT flag_correcao_util AND sugestao_correcao <> '')"
HAS_SUGGESTION = f"({_CAUSE_SUGGESTED} OR {_CORRECTION_SUGGESTED})"

_RUN_TIME = "TIMESTAMP '2026-02-01 02:00:00'"
_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
_LATEST_ANSWER_ORDER = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in (
        "data_execucao",
        "hash_resposta",
        "origem",
        "confianca",
        "causa_raiz",
        "correcao",
    )
)


def _extract_section_sql(start_marker: str, end_marker: str | None = None) -> str:
    text = f"coalesce(string_split(reply_text, '{start_marker}')[2], '')"
    text = f"string_split({text}, '{end_marker}')[1]" if end_marker else text
    return f"regexp_replace({text}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


CONSOLIDATED_ERRORS = f"""
SELECT id_error, count(*) AS total_feedbacks_positivos
FROM feedback WHERE {IS_APPROVAL} AND id_error IS NOT NULL GROUP BY 1 HAVING count(*) >= 10
"""

CONSOLIDATED_ANSWERS = f"""
SELECT id_error, inconsistencia AS description, causa_raiz_gerada AS causa_raiz, correcao_gerada AS correcao,
       count(*) AS total_feedbacks, count(*) FILTER {IS_APPROVAL} AS feedbacks_positivos
FROM feedback GROUP BY 1, 2, 3, 4 HAVING feedbacks_positivos >= 10
"""

_OPEN_RATINGS = f"SELECT * FROM feedback ANTI JOIN ({CONSOLIDATED_ERRORS}) USING (id_error) WHERE {HAS_SUGGESTION}"

OPEN_FEEDBACK = f"""
SELECT row_number() OVER (ORDER BY data_feedback DESC NULLS LAST, id_feedback) AS queue_no, *
FROM ({_OPEN_RATINGS})
"""

OPEN_FEEDBACK_STATS = f"""
SELECT count(*) AS open_rows, count(*) FILTER {_CAUSE_SUGGESTED} AS cause_suggestions,
       count(*) FILTER {_CORRECTION_SUGGESTED} AS correction_suggestions,
       count(DISTINCT id_error) AS distinct_errors
FROM ({_OPEN_RATINGS})
"""

STALLED_ERRORS = f"""
WITH wordings AS (
    SELECT id_error, count(*) AS n FROM feedback WHERE {IS_APPROVAL} AND id_error IS NOT NULL
    GROUP BY id_error, inconsistencia, causa_raiz_gerada, correcao_gerada
)
SELECT id_error, sum(n)::BIGINT AS positives, count(*) AS approved_answers, max(n) AS best_positives,
       (SELECT count(*) FROM feedback WHERE feedback.id_error = wordings.id_error AND {HAS_SUGGESTION})
           AS ignored_suggestions
FROM wordings GROUP BY id_error HAVING sum(n) >= 10 AND max(n) < 10
"""

NEWEST_REFINED_FILE = """
SELECT * FROM refined_answers
WHERE file_name = (
    SELECT file_name FROM refined_answers
    WHERE contains(file_name, 'base_refinada_') AND ends_with(file_name, '.csv')
    ORDER BY file_created DESC, file_name DESC LIMIT 1
)
"""

NEWEST_REFINED_ANSWERS = f"""
SELECT id_error, file_name, row_no, causa_raiz, correcao, origem, usuario_feedback,
       count(*) OVER (PARTITION BY id_error) AS candidates
FROM ({NEWEST_REFINED_FILE})
WHERE id_error IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY id_error)
"""

MAPPED_ANSWERS = """
SELECT id_error, row_no, nullif(description, '') AS description, id_regra, nullif(causa_raiz, '') AS causa_raiz,
       nullif(correcao, '') AS correcao, count(*) OVER (PARTITION BY id_error) AS candidates
FROM knowledge_base
WHERE id_error IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY id_error)
"""

PARSED_GENERATION_REPLIES = f"""
WITH rated AS (
    SELECT *, if(contains(reply_text, 'CONFIANCA:'), regexp_extract({_extract_section_sql("CONFIANCA:")}, '[^{_WHITESPACE_CHARS}]+'),
                 'BAIXA') AS word,
           reply_text IS NULL OR error_text IS NOT NULL OR word = '' AS failed
    FROM model_replies WHERE kind = 'answer'
)
SELECT reply_id, id_error,
       if(failed, 'ERRO_GERACAO', {_extract_section_sql("CAUSA_RAIZ:", "CORRECAO:")}) AS causa_raiz,
       if(failed, 'ERRO_GERACAO', {_extract_section_sql("CORRECAO:", "CONFIANCA:")}) AS correcao,
       if(failed, 'ERRO', word) AS confianca, if(failed, 'ERRO', 'INFERIDO') AS origem
FROM rated
"""


def _build_answers_sql(refined: str) -> str:
    """Build the SQL for a run's answers. The ``refined`` query must return at most one row per error."""
    return f"""
    WITH consolidated AS (
        SELECT DISTINCT ON (id_error) id_error, [causa_raiz, correcao, 'CONSOLIDADO', 'MUITO_ALTA'] AS a1
        FROM ({CONSOLIDATED_ANSWERS})
        ORDER BY feedbacks_positivos DESC, causa_raiz NULLS FIRST, correcao NULLS FIRST
    ),
    refined AS (SELECT id_error, [causa_raiz, correcao, 'REFINADO_FEEDBACK', 'ALTA'] AS a2 FROM ({refined})),
    mapped AS (
        SELECT DISTINCT ON (id_error) id_error, [causa_raiz, correcao, 'MAPEADO', 'ALTA'] AS a3
        FROM knowledge_base ORDER BY row_no DESC
    ),
    inferred AS (
        SELECT DISTINCT ON (id_error) id_error, [causa_raiz, correcao, origem, confianca] AS a4
        FROM ({PARSED_GENERATION_REPLIES}) ORDER BY reply_id DESC
    ),
    chosen AS (
        SELECT *, coalesce(a1, a2, a3, a4, ['ERRO_GERACAO', 'ERRO_GERACAO', 'ERRO', 'ERRO']) AS a
        FROM error_catalog LEFT JOIN consolidated USING (id_error) LEFT JOIN refined USING (id_error)
        LEFT JOIN mapped USING (id_error) LEFT JOIN inferred USING (id_error)
    )
    SELECT row_no, id_error, description, id_regra, a[1] AS causa_raiz, a[2] AS correcao,
           {_RUN_TIME}::DATE AS data_geracao, {_RUN_TIME} AS data_execucao, 'v20260201_020000' AS versao,
           a[3] AS origem, a[4] AS confianca,
           md5(coalesce(a[1], 'nan') || '|' || coalesce(a[2], 'nan')) AS hash_resposta
    FROM chosen
    WHERE EXISTS (FROM knowledge_base)
    """


GENERATED_ANSWERS = _build_answers_sql(NEWEST_REFINED_ANSWERS)

PENDING_MODEL_CALLS = f"""
WITH subjects AS (
    SELECT 'answer' AS kind, row_no AS subject_id, id_error, id_error AS topic
    FROM ({GENERATED_ANSWERS}) WHERE origem IN ('INFERIDO', 'ERRO')
    UNION SELECT 'refine', id_feedback, id_error, id_feedback FROM ({_OPEN_RATINGS})
),
replies AS (
    SELECT 'answer' AS kind, id_error AS topic, reply_id AS id, origem <> 'ERRO' AS usable
    FROM ({PARSED_GENERATION_REPLIES})
    UNION ALL
    SELECT kind, id_feedback, reply_id, reply_text IS NOT NULL AND error_text IS NULL
    FROM model_replies WHERE kind = 'refine'
)
SELECT kind, subject_id, id_error, count(id) AS attempts, max(id) FILTER (usable) AS reply_id,
       CASE WHEN bool_or(usable) THEN 'reuse' WHEN count(id) > 0 THEN 'retry' ELSE 'send' END AS action
FROM subjects LEFT JOIN replies USING (kind, topic)
GROUP BY 1, 2, 3
"""

ANSWERS_BY_ORIGIN = f"""
SELECT origem, count(row_no) AS answer_count, count(DISTINCT id_error) AS error_count,
       coalesce(answer_count / nullif(sum(answer_count) OVER (), 0), 0) AS share
FROM unnest(['CONSOLIDADO', 'REFINADO_FEEDBACK', 'MAPEADO', 'INFERIDO', 'ERRO']) AS origins(origem)
LEFT JOIN ({GENERATED_ANSWERS}) USING (origem)
GROUP BY 1
"""

_REFINED_RATINGS = f"""
WITH rewrites AS (
    SELECT DISTINCT ON (id_feedback) id_feedback, reply_text IS NOT NULL AND error_text IS NULL AS answered,
           {_extract_section_sql("CAUSA_RAIZ_REFINADA:", "CORRECAO_REFINADA:")} AS cause,
           {_extract_section_sql("CORRECAO_REFINADA:")} AS correction
    FROM model_replies WHERE kind = 'refine' ORDER BY reply_id DESC
)
SELECT id_feedback, id_error, inconsistencia AS description,
       if(answered AND cause <> '' AND NOT flag_causa_raiz_util, cause, causa_raiz_gerada) AS causa_raiz,
       if(answered AND correction <> '' AND NOT flag_correcao_util, correction, correcao_gerada) AS correcao,
       if(answered, 'REFINADO_FEEDBACK', 'ERRO_REFINAMENTO') AS origem, usuario AS usuario_feedback,
       {_RUN_TIME} AS data_refinamento, data_feedback
FROM ({_OPEN_RATINGS}) LEFT JOIN rewrites USING (id_feedback)
"""

REFINED_ANSWERS = f"SELECT * EXCLUDE (data_feedback) FROM ({_REFINED_RATINGS})"

_OLDEST_REFINEMENTS = f"""
SELECT DISTINCT ON (id_error) * FROM ({_REFINED_RATINGS}) ORDER BY data_feedback NULLS FIRST, id_feedback DESC
"""

NEXT_RUN_ANSWERS = f"""
SELECT row_no, today.id_error, today.origem AS origem_before, tomorrow.origem AS origem_after,
       today.hash_resposta AS hash_before, tomorrow.hash_resposta AS hash_after,
       tomorrow.causa_raiz, tomorrow.correcao
FROM ({GENERATED_ANSWERS}) AS today JOIN ({_build_answers_sql(_OLDEST_REFINEMENTS)}) AS tomorrow USING (row_no)
WHERE (origem_before <> origem_after OR hash_before <> hash_after) AND EXISTS ({_OPEN_RATINGS})
"""

LOADABLE_ANSWER_ROWS = r"""
SELECT * FROM (
    SELECT * REPLACE (
        if(regexp_full_match(data_geracao, '\d{4}-\d\d-\d\d'), try_cast(data_geracao AS DATE), NULL) AS data_geracao,
        if(regexp_full_match(data_execucao, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'),
           try_cast(data_execucao AS TIMESTAMP), NULL) AS data_execucao
    )
    FROM answer_files
)
WHERE id_error IS NOT NULL AND data_execucao IS NOT NULL
"""

_MERGED_HISTORY = f"""
SELECT * FROM answer_history
UNION ALL BY NAME
SELECT * EXCLUDE (row_no) FROM ({LOADABLE_ANSWER_ROWS}) WHERE file_name = 'CSV_output_2026-01-31.csv'
"""

HISTORY_AFTER_INGEST = f"SELECT * EXCLUDE (file_name) FROM ({_MERGED_HISTORY})"

HISTORY_COLUMN_ADDITION = f"""
SELECT data_execucao::DATE AS run_date, count(*) AS row_count, count(file_name) AS rows_with_file,
       max(file_name) AS file_name, count(DISTINCT id_error) AS error_count
FROM ({_MERGED_HISTORY})
GROUP BY 1
"""

BACKFILL_ANSWER_HISTORY = f"""
WITH added AS (
    SELECT DISTINCT ON (id_error, versao) id_error, data_execucao, true AS is_new
    FROM ({LOADABLE_ANSWER_ROWS}) AS entry
    WHERE NOT EXISTS (
        FROM answer_history AS held
        WHERE held.id_error = entry.id_error AND held.versao IS NOT DISTINCT FROM entry.versao
    )
    ORDER BY row_no DESC
)
SELECT data_execucao::DATE AS run_date, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_added, count(DISTINCT id_error) AS error_count
FROM (SELECT * FROM added UNION ALL SELECT id_error, data_execucao, false FROM answer_history)
GROUP BY 1
"""

CURRENT_ANSWERS = f"""
SELECT id_error, data_execucao, causa_raiz, correcao, origem, confianca, hash_resposta,
       count(DISTINCT data_execucao) OVER runs AS run_count, min(data_execucao) OVER runs AS first_run
FROM answer_history
WINDOW runs AS (PARTITION BY id_error)
QUALIFY row_number() OVER (runs ORDER BY {_LATEST_ANSWER_ORDER}) = 1
"""

ANSWER_VERSIONS = """
WITH runs AS (
    SELECT id_error, data_execucao, max(hash_resposta) AS hash_resposta FROM answer_history GROUP BY 1, 2
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY id_error ORDER BY data_execucao)
              - row_number() OVER (PARTITION BY id_error, hash_resposta ORDER BY data_execucao) AS island
    FROM runs
),
stretches AS (
    SELECT id_error, hash_resposta, min(data_execucao) AS valid_from, count(*) AS run_count
    FROM islands GROUP BY id_error, hash_resposta, island
)
SELECT id_error, (row_number() OVER in_time)::INT AS version_no, hash_resposta, valid_from,
       lead(valid_from) OVER in_time AS valid_to, run_count
FROM stretches
WINDOW in_time AS (PARTITION BY id_error ORDER BY valid_from)
"""

_RATED_ANSWERS = f"""
SELECT rating.*, data_execucao, origem, confianca, hash_resposta,
       CASE WHEN data_execucao IS NOT NULL THEN
           causa_raiz_gerada IS NOT DISTINCT FROM causa_raiz AND correcao_gerada IS NOT DISTINCT FROM correcao
       END AS same_text
FROM feedback AS rating
LEFT JOIN answer_history AS answer ON answer.id_error = rating.id_error AND data_execucao <= data_feedback
QUALIFY row_number() OVER (PARTITION BY id_feedback ORDER BY {_LATEST_ANSWER_ORDER}) = 1
"""

FEEDBACK_ANSWER_ASOF = f"""
SELECT id_feedback, id_error, data_feedback, data_execucao, origem, confianca, hash_resposta, same_text
FROM ({_RATED_ANSWERS})
"""

APPROVAL_BY_ORIGIN = f"""
SELECT coalesce(origem, 'N/A') AS origem, coalesce(confianca, 'N/A') AS confianca, count(*) AS ratings,
       count(*) FILTER {IS_APPROVAL} AS approved, count(*) FILTER (NOT flag_causa_raiz_util) AS cause_rejected,
       count(*) FILTER (NOT flag_correcao_util) AS correction_rejected,
       count(DISTINCT nullif(lower(trim(usuario, ' ')), '')) AS reviewers, approved / ratings AS approval_rate
FROM ({_RATED_ANSWERS})
WHERE same_text
GROUP BY 1, 2
"""

_WORD_SETS = r"""
SELECT DISTINCT ON (id_error) id_error, id_regra,
       list_distinct([lower(word) FOR word IN regexp_extract_all(description, '[\p{L}\p{Nd}]+')]) AS words
"""

SIMILAR_KNOWN_ERRORS = f"""
WITH known AS ({_WORD_SETS} FROM knowledge_base WHERE id_error IS NOT NULL ORDER BY row_no DESC),
listed AS ({_WORD_SETS} FROM error_catalog WHERE id_error IS NOT NULL ORDER BY row_no DESC),
pairs AS (
    SELECT listed.id_error, known.id_error AS known_id_error,
           len(list_intersect(listed.words, known.words)) / len(list_distinct(listed.words || known.words))
               AS similarity
    FROM listed JOIN known USING (id_regra)
    WHERE listed.id_error NOT IN (SELECT id_error FROM known) AND list_has_any(listed.words, known.words)
)
SELECT id_error,
       (row_number() OVER (PARTITION BY id_error ORDER BY similarity DESC, known_id_error))::INT AS rank_no,
       known_id_error, similarity
FROM pairs
QUALIFY rank_no <= 3
"""
