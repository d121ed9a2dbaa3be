"""DuckDB reference queries for cross-checking the final output of streaming jobs that do not read XML or ZIP."""

from carimbo.answers.sql import IS_APPROVAL, LOADABLE_ANSWER_ROWS, HAS_SUGGESTION
from carimbo.downloads.sql import LISTED_KEYS, STATE_KEYS

NEW_KEYS = f"""
SELECT chave_acesso, min(row_no) AS row_no FROM ({LISTED_KEYS}) WHERE chave_acesso NOT IN ({STATE_KEYS}) GROUP BY 1
"""

FEEDBACK_CONSOLIDATION = f"""
SELECT id_error, count(*) AS total_feedbacks, count(*) FILTER {IS_APPROVAL} AS positives,
       positives >= 10 AS consolidated,
       (list(data_feedback ORDER BY data_feedback NULLS LAST) FILTER {IS_APPROVAL})[10] AS consolidated_at
FROM feedback
WHERE id_error IS NOT NULL
GROUP BY 1
"""

DAILY_APPROVAL = f"""
WITH rules AS (SELECT DISTINCT ON (id_error) id_error, id_regra FROM error_catalog ORDER BY row_no DESC)
SELECT data_feedback::DATE AS feedback_date, id_regra, count(*) AS ratings,
       count(*) FILTER {IS_APPROVAL} AS approved, count(*) FILTER (NOT {IS_APPROVAL}) AS rejected,
       approved / ratings AS approval_rate
FROM (SELECT DISTINCT * FROM feedback) LEFT JOIN rules USING (id_error)
WHERE data_feedback IS NOT NULL
GROUP BY 1, 2
"""

REFINEMENT_REPLIES = f"""
SELECT reply_id, id_feedback, rating.id_error, data_feedback, replied_at,
       reply_text IS NULL OR error_text IS NOT NULL AS call_failed
FROM (SELECT DISTINCT * FROM feedback WHERE {HAS_SUGGESTION}) AS rating JOIN model_replies USING (id_feedback)
WHERE kind = 'refine' AND replied_at BETWEEN data_feedback AND data_feedback + INTERVAL 24 HOURS
"""

LATEST_FILED_ANSWERS = f"""
SELECT DISTINCT ON (id_error) id_error, file_name, data_execucao, causa_raiz, correcao, origem, confianca,
       hash_resposta
FROM ({LOADABLE_ANSWER_ROWS})
ORDER BY data_execucao DESC, row_no DESC
"""
