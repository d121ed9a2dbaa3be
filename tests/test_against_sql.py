"""Check every query that can be expressed in SQL against its reference SQL in DuckDB."""

import pytest

from carimbo.answers import queries as answers
from carimbo.answers import sql as answers_sql
from carimbo.downloads import queries as downloads
from carimbo.downloads import sql as downloads_sql
from carimbo.lines import queries as lines
from carimbo.lines import sql as lines_sql
from carimbo.plans import queries as jobs
from tests.support.compare import assert_rows, run_duckdb_query

REFERENCE_SQL = {
    downloads.pending_key_batches: downloads_sql.PENDING_KEY_BATCHES,
    downloads.key_reconciliation: downloads_sql.KEY_RECONCILIATION,
    lines.access_key_audit: lines_sql.ACCESS_KEY_AUDIT,
    lines.totals_reconciliation: lines_sql.TOTALS_RECONCILIATION,
    lines.tax_amount_audit: lines_sql.TAX_AMOUNT_AUDIT,
    lines.cfop_direction_audit: lines_sql.CFOP_DIRECTION_AUDIT,
    lines.numbering_gaps: lines_sql.NUMBERING_GAPS,
    lines.reused_numbers: lines_sql.REUSED_NUMBERS,
    lines.unit_price_outliers: lines_sql.UNIT_PRICE_OUTLIERS,
    lines.audit_sample: lines_sql.AUDIT_SAMPLE,
    lines.column_completeness: lines_sql.COLUMN_COMPLETENESS,
    lines.monthly_tax_rollup: lines_sql.MONTHLY_TAX_ROLLUP,
    lines.icms_ledger: lines_sql.ICMS_LEDGER,
    lines.interstate_flows: lines_sql.INTERSTATE_FLOWS,
    lines.top_taxed_products: lines_sql.TOP_TAXED_PRODUCTS,
    lines.compact_fiscal_lines: lines_sql.COMPACT_FISCAL_LINES,
    answers.consolidated_errors: answers_sql.CONSOLIDATED_ERRORS,
    answers.consolidated_answers: answers_sql.CONSOLIDATED_ANSWERS,
    answers.open_feedback: answers_sql.OPEN_FEEDBACK,
    answers.open_feedback_stats: answers_sql.OPEN_FEEDBACK_STATS,
    answers.stalled_errors: answers_sql.STALLED_ERRORS,
    answers.newest_refined_answers: answers_sql.NEWEST_REFINED_ANSWERS,
    answers.mapped_answers: answers_sql.MAPPED_ANSWERS,
    answers.parse_generation_replies: answers_sql.PARSED_GENERATION_REPLIES,
    answers.pending_model_calls: answers_sql.PENDING_MODEL_CALLS,
    answers.answers_by_origin: answers_sql.ANSWERS_BY_ORIGIN,
    answers.similar_known_errors: answers_sql.SIMILAR_KNOWN_ERRORS,
    answers.current_answers: answers_sql.CURRENT_ANSWERS,
    answers.answer_versions: answers_sql.ANSWER_VERSIONS,
    answers.feedback_answer_asof: answers_sql.FEEDBACK_ANSWER_ASOF,
    answers.approval_by_origin: answers_sql.APPROVAL_BY_ORIGIN,
    answers.backfill_answer_history: answers_sql.BACKFILL_ANSWER_HISTORY,
    answers.history_column_addition: answers_sql.HISTORY_COLUMN_ADDITION,
    jobs.register_lines_table_job: lines_sql.LINES_BY_ISSUE_DATE,
    jobs.generate_answers_job: answers_sql.GENERATED_ANSWERS,
    jobs.ingest_answer_history_job: answers_sql.HISTORY_AFTER_INGEST,
    jobs.refine_answers_job: answers_sql.REFINED_ANSWERS,
    jobs.next_run_answers: answers_sql.NEXT_RUN_ANSWERS,
}


@pytest.fixture(scope="module")
def results(run_ahead, snapshot):
    return run_ahead(snapshot)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(results, snapshot, awkward_snapshot, query):
    result_df = results[query].result()
    expected = run_duckdb_query(snapshot, REFERENCE_SQL[query])
    assert (
        expected or snapshot != awkward_snapshot
    ), "the awkward snapshot must give every query something to find"
    assert all(list(row) == result_df.columns for row in expected)
    assert_rows(result_df, expected)
