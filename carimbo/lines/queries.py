"""Queries on a snapshot's line item table. Queries that modify the table run on a scratch copy."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from carimbo.documents.events import extract_cancellations
from carimbo.documents.parsing import parse_documents
from carimbo.lines import audits, maintenance, summaries, voiding
from carimbo.lines.table import get_lines_table
from carimbo.sources.parquet_table import ParquetTable
from carimbo.sources.scratch import new_scratch_path
from carimbo.sources.snapshot import DEFAULT_RUN_TIME, read_table
from carimbo.sources.xml_files import read_xml_table


def access_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find access keys that have an invalid format or check digit, or do not match the document header."""
    return audits.find_access_key_failures(_read_lines(spark, data_dir))


def totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose declared totals differ from the sum of their line items."""
    return audits.find_total_mismatches(_read_lines(spark, data_dir))


def tax_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items whose ICMS, PIS, COFINS or IPI amount differs from the tax base times the rate."""
    return audits.find_tax_mismatches(_read_lines(spark, data_dir))


def cfop_direction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operation codes (CFOP) that are inconsistent with the document's direction and states."""
    return audits.find_cfop_mismatches(_read_lines(spark, data_dir))


def numbering_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each issuer's number sequence, which indicate documents that were never fetched."""
    return audits.find_numbering_gaps(_read_lines(spark, data_dir))


def reused_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate document numbers within an issuer's series, which may double-count a sale."""
    return audits.find_duplicate_numbers(_read_lines(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items whose unit price is far from the median for their product class (NCM)."""
    return audits.find_price_outliers(_read_lines(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of five documents per issuer and month."""
    return audits.sample_documents(_read_lines(spark, data_dir))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, default and populated values in each column, per document model."""
    return audits.profile_completeness(_read_lines(spark, data_dir))


def monthly_tax_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outbound sales and taxes by month, state and issuer, with subtotals."""
    return summaries.build_tax_rollup(_read_lines(spark, data_dir))


def icms_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ICMS by issuer, month, operation code (CFOP) and tax status code (CST)."""
    return summaries.build_icms_ledger(_read_lines(spark, data_dir))


def interstate_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice value and rate differential (DIFAL) by origin and destination state."""
    return summaries.summarize_state_flows(_read_lines(spark, data_dir))


def top_taxed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issuer's top ten products by total tax."""
    return summaries.get_top_taxed_products(_read_lines(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers per issuer state and month."""
    return summaries.estimate_distinct_customers(_read_lines(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 unit prices per product class (NCM) and unit."""
    return summaries.estimate_price_quantiles(_read_lines(spark, data_dir))


def compact_fiscal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the table and report each partition's row counts before and after."""
    return maintenance.compact(_copy_of_table(spark, data_dir))


def cancelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cancelled access key with its first cancellation and the matching stored document, if any."""
    return voiding.match_cancellations(
        _load_cancellations(spark, data_dir), _read_lines(spark, data_dir)
    )


def remove_cancelled_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move cancelled documents to a separate table and summarize the retained and voided rows per partition."""
    voided_table = get_lines_table(spark, new_scratch_path(spark))
    return voiding.remove_cancelled(
        _copy_of_table(spark, data_dir),
        voided_table,
        _load_cancellations(spark, data_dir),
    )


def _load_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "event_files").drop("row_no")
    return extract_cancellations(
        read_table(spark, data_dir, "xml_files").unionByName(events)
    )


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fiscal_lines")


def _copy_of_table(spark: SparkSession, data_dir: str) -> ParquetTable:
    table = get_lines_table(spark, new_scratch_path(spark))
    table.append(_read_lines(spark, data_dir))
    return table
