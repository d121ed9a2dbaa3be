"""Schemas and readers for snapshots: folders with every input table exported as ``<table>.parquet``."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from carimbo.documents.layout import LINE_SCHEMA

# Snapshot queries never read the system clock, so their results are reproducible. By default they use this
# run time and load the answer file for this date.
DEFAULT_RUN_TIME = datetime(2026, 2, 1, 2, 0, 0)
DEFAULT_LOAD_DATE = date(2026, 1, 31)

# ``row_no`` is the row's position in its source file. The sequence may have gaps.
SCHEMAS = {
    "xml_files": "file_path string, landed_at timestamp_ntz, xml_text string",
    "event_files": "row_no bigint, file_path string, landed_at timestamp_ntz, xml_text string",
    "download_batches": (
        "batch_id bigint, requested_at timestamp_ntz, requested_keys array<string>, http_status int, "
        "error_text string, zip_bytes binary, download_seconds double, upload_seconds double"
    ),
    "key_list": "row_no bigint, raw_key string",
    "processed_keys": "raw_key string",
    "fiscal_lines": LINE_SCHEMA,
    "error_catalog": "row_no bigint, id_error bigint, description string, id_regra bigint",
    "knowledge_base": (
        "row_no bigint, id_error bigint, description string, id_regra bigint, causa_raiz string, "
        "correcao string"
    ),
    "feedback": (
        "id_feedback bigint, id_error bigint, inconsistencia string, causa_raiz_gerada string, "
        "correcao_gerada string, flag_causa_raiz_util boolean, flag_correcao_util boolean, "
        "sugestao_causa_raiz string, sugestao_correcao string, usuario string, data_feedback timestamp_ntz"
    ),
    "refined_answers": (
        "row_no bigint, file_name string, file_created timestamp_ntz, id_error bigint, description string, "
        "causa_raiz string, correcao string, origem string, usuario_feedback string, data_refinamento string"
    ),
    "model_replies": (
        "reply_id bigint, kind string, id_error bigint, id_feedback bigint, replied_at timestamp_ntz, "
        "reply_text string, error_text string"
    ),
    "answer_history": (
        "id_error bigint, description string, id_regra bigint, causa_raiz string, correcao string, "
        "data_geracao date, data_execucao timestamp_ntz, versao string, origem string, confianca string, "
        "hash_resposta string"
    ),
    "answer_files": (
        "row_no bigint, file_name string, id_error bigint, description string, id_regra bigint, "
        "causa_raiz string, correcao string, data_geracao string, data_execucao string, versao string, "
        "origem string, confianca string, hash_resposta string"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
