"""Run the fiscal-document jobs on the files under one root folder, or a query on a snapshot folder."""

import argparse
import inspect
import logging
import pkgutil
import time
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from carimbo.answers import queries as answer_queries
from carimbo.answers.files import AnswerFolder
from carimbo.answers.history_table import HistoryTable
from carimbo.answers.text_model import LiveModel, RecordedModel, TextModel
from carimbo.documents import queries as document_queries
from carimbo.documents.error_log import ErrorLog
from carimbo.documents.events import extract_cancellations
from carimbo.documents.parsing import parse_documents
from carimbo.downloads import queries as download_queries
from carimbo.downloads.key_files import KeyState
from carimbo.downloads.keys import KEYS_PER_REQUEST
from carimbo.downloads.refetch import release_unsatisfied_keys
from carimbo.downloads.service import HttpDocumentService
from carimbo.functions.dates import processing_folder_name
from carimbo.learning import queries as learning_queries
from carimbo.lines import maintenance, voiding
from carimbo.lines import queries as line_queries
from carimbo.lines.table import get_lines_table
from carimbo.operators.calls import DEFAULT_WORKERS
from carimbo.plans import extract, flatten
from carimbo.plans import queries as job_queries
from carimbo.plans.environment import Environment
from carimbo.plans.generate import generate_answers
from carimbo.plans.ingest import ingest_answer_history
from carimbo.plans.nightly import NightlyRun
from carimbo.plans.publish import publish_environment
from carimbo.plans.refine import refine_answers
from carimbo.plans.register import register_lines_table
from carimbo.plans.workspace import Workspace
from carimbo.session import build_session
from carimbo.sources.archives import read_archive_folder, unpack_archives
from carimbo.sources.scratch import temporary_scratch
from carimbo.sources.snapshot import SCHEMAS
from carimbo.sources.xml_files import read_xml_folder, watch_xml_folder
from carimbo.streaming import queries as stream_queries
from carimbo.streaming.documents import FlattenStream

Command = Callable[[SparkSession, argparse.Namespace], None]
OptionsBuilder = Callable[[argparse.ArgumentParser], None]

_QUERY_MODULES = (
    document_queries,
    download_queries,
    line_queries,
    answer_queries,
    learning_queries,
    job_queries,
    stream_queries,
)

_WORKSPACE_PATH_FIELDS = [
    field.name for field in fields(Workspace) if field.name != "root"
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Failures raise an exception, resulting in a non-zero exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("carimbo").setLevel(logging.INFO)
    spark = build_session()
    with temporary_scratch(spark):
        args.command(spark, args)


def discover_snapshot_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions that take a session and a snapshot folder, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Download the documents for all unprocessed keys."""
    workspace = _build_workspace(args)
    paths = workspace.key_list, workspace.state, workspace.downloads
    extract.extract_documents(
        spark, *paths, _build_fetcher(spark, args), args.batch_size, args.only_delivered
    )


def _refetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove keys with no usable production document from the processed-key state; see <downloads>/released."""
    workspace = _build_workspace(args)
    production = Environment.PROD
    documents = parse_documents(_read_xml_files(spark, workspace, production), texts=[])
    lines = get_lines_table(spark, production.lines_folder(args.root)).read()
    released_keys_path = (
        f"{workspace.downloads}/released/{args.run_time:%Y%m%d_%H%M%S}.csv"
    )
    release_unsatisfied_keys(
        KeyState(spark, workspace.state), documents, lines, released_keys_path
    )


def _flatten(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the lines table from all of the environment's XML files."""
    files = _read_xml_files(spark, _build_workspace(args), args.environment)
    error_log = _build_error_log(spark, args)
    _require_success(
        flatten.rebuild_lines(
            files, _get_lines_path(args), error_log, strict=not args.lenient
        ).outcome
    )


def _flatten_month(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flatten the monthly landing folder for the run date into <root>/monthly."""
    run_date = args.run_time.date()
    files = read_xml_folder(
        spark, _build_workspace(args).landing, processing_folder_name(run_date)
    )
    _require_success(
        flatten.flatten_month(
            files, f"{args.root}/monthly", run_date, _build_error_log(spark, args)
        ).outcome
    )


def _flatten_archives(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the lines table from the environment's ZIP files in the landing folder."""
    archives = read_archive_folder(
        spark, _build_workspace(args).landing, args.environment.subfolder
    )
    members = unpack_archives(archives.filter(args.environment.owns_file()))
    _require_success(
        flatten.flatten_archives(
            members, _get_lines_path(args), _build_error_log(spark, args)
        ).outcome
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the lines table from the environment's current input folder and register it on success."""
    workspace = _build_workspace(args)
    run_date = args.run_time.date()
    files = read_xml_folder(
        spark, workspace.landing, args.environment.input_folder(run_date)
    )
    _require_success(
        publish_environment(files, workspace, run_date, args.environment)
        .first()
        .outcome
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally flatten the environment's landing files, once each, into <root>/streamed/<lines folder>."""
    job = FlattenStream(spark, args.environment.lines_folder(f"{args.root}/streamed"))
    paths = (
        _build_workspace(args).landing,
        f"{job.output}/arrivals",
        args.environment.subfolder,
    )
    while True:
        with temporary_scratch(spark):
            job.catch_up(
                watch_xml_folder(spark, *paths).filter(args.environment.owns_file())
            )
        if args.interval is None:
            return
        time.sleep(args.interval)


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append documents that are not yet in the lines table."""
    table = get_lines_table(spark, _get_lines_path(args), with_origin=True)
    files = _read_xml_files(spark, _build_workspace(args), args.environment)
    maintenance.append_documents(table, files, _build_error_log(spark, args))


def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert documents into the lines table, replacing earlier versions."""
    table = get_lines_table(spark, _get_lines_path(args), with_origin=True)
    files = _read_xml_files(spark, _build_workspace(args), args.environment)
    maintenance.upsert_documents(table, files, _build_error_log(spark, args))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate the lines table and compact its small files."""
    maintenance.compact(get_lines_table(spark, _get_lines_path(args), with_origin=True))


def _remove_cancelled(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move the rows of cancelled documents from the lines table to <lines folder>_voided."""
    workspace = _build_workspace(args)
    files = _read_xml_files(spark, workspace, args.environment).unionByName(
        read_xml_folder(spark, workspace.events)
    )
    table, voided_table = (
        get_lines_table(spark, _get_lines_path(args) + suffix, with_origin=True)
        for suffix in ("", "_voided")
    )
    voiding.remove_cancelled(table, voided_table, extract_cancellations(files))


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the lines folder as an external table."""
    register_lines_table(
        spark, args.root, args.environment, _build_workspace(args).database
    )


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the answer file for the run date."""
    workspace = _build_workspace(args)
    input_paths = workspace.catalog, workspace.knowledge_base, workspace.feedback
    generate_answers(
        spark, *input_paths, workspace.answers, args.run_time, _model(spark, args)
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the run date's answer file to the history table."""
    workspace = _build_workspace(args)
    ingest_answer_history(
        spark, workspace.answers, workspace.history, args.run_time.date()
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the history table with missing rows from all answer files."""
    workspace = _build_workspace(args)
    HistoryTable(spark, workspace.history).backfill(
        AnswerFolder(spark, workspace.answers).read_all_answers()
    )


def _refine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the refined answer file for the run date."""
    workspace = _build_workspace(args)
    refine_answers(
        spark,
        workspace.feedback,
        workspace.knowledge_base,
        workspace.answers,
        args.run_time,
        _model(spark, args),
    )


def _nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run extract, flatten, register, generate, ingest and refine. Rerun with the same --run-time to resume."""
    workspace = _build_workspace(args)
    files = read_xml_folder(
        spark, workspace.landing, args.environment.subfolder
    ).filter(args.environment.owns_file())
    pipeline = NightlyRun(
        spark,
        workspace,
        args.environment,
        args.run_time,
        files,
        _build_fetcher(spark, args),
        _model(spark, args),
    )
    pipeline.run().show()
    _require_success(pipeline.flatten_outcome())


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a snapshot folder."""
    result = discover_snapshot_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_workspace(args: argparse.Namespace) -> Workspace:
    return Workspace.under(
        args.root,
        **{
            name: path
            for name in _WORKSPACE_PATH_FIELDS
            if (path := getattr(args, name))
        },
    )


def _get_lines_path(args: argparse.Namespace) -> str:
    return args.environment.lines_folder(args.root)


def _build_error_log(spark: SparkSession, args: argparse.Namespace) -> ErrorLog:
    return ErrorLog(
        spark, _build_workspace(args).errors, args.environment, args.run_time.date()
    )


def _read_xml_files(
    spark: SparkSession, workspace: Workspace, environment: Environment
) -> DataFrame:
    landing_files = read_xml_folder(spark, workspace.landing, environment.subfolder)
    return landing_files.unionByName(
        extract.read_extracted_files(spark, workspace.downloads)
    ).filter(environment.owns_file())


def _require_success(outcome: str) -> None:
    if outcome != flatten.Outcome.SUCCEEDED:
        logging.getLogger(__name__).error(
            "flattening ended with %s: see the error log", outcome
        )
        raise SystemExit(1)


def _build_fetcher(spark: SparkSession, args: argparse.Namespace) -> extract.Fetch:
    if args.responses:
        return extract.make_replay_fetcher(
            spark.read.schema(SCHEMAS["download_batches"]).parquet(args.responses)
        )
    responses_path = f"{_build_workspace(args).downloads}/responses"
    return extract.make_service_fetcher(
        HttpDocumentService(args.service_url), responses_path, args.download_workers
    )


def _model(spark: SparkSession, args: argparse.Namespace) -> TextModel:
    if args.replies:
        return RecordedModel(
            spark.read.schema(SCHEMAS["model_replies"]).parquet(args.replies)
        )
    return LiveModel(pkgutil.resolve_name(args.model), args.model_workers)


def _workspace_options(parser: argparse.ArgumentParser) -> None:
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    parser.add_argument(
        "--root", required=True, help="the folder that holds the standard layout"
    )
    parser.add_argument(
        "--environment",
        type=Environment,
        choices=list(Environment),
        default=Environment.DEV,
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=now,
        help="in UTC; by default now",
    )
    for name in _WORKSPACE_PATH_FIELDS:
        parser.add_argument(
            f"--{name.replace('_', '-')}", help="instead of the standard layout's"
        )


def _service_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--service-url", help="where requests for documents are posted"
    )
    source_group.add_argument(
        "--responses", help="a Parquet table of recorded responses"
    )
    parser.add_argument(
        "--download-workers",
        type=int,
        default=DEFAULT_WORKERS,
        help="requests at a time",
    )


def _model_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--model",
        metavar="MODULE:FUNCTION",
        help="takes a prompt and returns the reply",
    )
    source_group.add_argument("--replies", help="a Parquet table of recorded replies")
    parser.add_argument(
        "--model-workers", type=int, default=DEFAULT_WORKERS, help="calls at a time"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="carimbo", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *option_builders: OptionsBuilder
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in option_builders:
            add_options(subparser)
        return subparser

    extract_parser = add_command(
        "extract", _extract, _workspace_options, _service_options
    )
    extract_parser.add_argument(
        "--batch-size", type=int, default=KEYS_PER_REQUEST, help="keys per request"
    )
    extract_parser.add_argument(
        "--only-delivered", action="store_true", help="keep keys without a file pending"
    )
    add_command("refetch", _refetch, _workspace_options)
    flatten_parser = add_command("flatten", _flatten, _workspace_options)
    flatten_parser.add_argument(
        "--lenient", action="store_true", help="accept empty and repeated groups"
    )
    add_command("flatten-month", _flatten_month, _workspace_options)
    add_command("flatten-archives", _flatten_archives, _workspace_options)
    add_command("publish", _publish, _workspace_options)
    watch_parser = add_command("watch", _watch, _workspace_options)
    watch_parser.add_argument(
        "--interval", type=float, help="seconds between looks; by default it looks once"
    )
    add_command("append", _append, _workspace_options)
    add_command("upsert", _upsert, _workspace_options)
    add_command("compact", _compact, _workspace_options)
    add_command("remove-cancelled", _remove_cancelled, _workspace_options)
    add_command("register", _register, _workspace_options)
    add_command("generate", _generate, _workspace_options, _model_options)
    add_command("ingest", _ingest, _workspace_options)
    add_command("backfill", _backfill, _workspace_options)
    add_command("refine", _refine, _workspace_options, _model_options)
    add_command(
        "nightly", _nightly, _workspace_options, _service_options, _model_options
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_snapshot_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "data_dir", help="a folder with one <table>.parquet per input"
    )
    query_parser.add_argument(
        "--output",
        help="a new Parquet folder for the result; by default a few rows are shown",
    )
    return parser
