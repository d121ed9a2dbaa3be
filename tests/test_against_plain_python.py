"""Check the queries that read XML or ZIP data against the plain Python reference implementation."""

import re
import time
from collections import Counter
from datetime import date
from operator import itemgetter

import pytest
from carimbo.downloads import queries as downloads
from carimbo.lines import queries as lines
from carimbo.plans import queries as jobs
from tests.support import plain
from tests.support.compare import assert_rows, read_table_rows
from tests.support.plain import flatten_documents, group_rows_by, landed_documents


def get_accepted_documents(snapshot):
    return [document for document in landed_documents(snapshot) if document.lines]


def sum_item_values(rows):
    return sum(row["produto_valor_total"] for row in rows)


def extract_first_access_key(text):
    return next(iter(re.findall("[0-9]{44}", text)), None)


def get_listed_rows_by_key(snapshot):
    rows_by_key = group_rows_by(
        read_table_rows(snapshot, "key_list"),
        lambda row: (row["raw_key"] or "").lstrip(" ").strip('"'),
    )
    return {key: rows for key, rows in rows_by_key.items() if key}


def group_batches_by_request_date(snapshot):
    xml_counts = Counter(
        member["batch_id"]
        for member in plain.members(snapshot)
        if member["outcome"] == "xml"
    )
    batches = sorted(
        read_table_rows(snapshot, "download_batches"), key=itemgetter("batch_id")
    )
    for batch in batches:
        batch.update(
            xml=xml_counts[batch["batch_id"]],
            upload_seconds=batch["upload_seconds"] or 0.0,
        )
    return group_rows_by(batches, lambda batch: batch["requested_at"].date())


def test_refetch_keys(spark, snapshot):
    documents_by_key = group_rows_by(
        landed_documents(snapshot),
        lambda document: extract_first_access_key(document.path.split("/")[-1]),
    )
    stored_keys = {
        extract_first_access_key(row["chave_acesso"])
        for row in read_table_rows(snapshot, "fiscal_lines")
    }
    expected = [
        (
            key,
            len(documents_by_key.get(key, [])),
            "unusable_files" if key in documents_by_key else "no_file",
        )
        for key in plain.read_processed_keys(snapshot) - stored_keys
        if not flatten_documents(documents_by_key.get(key, []))
    ]
    assert_rows(downloads.refetch_keys(spark, snapshot), expected)


def test_extract_documents_job(spark, snapshot):
    completed_keys = plain.get_completed_keys(snapshot)
    requested_keys = [
        key
        for batch in read_table_rows(snapshot, "download_batches")
        for key in batch["requested_keys"]
    ]
    status_by_key = dict.fromkeys(requested_keys, "failed") | dict.fromkeys(
        completed_keys, "downloaded"
    )
    status_by_key |= dict.fromkeys(
        plain.read_processed_keys(snapshot), "already_processed"
    )
    file_stems = {name[:-4] for name in plain.build_landing_store(snapshot)}
    expected = [
        (
            key,
            len(rows),
            status_by_key.get(key, "pending"),
            completed_keys.get(key),
            key in file_stems,
        )
        for key, rows in get_listed_rows_by_key(snapshot).items()
    ]
    assert_rows(jobs.extract_documents_job(spark, snapshot), expected)


def test_download_progress(spark, snapshot):
    expected = []
    for request_date, batches in group_batches_by_request_date(snapshot).items():
        file_count = elapsed_seconds = 0
        for batches_done, batch in enumerate(batches, start=1):
            file_count += batch["xml"]
            elapsed_seconds += batch["download_seconds"] + batch["upload_seconds"]
            batch_metrics = (
                len(batch["requested_keys"]),
                batch["xml"],
                batch["xml"] > 0,
                len(batch["zip_bytes"] or b"") / 2**20,
            )
            progress_metrics = (
                file_count,
                100 * batches_done / len(batches),
                (len(batches) - batches_done) * elapsed_seconds / batches_done,
            )
            expected.append(
                (batch["batch_id"], request_date, *batch_metrics, *progress_metrics)
            )
    assert_rows(downloads.download_progress(spark, snapshot), expected)


def test_download_throughput(spark, snapshot):
    expected = []
    for request_date, batches in group_batches_by_request_date(snapshot).items():
        file_count = sum(batch["xml"] for batch in batches)
        download_seconds = sum(
            (
                batch["download_seconds"]
                for batch in batches
                if batch["http_status"] == 200
            ),
            0.0,
        )
        upload_seconds = sum(
            (batch["upload_seconds"] for batch in batches if batch["xml"]), 0.0
        )
        rates = (
            (file_count / download_seconds, file_count / upload_seconds)
            if download_seconds > 0 and upload_seconds > 0
            else (None, None)
        )
        projected_hours = (
            (download_seconds + upload_seconds) / file_count * 2e6 / 3600
            if file_count
            else 0.0
        )
        expected.append(
            (
                request_date,
                len(batches),
                sum(not batch["xml"] for batch in batches),
                file_count,
                download_seconds,
                upload_seconds,
                *rates,
                projected_hours,
            )
        )
    assert_rows(downloads.download_throughput(spark, snapshot), expected)


def test_timed_landing_job(spark, snapshot):
    members_by_batch = group_rows_by(
        (member for member in plain.members(snapshot) if member["member_no"]),
        itemgetter("batch_id"),
    )
    expected = []
    for batch_id in map(
        itemgetter("batch_id"), read_table_rows(snapshot, "download_batches")
    ):
        sizes = [
            member["size_bytes"]
            for member in members_by_batch.get(batch_id, [])
            if member["outcome"] == "xml"
        ]
        expected.append(
            (
                batch_id,
                len(members_by_batch.get(batch_id, [])),
                len(sizes),
                sum(sizes),
                bool(sizes) or None,
            )
        )
    start_time = time.perf_counter()
    log_df = downloads.timed_landing_job(spark, snapshot)
    timing_check = "upload_seconds > 0 AND upload_rate = stored_files / upload_seconds"
    assert_rows(log_df.selectExpr(*log_df.columns[:4], timing_check), expected)
    assert (
        log_df.selectExpr("sum(upload_seconds)").first()[0]
        < time.perf_counter() - start_time
    )
