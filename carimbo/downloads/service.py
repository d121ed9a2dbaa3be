"""Download archives from the document service, distributing the requests across Spark tasks."""

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from carimbo.downloads.deliveries import HTTP_OK
from carimbo.operators.calls import DEFAULT_WORKERS, call_per_row, describe_failure
from carimbo.sources.snapshot import SCHEMAS

# Takes the keys of one request and returns the HTTP status and the body.
DocumentService = Callable[[list[str]], tuple[int, bytes]]

TIMEOUT_SECONDS = 300

_BATCH_IDS_PER_SECOND = 10**9


@dataclass(frozen=True)
class HttpDocumentService:
    """HTTP client that POSTs a JSON array of keys and receives a ZIP archive of their documents."""

    url: str
    timeout: float = TIMEOUT_SECONDS

    def __call__(self, keys: list[str]) -> tuple[int, bytes]:
        headers = {"Content-Type": "application/json", "Accept": "application/zip"}
        request = urllib.request.Request(
            self.url, json.dumps(keys).encode(), headers, method="POST"
        )
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read()
        except urllib.error.HTTPError as http_error:
            with http_error:
                return http_error.code, b""


def download(
    requests: DataFrame,
    service: DocumentService,
    run_time: datetime,
    workers: int = DEFAULT_WORKERS,
) -> DataFrame:
    """Send every request and record its archive or error, using the ``download_batches`` schema.

    Batch ids increase with the run time, so deliveries from later runs take precedence.
    """
    base_batch_id = (
        int(run_time.replace(tzinfo=UTC).timestamp()) * _BATCH_IDS_PER_SECOND
    )
    batches = requests.select(
        (col("batch_no") + base_batch_id).alias("batch_id"), "requested_keys"
    )
    return call_per_row(
        batches, partial(_fetch_batch, service), SCHEMAS["download_batches"], workers
    )


def _fetch_batch(service: DocumentService, request: dict) -> dict:
    record = {**request, "requested_at": datetime.now(UTC).replace(tzinfo=None)}
    start_time = time.monotonic()
    try:
        status, body = service(request["requested_keys"])
    except Exception as error:
        record["error_text"] = describe_failure(error)
    else:
        record["http_status"] = status
        record.update(
            {"zip_bytes": body}
            if status == HTTP_OK
            else {"error_text": f"HTTP {status}"}
        )
    return {**record, "download_seconds": time.monotonic() - start_time}
