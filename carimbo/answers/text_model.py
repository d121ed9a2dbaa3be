"""Fetch replies to prompts from a live model or a table of recorded replies."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from carimbo.answers.pending_calls import (
    get_pending_calls,
    plan_calls,
    get_reused_replies,
)
from carimbo.answers.vocabulary import ReplyKind
from carimbo.operators.calls import DEFAULT_WORKERS, call_per_row, describe_failure
from carimbo.sources.parquet_table import ParquetTable
from carimbo.sources.scratch import new_scratch_path
from carimbo.sources.snapshot import SCHEMAS

# Takes a prompt and returns the reply. It runs inside Spark tasks, so it must be picklable. It may raise.
CompletionFn = Callable[[str], str | None]


class TextModel(Protocol):
    """Maps prompts to rows with the ``model_replies`` schema. Results of paid calls are cached at ``cache_path``."""

    def replies(
        self, prompts: DataFrame, kind: ReplyKind, cache_path: str | None = None
    ) -> DataFrame: ...


@dataclass(frozen=True)
class RecordedModel:
    """Replays recorded replies from an earlier run or a provider's batch API."""

    recorded: DataFrame

    def replies(
        self, prompts: DataFrame, kind: ReplyKind, cache_path: str | None = None
    ) -> DataFrame:
        """Return all recorded replies of ``kind``. Replies with no matching prompt are ignored downstream."""
        return self.recorded.filter(col("kind") == kind)


@dataclass(frozen=True)
class LiveModel:
    """Calls ``complete`` per prompt, with up to ``workers`` concurrent calls. Failures are recorded, not raised."""

    complete: CompletionFn
    workers: int = DEFAULT_WORKERS

    def replies(
        self, prompts: DataFrame, kind: ReplyKind, cache_path: str | None = None
    ) -> DataFrame:
        """Return a reply for each catalog row or rating, calling the model only if no usable reply is cached.

        New replies are appended to ``cache_path``. Their ``reply_id`` is ``subject_id`` offset past all cached IDs.
        """
        spark = prompts.sparkSession
        cache_table = ParquetTable(
            spark, cache_path or new_scratch_path(spark), SCHEMAS["model_replies"]
        )
        cached_replies = cache_table.read()
        call_plan = plan_calls(prompts, cached_replies, kind)
        id_offset = coalesce(
            cached_replies.select(F.max("reply_id") + 1).scalar(), lit(0)
        )
        requests = get_pending_calls(call_plan).withColumn(
            "reply_id", id_offset + col("subject_id")
        )
        if kind == ReplyKind.REFINE:
            requests = requests.withColumnRenamed("subject_id", "id_feedback")
        new_replies = call_per_row(
            requests,
            partial(_call_model, self.complete),
            SCHEMAS["model_replies"],
            self.workers,
        )
        cache_table.append(new_replies)
        return new_replies.unionByName(get_reused_replies(call_plan, cached_replies))


def _call_model(complete: CompletionFn, request: dict) -> dict:
    try:
        reply = complete(request["prompt"])
        # Encode here so that a reply with invalid text fails only this call rather than the whole Spark task.
        result = {"reply_text": None if reply is None else reply.encode()}
    except Exception as error:
        result = {"error_text": describe_failure(error)}
    return {**request, **result, "replied_at": datetime.now(UTC).replace(tzinfo=None)}
