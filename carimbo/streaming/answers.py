"""Streaming jobs that consume ratings, model replies and answer files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    to_date,
)

from carimbo.answers import feedback
from carimbo.answers.feedback import MIN_APPROVALS
from carimbo.answers.history_table import parse_valid_rows, quarantine_invalid_rows
from carimbo.answers.replies import call_failed
from carimbo.answers.resolution import deduplicate_answers
from carimbo.answers.vocabulary import ReplyKind
from carimbo.operators.dedupe import top_n_per_group
from carimbo.sources.layered_table import LayeredTable, latest, sum_by_key
from carimbo.sources.parquet_table import ParquetTable
from carimbo.streaming.job import StreamingJob

REPLY_DEADLINE = "INTERVAL 24 HOURS"

# Salting spreads the replies to one rating across this many state keys. Changing it requires a new checkpoint.
_REPLY_SALTS = 8


class ConsolidationStream(StreamingJob):
    """Tracks approvals per error. Only the earliest ``MIN_APPROVALS`` timestamps are stored, to bound row size."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = "id_error bigint, total_feedbacks bigint, positives bigint, earliest array<timestamp_ntz>"
        self._table = LayeredTable(spark, f"{output}/status", schema, self._combine)

    def status(self) -> DataFrame:
        """Return each error's rating and approval counts, and whether and when it reached ``MIN_APPROVALS``."""
        return self._table.read().select(
            "id_error",
            "total_feedbacks",
            "positives",
            (col("positives") >= MIN_APPROVALS).alias("consolidated"),
            get("earliest", MIN_APPROVALS - 1).alias("consolidated_at"),
        )

    def prepare(self, ratings: DataFrame) -> DataFrame:
        valid_ratings = ratings.filter(col("id_error").isNotNull())
        return valid_ratings.select(
            "id_error", "data_feedback", feedback.is_approval().alias("approved")
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        counts = batch_df.groupBy("id_error").agg(
            count("*").alias("total_feedbacks"), count_if("approved").alias("positives")
        )
        approvals = batch_df.filter(col("approved") & col("data_feedback").isNotNull())
        earliest_approvals = top_n_per_group(
            approvals, ["id_error"], ["data_feedback"], MIN_APPROVALS, "place"
        )
        approval_times = earliest_approvals.select(
            "id_error", array("data_feedback").alias("earliest")
        )
        self._table.add(
            counts.unionByName(approval_times, allowMissingColumns=True), label
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        sorted_times = sort_array(flatten(collect_list("earliest")))
        return df.groupBy("id_error").agg(
            F.sum("total_feedbacks").alias("total_feedbacks"),
            F.sum("positives").alias("positives"),
            F.slice(sorted_times, 1, MIN_APPROVALS).alias("earliest"),
        )


class DailyApprovalStream(StreamingJob):
    """Counts approvals and rejections per day and validation rule, deduplicating repeated submissions."""

    def __init__(self, spark: SparkSession, output: str, catalog: DataFrame) -> None:
        super().__init__(spark, output)
        schema = "feedback_date date, id_regra bigint, ratings bigint, approved bigint, rejected bigint"
        self._table = LayeredTable(
            spark, f"{output}/daily", schema, sum_by_key(["feedback_date", "id_regra"])
        )
        self._rules = deduplicate_answers(
            catalog.select("id_error", "row_no", "id_regra")
        )

    def rates(self) -> DataFrame:
        return self._table.read().withColumn(
            "approval_rate", col("approved") / col("ratings")
        )

    def prepare(self, ratings: DataFrame) -> DataFrame:
        classified_ratings = ratings.filter(col("data_feedback").isNotNull()).select(
            "id_feedback",
            "id_error",
            to_date("data_feedback").alias("feedback_date"),
            feedback.is_approval().alias("approved"),
            (feedback.is_cause_rejected() | feedback.is_correction_rejected()).alias(
                "rejected"
            ),
        )
        return classified_ratings.dropDuplicates(["id_feedback"])

    def apply(self, batch_df: DataFrame, label: str) -> None:
        # Aggregate before the join to avoid skew: a heavily rated error contributes only one row per day.
        counts = batch_df.groupBy("feedback_date", "id_error").agg(
            count("*").alias("ratings"),
            *(count_if(name).alias(name) for name in ("approved", "rejected")),
        )
        self._table.add(counts.join(self._rules, "id_error", "left"), label)


class ReplyPairingStream(StreamingJob):
    """Joins suggestions to model replies within ``REPLY_DEADLINE``, in any arrival order, and appends to ``pairs``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = (
            "reply_id bigint, id_feedback bigint, id_error bigint, data_feedback timestamp_ntz, "
            "replied_at timestamp_ntz, call_failed boolean"
        )
        self.pairs = ParquetTable(spark, f"{output}/pairs", schema)

    def prepare(self, ratings: DataFrame, replies: DataFrame) -> DataFrame:
        suggestions = (
            ratings.filter(feedback.has_suggestion() & col("data_feedback").isNotNull())
            .select("id_feedback", "id_error", "data_feedback")
            .dropDuplicates(["id_feedback"])
            .withColumn("salt", explode(sequence(lit(0), lit(_REPLY_SALTS - 1))))
        )
        refinements = replies.filter(
            (col("kind") == ReplyKind.REFINE) & col("id_feedback").isNotNull()
        )
        salted_replies = refinements.select(
            "reply_id",
            "id_feedback",
            "replied_at",
            call_failed().alias("call_failed"),
            pmod(F.hash("reply_id"), _REPLY_SALTS).alias("salt"),
        )
        is_on_time = col("replied_at").between(
            col("data_feedback"), expr(f"data_feedback + {REPLY_DEADLINE}")
        )
        return salted_replies.join(suggestions, ["id_feedback", "salt"]).filter(
            is_on_time
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.pairs.append(batch_df, label)


class CurrentAnswersStream(StreamingJob):
    """Upserts the latest answer per error into ``answers``. Rows missing a required field go to ``quarantine``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = (
            "id_error bigint, file_name string, data_execucao timestamp_ntz, causa_raiz string, correcao string, "
            "origem string, confianca string, hash_resposta string, row_no bigint"
        )
        keep_latest = latest(["id_error"], ["data_execucao", "row_no"])
        self.answers = LayeredTable(spark, f"{output}/answers", schema, keep_latest)
        self.quarantine = f"{output}/quarantine"

    def prepare(self, answer_files: DataFrame) -> DataFrame:
        return answer_files

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.answers.add(parse_valid_rows(batch_df), label)
        quarantine_invalid_rows(batch_df, self.quarantine, label)
