"""Flatten one environment's input folder and, only if that succeeds, publish its table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from carimbo.documents.error_log import ErrorLog
from carimbo.plans.environment import Environment
from carimbo.plans.flatten import Outcome, rebuild_lines
from carimbo.plans.register import register_lines_table
from carimbo.plans.workspace import Workspace


def publish_environment(
    files_df: DataFrame,
    workspace: Workspace,
    run_date: date,
    environment: Environment = Environment.DEV,
) -> DataFrame:
    """Flatten and publish the landed files in ``files_df`` that are under the environment's input folder.

    The other environment's folder, log and table are not modified. Returns one summary row with the input and output
    locations, counts, ``outcome``, ``exit_code`` and, if the table was registered, the ``ide_nfref`` column comment.
    """
    spark = files_df.sparkSession
    input_dir = environment.input_folder(run_date)
    error_log = ErrorLog(spark, workspace.errors, environment, run_date)
    input_df = files_df.filter(col("file_path").startswith(f"{input_dir}/"))
    summary = rebuild_lines(
        input_df, environment.lines_folder(workspace.root), error_log
    )
    succeeded = summary.outcome is Outcome.SUCCEEDED
    nfref_comment = None
    if succeeded:
        lines_df = spark.table(
            register_lines_table(spark, workspace.root, environment, workspace.database)
        )
        nfref_comment = lines_df.schema["ide_nfref"].metadata.get("comment")
    return spark.range(1, numPartitions=1).select(
        lit(environment.value).alias("environment"),
        lit(input_dir).alias("input_folder"),
        lit(environment.output_folder).alias("output_folder"),
        lit(environment.table).alias("table_name"),
        lit(summary.files).cast("bigint").alias("file_count"),
        lit(summary.rejected).cast("bigint").alias("rejected_files"),
        lit(summary.lines).cast("bigint").alias("line_count"),
        lit(summary.outcome.value).alias("outcome"),
        lit(0 if succeeded else 1).alias("exit_code"),
        lit(nfref_comment).cast("string").alias("nfref_description"),
    )
