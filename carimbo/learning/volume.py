"""Forecast daily document counts per state, as a baseline for detecting missing downloads."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    countDistinct,
    explode,
    lit,
    median,
    sequence,
    try_divide,
    weekday,
)

from carimbo.functions.dates import parse_iso_date
from carimbo.functions.text import is_known, fill_missing
from carimbo.sources.scratch import materialize


def compute_daily_volumes(lines: DataFrame) -> DataFrame:
    """Count distinct documents per issuer state and issue date, as ``actual``."""
    return (
        lines.filter(is_known("chave_acesso"))
        .groupBy(
            fill_missing("emisor_uf"),
            parse_iso_date(col("data_emissao")).alias("issue_date"),
        )
        .agg(countDistinct("chave_acesso").alias("actual"))
        .filter(col("issue_date").isNotNull())
    )


def forecast_volumes(
    lines: DataFrame, last_known: date, horizon_days: int = 14
) -> DataFrame:
    """Return ``actual`` and ``forecast`` for ``horizon_days`` after ``last_known``, training on all days up to it.

    The forecast is the national median for the weekday times the state's share of national volume. Pooling captures
    weekly seasonality for states with too little data of their own, and the median is robust to spikes on sale days.
    """
    volumes = materialize(compute_daily_volumes(lines))
    is_training = col("issue_date") <= last_known
    date_spine = explode(
        sequence(F.min("issue_date"), lit(last_known + timedelta(horizon_days)))
    )
    series = materialize(
        volumes.filter(is_training)
        .groupBy("emisor_uf")
        .agg(date_spine.alias("issue_date"))
        .join(volumes, ["emisor_uf", "issue_date"], "left")
        .fillna(0, ["actual"])
        .withColumn("weekday", weekday("issue_date"))
    )
    training = series.filter(is_training)
    national_totals = training.groupBy("issue_date", "weekday").agg(
        F.sum("actual").alias("country")
    )
    weekday_medians = national_totals.groupBy("weekday").agg(
        median("country").alias("typical")
    )
    share = try_divide(F.sum("actual"), F.sum("country"))
    state_shares = (
        training.join(national_totals, "issue_date")
        .groupBy("emisor_uf")
        .agg(share.alias("share"))
    )
    return (
        series.filter(~is_training)
        .join(state_shares, "emisor_uf")
        .join(weekday_medians, "weekday", "left")
        .selectExpr(
            "emisor_uf",
            "issue_date",
            "actual",
            "coalesce(share * typical, 0D) AS forecast",
        )
    )
