import pytest
from pyspark.sql.functions import pmod, xxhash64

from carimbo.llm.draws import bounded_sample, with_unique_random_draws
from tests.support.compare import assert_rows, collect_rows


@pytest.mark.parametrize("size", [10, 6_000])
def test_bounded_sample_returns_rows_with_lowest_hashes(spark, size):
    df = spark.range(5_000)
    assert_rows(
        bounded_sample(df, "id", size),
        collect_rows(df.orderBy(pmod(xxhash64("id"), 2**53)).limit(size)),
    )


def test_random_draws_are_unique_and_stable_across_actions(spark):
    draws_df = with_unique_random_draws(
        spark.range(900).selectExpr(
            "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 7 END AS key", "id"
        ),
        0,
    )
    rows = collect_rows(draws_df)
    assert (
        len({row["draw"] for row in rows})
        == len({row["id"] for row in rows})
        == len(rows)
        == 900
    )
    assert_rows(draws_df, rows)
