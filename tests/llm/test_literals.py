from bisect import bisect_left

import pytest
from pyspark.sql.functions import col

from carimbo.llm.literals import array_literal, count_below
from tests.support.compare import assert_rows


@pytest.mark.parametrize(
    "entries", [[], [4], [0, 2, 2, 2, 5, 9, 9], [*range(-4, 12, 2)]]
)
def test_count_below_matches_bisect_left(spark, entries):
    values_df = spark.range(-6, 14).selectExpr("nullif(id, 13) AS value")
    actual_df = values_df.select(
        "value",
        count_below(array_literal(entries, "array<long>"), col("value"), len(entries)),
    )
    assert_rows(
        actual_df.toDF("value", "below"),
        [*((n, bisect_left(entries, n)) for n in range(-6, 13)), (None, 0)],
    )
