"""Retrieve solved errors similar to an unsolved one, for use as few-shot examples."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col

from carimbo.answers.resolution import deduplicate_answers
from carimbo.functions.text import tokenize
from carimbo.operators.similarity import find_nearest_sets


def find_similar_errors(
    catalog: DataFrame, knowledge_base: DataFrame, top_k: int = 3
) -> DataFrame:
    """For each error not in the knowledge base, return its rule's ``top_k`` known errors by description similarity."""
    known_errors = _tokenize_descriptions(knowledge_base)
    unmatched_errors = _tokenize_descriptions(catalog).join(
        known_errors, "id", "left_anti"
    )
    return find_nearest_sets(unmatched_errors, known_errors, top_k).selectExpr(
        "id AS id_error", "rank_no", "candidate AS known_id_error", "similarity"
    )


def _tokenize_descriptions(errors: DataFrame) -> DataFrame:
    return deduplicate_answers(
        errors.select("id_error", "row_no", "id_regra", "description")
    ).select(
        col("id_error").alias("id"),
        col("id_regra").alias("block"),
        array_distinct(tokenize("description")).alias("words"),
    )
