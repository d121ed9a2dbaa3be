"""Exact nearest neighbours by Jaccard similarity, without comparing all pairs in a block.

Each set's words are sorted by ascending frequency. The intersection of two sets equals the intersection of their
suffixes (the ``tail`` column), starting at their rarest shared word. This allows two lossless optimizations:

* Sets with the same suffix are compared once. Among candidates with the same suffix, only the ``k`` smallest can
  rank in the top k, so very frequent words and templated texts add almost no cost.
* Rare words are probed first. A frequent word is then probed only if its suffix is long enough to reach the
  similarity already found, and pairs are pruned the same way (the prefix and position filters of Xiao et al.,
  "Top-k Set Similarity Joins", 2009).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from carimbo.operators.dedupe import top_n_per_group
from carimbo.operators.joins import lookup_join, salted_join
from carimbo.sources.scratch import materialize

# Words found in at most this many candidates are probed in the first pass. Affects performance, never the result.
RARE_WORD_CANDIDATES = 200

# Scoring a pair costs far more than passing a row through, so salting starts well below the usual rows per task.
_PAIRS_PER_SALT = 100_000


def find_nearest_sets(
    targets_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    rare_threshold: int = RARE_WORD_CANDIDATES,
) -> DataFrame:
    """Return each target's ``k`` most similar candidates among those in its block that share a word with it.

    Both inputs have ``id`` (unique), ``block`` and ``words`` (an array without duplicates). Returns ``id``,
    ``candidate``, ``similarity`` and ``rank_no``; ties go to the smaller candidate ID.
    """
    suffixes_df = materialize(_build_word_suffixes(targets_df, candidates_df))
    probes_df = suffixes_df.filter("is_target")
    postings_df = top_n_per_group(
        suffixes_df.filter("NOT is_target"),
        ["block", "tail"],
        ["size", "id"],
        k,
        "_rank",
    )
    is_rare = col("holders") <= rare_threshold

    rare_probes_df = probes_df.filter(is_rare).withColumn("floor", lit(0.0))
    rare_matches_df = materialize(
        _select_top_matches(
            _match_probes(rare_probes_df, postings_df.filter(is_rare), k), k
        )
    )
    thresholds_df = rare_matches_df.filter(col("rank_no") == k).select(
        "id", col("similarity").alias("floor")
    )
    frequent_probes_df = (
        probes_df.filter(~is_rare)
        .join(thresholds_df, "id", "left")
        .fillna(0.0, ["floor"])
        .filter(size("tail") / col("size") >= col("floor"))
    )
    return _select_top_matches(
        rare_matches_df.drop("rank_no").union(
            _match_probes(frequent_probes_df, postings_df.filter(~is_rare), k)
        ),
        k,
    )


def _build_word_suffixes(targets_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return one row per set and word, with the suffix starting there, for words on both sides of the block."""
    sets_df = targets_df.withColumn("is_target", lit(True)).unionByName(
        candidates_df.withColumn("is_target", lit(False))
    )
    exploded_df = materialize(
        sets_df.filter(col("block").isNotNull()).select(
            "is_target",
            "id",
            "block",
            size("words").alias("size"),
            explode("words").alias("word"),
        )
    )
    shared_words_df = (
        exploded_df.groupBy("block", "word")
        .agg(
            count_if(~col("is_target")).alias("holders"),
            bool_or("is_target").alias("wanted"),
        )
        .filter("holders > 0 AND wanted")
    )
    sorted_sets_df = (
        lookup_join(exploded_df, shared_words_df, ["block", "word"])
        .groupBy("is_target", "id", "block", "size")
        .agg(sort_array(collect_list(struct("holders", "word"))).alias("by_rarity"))
    )
    return sorted_sets_df.selectExpr(
        "*", "by_rarity.word AS words", "posexplode(by_rarity) AS (place, entry)"
    ).select(
        "is_target",
        "id",
        "block",
        "size",
        "entry.*",
        F.slice("words", col("place") + 1, size("words")).alias("tail"),
    )


def _match_probes(probes_df: DataFrame, postings_df: DataFrame, k: int) -> DataFrame:
    """Return each probe's top candidates. Scores are exact at a pair's rarest shared word and lower elsewhere."""
    suffix_keys = ["block", "tail", "size"]
    candidates_df = postings_df.selectExpr(
        "block", "word", "id AS candidate", "tail AS its_tail", "size AS its_size"
    )
    unique_probes_df = probes_df.groupBy(*suffix_keys, "word").agg(
        F.min("floor").alias("floor")
    )
    position_filter = _jaccard_similarity(least(size("tail"), size("its_tail"))) >= col(
        "floor"
    )
    pairs_df = salted_join(
        unique_probes_df,
        candidates_df,
        ["block", "word"],
        condition=position_filter,
        rows_per_task=_PAIRS_PER_SALT,
    )
    similarity = _jaccard_similarity(col("shared")).alias("similarity")
    scored_df = pairs_df.withColumn("shared", size(array_intersect("tail", "its_tail")))
    top_k_df = top_n_per_group(
        scored_df.select(*suffix_keys, "candidate", similarity),
        suffix_keys,
        [desc("similarity"), "candidate"],
        k,
        "_rank",
    )
    return lookup_join(
        probes_df.select("id", *suffix_keys), top_k_df, suffix_keys
    ).select("id", "candidate", "similarity")


def _jaccard_similarity(intersection_size: Column) -> Column:
    return intersection_size / (col("size") + col("its_size") - intersection_size)


def _select_top_matches(matches_df: DataFrame, k: int) -> DataFrame:
    pairs_df = matches_df.groupBy("id", "candidate").agg(
        F.max("similarity").alias("similarity")
    )
    return top_n_per_group(
        pairs_df, ["id"], [desc("similarity"), "candidate"], k, "rank_no"
    )
