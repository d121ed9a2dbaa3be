"""Near-duplicate detection using LSH banding of HyperMinHash sketches, verified on the full shingle sets.

Documents that share a band fall into one bucket. A bucket may hold a third of the corpus, so its pairs are never
enumerated:

1. Documents with identical shingle sets are linked and reduced to one representative.
2. Each bucket's most central document is its leader. Each document is compared with its most frequent leader, first
   by sketch estimate and then exactly. It joins the leader's cluster (the ``clan`` column) if they match, and
   otherwise starts its own. This resolves most groups in linear time.
3. Buckets that still span multiple clusters are merged into comparison groups (the ``arena`` column). Each set is
   encoded as a diff against the group's leader, which is lossless and compact for near duplicates. A document is
   pruned if the shingles exclusive to its cluster rule out a match with any other cluster.
4. The remaining documents are compared in tiles of bounded size, each emitting only edges that connect two clusters.

Bucket sizes are never capped, and no candidate is skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    every,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from carimbo.llm import hyperminhash
from carimbo.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_by_size,
)
from carimbo.llm.hyperminhash import BUCKETS, get_set_sizes, build_shingle_sets
from carimbo.llm.texts import SLICE_BYTES, map_texts, sanitize_text
from carimbo.operators.graph import connected_components
from carimbo.operators.joins import lookup_join
from carimbo.sources.scratch import materialize, materialize_with_cleanup

Count = int | np.ndarray | Column

# A tile compares two blocks of up to roughly this many diff shingles. Each document counts as at least MIN_WEIGHT.
BLOCK_SHINGLES = 1 << 19
MIN_WEIGHT = 1 << 8
# Small diffs are cheap to replicate across tiles, so they are spread over tasks well before a block is full.
SMALL_BLOCK_ROWS = 32
MAX_SMALL_BLOCKS = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"shingles need a word, and the threshold must be above 0 and at most 1: {self}"
            )

    def reached(
        self, intersection_size: Count, size_sum: Count
    ) -> bool | np.ndarray | Column:
        """Check exactly whether two sets meet the threshold, given their intersection size and summed sizes."""
        numerator, denominator = self._ratio
        return denominator * intersection_size >= numerator * (
            size_sum - intersection_size
        )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        return self.reached(
            len(np.intersect1d(left, right, assume_unique=True)), len(left) + len(right)
        )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``component_id`` (the smallest key in its component) and ``kept``.

    Keys must be integers. A text that is null or has no words has no shingles and matches nothing. Rows that share
    a key are treated as one document with the matches of all its texts, and each produces an output row. A row with
    a null key matches nothing, has no component and is kept. Empty input returns no rows. Other columns are not read.
    """
    texts = docs.select(
        col(key).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    signatures = materialize(_compute_signatures(texts, similarity))
    components = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_duplicate_components(
            texts, signatures, similarity, block_shingles
        ),
    )
    return signatures.join(components, "id", "left").select(
        col("id").alias(key),
        "n_shingles",
        coalesce("component", "id").alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest key in each group, preserving all columns regardless of their names.

    Rows that share a key are deduplicated to one, chosen by a hash of the text. All rows with a null key are kept.
    """
    groups = near_duplicate_groups(
        docs.select(key, text).toDF("id", "text"), similarity, "id"
    ).filter("id IS NOT NULL")
    key_flags = groups.groupBy("id").agg(
        every("kept").alias("kept"), (count("*") > 1).alias("repeated")
    )
    duplicates = materialize(key_flags.filter("repeated OR NOT kept"))
    rows = docs.select(
        col(key).cast("long").alias("id"),
        xxhash64(text).alias("draw"),
        struct("*").alias("row"),
    )
    rows = rows.filter("id IS NOT NULL")
    # Deduplicating by key sorts full texts on both sides of the shuffle, so skip it when keys are unique.
    if not duplicates.filter("repeated").isEmpty():
        rows = rows.groupBy("id").agg(min_by("row", "draw").alias("row"))
    # An anti join would be pushed below the aggregation and shuffle duplicate rows before they are reduced.
    deduplicated = rows.join(duplicates, "id", "left").filter("kept IS NOT false")
    return deduplicated.select("row.*").union(docs.filter(col(key).isNull()))


def _find_duplicate_components(
    texts: DataFrame,
    signatures: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return ``(id, component)`` for every document that is connected to a smaller id."""
    valid_signatures = signatures.filter("id IS NOT NULL AND n_shingles > 0")
    representatives = materialize(
        valid_signatures.groupBy("digest", "bands").agg(
            F.min("id").alias("id"), count("*").alias("size")
        )
    )
    exact_matches = valid_signatures.join(
        representatives.filter("size > 1").selectExpr("digest", "id AS other"), "digest"
    )
    members = materialize(_find_shared_buckets(representatives))
    candidates = materialize(
        _with_sketches(lookup_join(texts, _choose_leaders(members), ["id"]), similarity)
    )
    clusters = materialize(_assign_leader_clusters(candidates, similarity))
    diffs = materialize(
        _with_shingle_diffs(
            _build_comparison_groups(members, clusters), candidates, similarity
        )
    )
    edges = (
        exact_matches.select("id", "other")
        .union(clusters.select("id", "clan"))
        .union(
            _compare_in_tiles(
                materialize(_prune_candidates(diffs, similarity)),
                similarity,
                block_shingles,
            )
        )
    )
    components = connected_components(
        materialize(edges.toDF("node", "other").filter("node != other"))
    )
    return components.filter("node != component").withColumnRenamed("node", "id")


def _join_aggregate(df: DataFrame, aggregate: DataFrame, key: str) -> DataFrame:
    """Join an aggregate to ``df``, materializing it first so adaptive query execution can split skewed keys in ``df``."""
    return df.join(materialize(aggregate), key)


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each text's ``n_shingles``, a 128-bit ``digest`` of its shingle set, and its LSH keys (``bands``)."""
    band_width = hyperminhash.choose_band_width(similarity.threshold)

    def compute_batch_signatures(batch: pa.Array) -> pa.Array:
        sets = build_shingle_sets(batch, similarity.width)
        keys = hyperminhash.compute_band_keys(
            hyperminhash.build_sketches(sets), band_width
        )
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
        )
        bands = to_list_array(keys.ravel(), np.arange(len(sets) + 1) * keys.shape[1])
        return pa.StructArray.from_arrays(
            [get_set_sizes(sets), digests, bands], ["n_shingles", "digest", "bands"]
        )

    signature = map_texts(
        "text",
        compute_batch_signatures,
        "n_shingles long, digest binary, bands array<long>",
    )
    return texts.select("id", signature.alias("summary")).select("id", "summary.*")


def _find_shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return ``(bucket, id, leader)`` for buckets with at least two documents.

    The leader is the member whose buckets have the largest total size. Among edited copies of a text, this is the
    least edited copy, which is similar to the most others.
    """
    entries = representatives.select("id", explode("bands").alias("bucket"))
    shared_entries = _join_aggregate(
        entries, entries.groupBy("bucket").count().filter("count > 1"), "bucket"
    )
    centrality = F.sum("count").over(Window.partitionBy("id"))
    members = materialize(
        shared_entries.select("bucket", "id", centrality.alias("centrality"))
    )
    leaders = members.groupBy("bucket").agg(
        F.max(struct("centrality", "id")).alias("leader")
    )
    return _join_aggregate(members.select("bucket", "id"), leaders, "bucket")


def _choose_leaders(members: DataFrame) -> DataFrame:
    """Return ``(id, leader)`` with each document's most frequent leader other than itself, or itself if none exists."""
    priority = struct(col("leader.id") != col("id"), "count", "leader")
    leader_counts = members.repartition("id").groupBy("id", "leader").count()
    return leader_counts.groupBy("id").agg(
        max_by("leader.id", priority).alias("leader")
    )


def _with_sketches(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add ``n_shingles`` and ``registers``. Recomputing for candidates is cheaper than storing them for all rows."""

    def compute_batch_sketches(batch: pa.Array) -> pa.Array:
        sets = build_shingle_sets(batch, similarity.width)
        registers = pa.array(
            [row.tobytes() for row in hyperminhash.build_sketches(sets)], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [get_set_sizes(sets), registers], ["n_shingles", "registers"]
        )

    sketch = map_texts(
        "text", compute_batch_sketches, "n_shingles long, registers binary"
    )
    is_first = (row_number().over(Window.partitionBy("id").orderBy("text")) == 1).alias(
        "first_text"
    )
    return (
        candidates.distinct()
        .select("*", is_first, sketch.alias("sketch"))
        .select("*", "sketch.*")
        .drop("sketch")
    )


def _assign_leader_clusters(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(id, clan)``, where the cluster is the leader's id for a verified match, else the document's own id."""

    @arrow_udf("boolean")
    def is_possible_match(
        left: pa.Array, right: pa.Array, n_left: pa.Array, n_right: pa.Array
    ) -> pa.Array:
        sizes = np.asarray(n_left), np.asarray(n_right)
        return pa.array(
            hyperminhash.may_reach_threshold(
                _decode_registers(left),
                _decode_registers(right),
                *sizes,
                similarity.threshold,
            )
        )

    @arrow_udf("boolean")
    def is_verified_match(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            [
                similarity.links(*sets)
                for sets in _iter_shingle_set_pairs(left, right, similarity)
            ],
            pa.bool_(),
        )

    leaders = candidates.selectExpr(
        "id AS leader",
        "registers AS its_registers",
        "n_shingles AS its_shingles",
        "text AS its_text",
    )
    candidate_pairs = (
        candidates.filter("id != leader")
        .select("id", "leader", "registers", "n_shingles")
        .join(leaders.drop("its_text"), "leader")
        .filter(
            is_possible_match(
                "registers", "its_registers", "n_shingles", "its_shingles"
            )
        )
    )
    verified_pairs = (
        candidates.select("id", "leader", "text")
        .join(candidate_pairs, "id", "left_semi")
        .join(leaders.select("leader", "its_text"), "leader")
        .filter(is_verified_match("text", "its_text"))
    )
    assignments = verified_pairs.select("id", "leader").union(
        candidates.select("id", lit(None))
    )
    return assignments.groupBy("id").agg(
        coalesce(F.max("leader"), col("id")).alias("clan")
    )


def _build_comparison_groups(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return ``(arena, id, clan)`` for multi-cluster buckets, merging those whose leaders are in the same cluster.

    This way, duplicates that share a bucket in every band are compared once rather than once per band.
    """
    clustered_members = members.join(clusters, "id")
    leader_cluster = F.max(when(col("id") == col("leader.id"), col("clan")))
    buckets = clustered_members.groupBy("bucket").agg(
        leader_cluster.alias("arena"), expr("min(clan) != max(clan) AS open")
    )
    return (
        _join_aggregate(clustered_members, buckets.filter("open"), "bucket")
        .select("arena", "id", "clan")
        .distinct()
    )


def _with_shingle_diffs(
    comparison_groups: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each document's ``n_shingles``, and its ``extra`` and ``missing`` shingles relative to the group leader."""

    @arrow_udf("extra array<long>, missing array<long>")
    def diff_shingles(texts: pa.Array, leader_texts: pa.Array) -> pa.Array:
        extra, missing = [], []
        for left, right in _iter_shingle_set_pairs(texts, leader_texts, similarity):
            extra.append(np.setdiff1d(left, right, assume_unique=True))
            missing.append(np.setdiff1d(right, left, assume_unique=True))
        return pa.StructArray.from_arrays(
            [_sets_to_list_array(extra), _sets_to_list_array(missing)],
            ["extra", "missing"],
        )

    leaders = candidates.filter("first_text").selectExpr(
        "id AS arena", "text AS its_text"
    )
    pairs = (
        comparison_groups.join(candidates, "id")
        .join(leaders, "arena")
        .withColumn("difference", diff_shingles("text", "its_text"))
    )
    return pairs.select("arena", "id", "clan", "n_shingles", "difference.*")


def _prune_candidates(diffs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep only documents that could still match another cluster in their comparison group.

    A shingle found in every member of a cluster and nowhere else in the group cannot count towards a cross-cluster
    match. A document is kept if its remaining shingles could be enough to match the group's smallest document. This
    avoids comparing boilerplate, and heavily edited copies of a popular text, with everything that resembles them.
    """
    cluster_sizes = diffs.groupBy("arena", "clan").agg(count("*").alias("holders"))
    exclusive_counts = (
        diffs.select("arena", "clan", explode("extra").alias("shingle"))
        .groupBy("arena", "shingle")
        .agg(
            F.min("clan").alias("clan"),
            F.max("clan").alias("last"),
            count("*").alias("holders"),
        )
        .filter("clan = last")
        .groupBy("arena", "clan", "holders")
        .agg(count("*").alias("exclusive"))
        .join(cluster_sizes, cluster_sizes.columns)
    )
    min_sizes = diffs.groupBy("arena").agg(F.min("n_shingles").alias("smallest"))
    max_overlap = col("n_shingles") - coalesce("exclusive", lit(0))
    can_match = similarity.reached(
        max_overlap, col("n_shingles") + greatest("smallest", max_overlap)
    )
    with_bounds = lookup_join(
        lookup_join(diffs, exclusive_counts, ["arena", "clan"], "left"),
        min_sizes,
        ["arena"],
    )
    return with_bounds.filter(can_match).selectExpr(
        "arena", "id", "clan", "n_shingles", "concat(extra, missing) AS differs"
    )


def _compare_in_tiles(
    candidates: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return ``(clan, other)`` edges between matching clusters within each comparison group.

    The leader's cluster and the other clusters are hash-partitioned into separate blocks (``hosts`` and ``guests``),
    with the other clusters' blocks numbered first. A tile pairs one of those blocks with itself or any later block,
    so the leader's cluster, which usually holds most of the rows, is never compared with itself.
    """
    is_other_cluster = col("clan") != col("arena")
    diff_size = size("differs")

    def compute_block_count(condition: Column) -> Column:
        def conditional_sum(value: Column) -> Column:
            return F.sum(when(condition, value).otherwise(0))

        min_blocks = (
            conditional_sum(
                least(greatest(diff_size, lit(MIN_WEIGHT)), lit(block_shingles))
            )
            / block_shingles
        )
        small_block_limit = least(
            lit(MAX_SMALL_BLOCKS), block_shingles / (conditional_sum(diff_size) + 1)
        )
        return ceil(
            greatest(
                min_blocks,
                least(count_if(condition) / SMALL_BLOCK_ROWS, small_block_limit),
            )
        )

    block_counts = candidates.groupBy("arena").agg(
        compute_block_count(is_other_cluster).alias("guests"),
        compute_block_count(~is_other_cluster).alias("hosts"),
        expr("min(clan) != max(clan) AS open"),
    )
    block = expr(
        "IF(clan != arena, pmod(xxhash64(id), guests), guests + pmod(xxhash64(id), hosts))"
    )
    paired_blocks = explode(
        expr("sequence(0L, guests + IF(clan != arena, hosts, 0) - 1)")
    )
    replicated = _join_aggregate(
        candidates, block_counts.filter("open"), "arena"
    ).select(
        "arena",
        "clan",
        "n_shingles",
        "differs",
        block.alias("block"),
        paired_blocks.alias("partner"),
    )
    tiles = replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _link_clusters(tile, similarity)

    return tiles.groupBy("arena", "low", "high").applyInArrow(
        compare_tile, "clan long, other long"
    )


def _link_clusters(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare a tile's two blocks exactly, emitting edges only between clusters that are not yet connected.

    This produces fewer edges than input rows. The symmetric difference of two sets equals the symmetric difference
    of their diffs against the leader.
    """
    clusters, blocks, sizes = (
        np.asarray(tile[name]) for name in ("clan", "block", "n_shingles")
    )
    diffs = tile["differs"].combine_chunks()
    lengths = np.asarray(diffs.value_lengths())
    codes = np.asarray(diffs.flatten().dictionary_encode().indices)
    offsets = lengths_to_offsets(lengths)
    postings = offsets_to_row_indices(offsets)[np.argsort(codes)]
    posting_offsets = lengths_to_offsets(np.bincount(codes))
    components, edges = clusters.copy(), []
    for row in np.flatnonzero(blocks == blocks.min()):
        row_codes = codes[offsets[row] : offsets[row + 1]]
        counts = posting_offsets[row_codes + 1] - posting_offsets[row_codes]
        posting_indices = np.repeat(
            posting_offsets[row_codes] - lengths_to_offsets(counts)[:-1], counts
        ) + np.arange(counts.sum())
        symmetric_diff_sizes = (
            lengths[row]
            + lengths
            - 2 * np.bincount(postings[posting_indices], minlength=len(clusters))
        )
        is_match = similarity.reached(
            (sizes[row] + sizes - symmetric_diff_sizes) // 2, sizes[row] + sizes
        )
        for other in np.flatnonzero(is_match & (components != components[row])):
            if components[other] != components[row]:
                edges.append((clusters[row], clusters[other]))
                components[components == components[other]] = components[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["clan", "other"])


def _iter_shingle_set_pairs(
    left: pa.Array, right: pa.Array, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for rows in slice_by_size(
        np.asarray(pc.binary_length(left)) + np.asarray(pc.binary_length(right)),
        SLICE_BYTES,
    ):
        yield from zip(
            build_shingle_sets(left[rows], similarity.width),
            build_shingle_sets(right[rows], similarity.width),
        )


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(sets).view(np.int64), lengths_to_offsets(get_set_sizes(sets))
    )


def _decode_registers(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(-1, BUCKETS)
