"""Graph traversal over edge tables of arbitrary depth, in O(log depth) iterations.

Each iteration is materialized to shared storage, which truncates the lineage and survives executor loss.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from carimbo.operators.joins import lookup_join
from carimbo.sources.scratch import materialize


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the root of each node, given one ``(node, parent)`` row per node.

    Adds ``root`` and ``depth``, both null if the path leads to a cycle. Each pointer-jumping iteration doubles
    the distance covered. A path of length n implies paths of every shorter length, so once an iteration resolves
    no new paths, all remaining paths lead to cycles.
    """
    paths = materialize(
        parents.selectExpr(
            "node", "parent", "parent AS reached", "1L AS depth", "false AS ended"
        )
    )
    prev_unresolved_count = None
    while True:
        paths = materialize(_jump_pointers(paths))
        unresolved_count = paths.filter(~col("ended")).count()
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
    return paths.selectExpr(
        "node",
        "parent",
        "IF(ended, reached, NULL) AS root",
        "IF(ended, depth, NULL) AS depth",
    )


def _jump_pointers(paths: DataFrame) -> DataFrame:
    # Both join sides are plain scans and only a write follows, so AQE can split a skewed join key.
    next_hops = paths.selectExpr(
        "node AS reached", "struct(reached, depth, ended) AS next"
    )
    extended_paths = (
        paths.filter(~col("ended"))
        .join(next_hops, "reached", "left")
        .select(
            "node",
            "parent",
            coalesce("next.reached", "reached").alias("reached"),
            (col("depth") + coalesce("next.depth", lit(0))).alias("depth"),
            coalesce("next.ended", lit(True)).alias("ended"),
        )
    )
    return paths.filter("ended").union(extended_paths)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for ``(node, other)`` edges, labelling each component by its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until every component is a star around its smallest node. Edges in the same input batch
    are contracted first, so sorting related edges together reduces the number of iterations.
    """
    input_edges = input_edges.select("node", "other").filter(
        col("node") != col("other")
    )
    edges = materialize(input_edges.mapInArrow(_contract_batches, input_edges.schema))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    members = edges.select(
        explode(array("node", "other")).alias("node"), col("other").alias("component")
    )
    return members.distinct()


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each Arrow batch, linking every node directly to the smallest node in its local component."""
    for batch in batches:
        parents: dict = {}
        for edge in zip(*batch.to_pydict().values()):
            min_root, max_root = sorted(
                _find_root(parents, endpoint) for endpoint in edge
            )
            if min_root != max_root:
                parents[max_root] = min_root
        nodes = list(parents)
        yield pa.record_batch(
            [nodes, [_find_root(parents, node) for node in nodes]], schema=batch.schema
        )


def _find_root(parents: dict, node: object) -> object:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour. Edges point to the smaller node."""
    min_neighbours = edges.groupBy(col("node").alias("centre")).agg(
        F.min("other").alias("lowest")
    )
    joined = lookup_join(
        edges.withColumnRenamed("other", "centre"), min_neighbours, ["centre"], "left"
    )
    return joined.select("node", coalesce("lowest", "centre").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    source = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
    return (
        lookup_join(edges, min_neighbours, ["node"])
        .select(source, "lowest")
        .toDF("node", "other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one star centre, treating each centre as its own centre."""
    centres = edges.select(explode(array("node", "other")).alias("key"), "other")
    has_multiple_centres = F.min("other") != F.max("other")
    return (
        centres.groupBy("key")
        .agg(has_multiple_centres.alias("torn"))
        .filter("torn")
        .isEmpty()
    )
