"""Connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.sources.scratch import materialize


def with_component(df: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, the id of the connected component that contains each row's node.

    Nodes are 64-bit integers. ``edges`` has the columns ``a`` and ``b``, and lists both directions.

    Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018): each iteration permutes the node
    ids and merges every node into the smallest id within two hops. The graph shrinks by a constant
    factor per iteration, so a chain of n nodes takes O(log n) iterations. Ids are permuted with
    XXH64, which is a bijection on 64-bit integers.
    """
    labelled = df.withColumn("component", F.col(node_column))
    while True:
        edges = materialize(edges.filter("a <> b").distinct(), "edges")
        if edges.isEmpty():
            return labelled
        hashed_edges = edges.selectExpr("xxhash64(a) AS a", "xxhash64(b) AS b")
        one_hop_min = hashed_edges.groupBy("b").agg(
            F.expr("least(b, min(a)) AS target")
        )
        two_hop_min = (
            hashed_edges.join(one_hop_min, "b")
            .groupBy("a")
            .agg(F.min("target").alias("target"))
        )
        merges = two_hop_min.withColumnRenamed("a", "source")
        edges = _apply_merges(_apply_merges(hashed_edges, "a", merges), "b", merges)
        labelled = _apply_merges(
            labelled.withColumn("component", F.xxhash64("component")),
            "component",
            merges,
        )


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace the node id in ``column`` with its merge target, if it has one."""
    return (
        df.join(merges.withColumnRenamed("source", column), column, "left")
        .withColumn(column, F.coalesce("target", column))
        .drop("target")
    )
