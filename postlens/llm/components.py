"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.relational import with_group_aggregates
from postlens.sources.scratch import materialize


def _make_edge(src: Column | str, dst: Column | str) -> Column:
    return F.struct(src, dst).cast("struct<node: long, other: long>")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.inline(F.array(_make_edge("node", "other"), _make_edge("other", "node")))
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], ["other"], least=F.least(F.min("other"), F.col("node"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    bounds = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.max("other").alias("greatest"))
    )
    return not bounds.filter(F.col("least") < F.least("node", "greatest")).count()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where the root is the minimum id in its component.

    Each row of ``edges`` must hold two different ids. The number of iterations is logarithmic in the component size.
    Each iteration is materialized to shared storage, and high-degree nodes are spread across tasks to avoid skew.
    """
    src, dst = edges.columns
    oriented_edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")
    )
    while not _is_star_forest(oriented_edges):
        large_star = _with_min_neighbour(_symmetrize_edges(oriented_edges)).filter(
            F.col("other") > F.col("node")
        )
        small_star = _with_min_neighbour(
            large_star.select(
                F.col("other").alias("node"), F.col("least").alias("other")
            ).distinct()
        )
        relinked_node = F.when(
            F.col("other") == F.col("least"), F.col("node")
        ).otherwise(F.col("other"))
        oriented_edges = materialize(
            small_star.select(
                relinked_node.alias("node"), F.col("least").alias("other")
            )
        )
    return oriented_edges.distinct().toDF("node", "root")
