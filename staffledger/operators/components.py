"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
never increases the edge count, avoids collecting a node's neighbours in one partition, and shortens
long paths geometrically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from staffledger.operators.skew import join_summary
from staffledger.session import checkpoint


def connected_components(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return each connected ``node`` with the minimum node of its component as ``parent``.

    The minimum nodes themselves are omitted, and edges with a null endpoint are ignored.
    """
    parent_edges = edges.filter(col(src_column) != col(dst_column)).select(
        greatest(src_column, dst_column).alias("node"),
        least(src_column, dst_column).alias("parent"),
    )
    parent_edges = checkpoint(parent_edges.distinct())
    while not _has_converged(parent_edges):
        parent_edges = checkpoint(_small_star(_large_star(parent_edges)))
    return parent_edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_summary(edges, grandparents, ["parent"])
    return joined.select("node", coalesce("least", "parent").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's minimum parent and attach its other parents to that minimum."""
    is_min_parent = col("parent") == col("least")
    child = when(is_min_parent, col("node")).otherwise(col("parent"))
    joined = join_summary(edges, _get_min_parents(edges), ["node"])
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "parent"], "end", "id")
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("links"), bool_or(col("end") == "node").alias("has_parent")
    )
    return degrees.filter(col("has_parent") & (col("links") > 1)).isEmpty()
