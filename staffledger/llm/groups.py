"""Split large groups into bounded tiles for pairwise comparison, and merge linked components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from staffledger.llm.execution import materialize
from staffledger.operators.components import connected_components
from staffledger.operators.skew import join_summary

TILE_COLUMNS = ["left_block", "right_block"]


def assign_tiles(
    members: DataFrame, group_col: str, node_col: str, is_leading: Column, load: Column
) -> DataFrame:
    """Replicate rows so each pair in a group shares exactly one tile if either row ``is_leading``.

    Within a group, leading and non-leading rows are hash-partitioned into separate blocks, where
    ``load`` is the fraction of a block's capacity that a row uses. A tile pairs a block of leading
    rows, ``left_block``, with itself or with a later ``right_block``; the ``block`` column
    identifies which side a row is on. A tile contains at most two blocks regardless of group size.
    """
    block_counts = members.groupBy(group_col).agg(
        ceil(F.sum(when(is_leading, load).otherwise(0))).alias("leading_blocks"),
        ceil(F.sum(when(is_leading, 0).otherwise(load))).alias("other_blocks"),
    )
    leading_blocks = col("leading_blocks")
    other_blocks = col("other_blocks")
    node_hash = xxhash64(node_col)
    block = when(is_leading, pmod(node_hash, leading_blocks)).otherwise(
        leading_blocks + pmod(node_hash, other_blocks)
    )
    n_partners = when(is_leading, leading_blocks + other_blocks).otherwise(
        leading_blocks
    )
    return (
        join_summary(
            members,
            materialize(block_counts.filter(leading_blocks > 0)),
            [group_col],
            "inner",
        )
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumn("left_block", least("block", "partner"))
        .withColumn("right_block", greatest("block", "partner"))
        .drop("leading_blocks", "other_blocks", "partner")
    )


def add_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add a ``component`` column: the minimum connected node ID, or the row's own if unlinked."""
    parents = components.select(col("node").alias(node_col), "parent")
    joined = join_summary(df, parents, [node_col])
    return joined.withColumn("component", coalesce("parent", node_col)).drop("parent")


def find_multi_component_groups(members: DataFrame, group_col: str) -> DataFrame:
    """Return the members of groups that span multiple components, with an ``is_stray`` flag.

    The flag marks rows outside their group's largest component. Only edges involving those rows can
    still change the components, so a large cluster of already linked near-duplicates is never
    compared with itself again.
    """
    component_sizes = members.groupBy(group_col, "component").count()
    multi_component_groups = (
        component_sizes.groupBy(group_col)
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            count("*").alias("parts"),
        )
        .filter(col("parts") > 1)
        .select(group_col, col("largest.component").alias("largest"))
    )
    joined = join_summary(members, multi_component_groups, [group_col], "inner")
    return joined.withColumn("is_stray", col("component") != col("largest")).drop(
        "largest"
    )


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` from ``component`` to ``other_component``."""
    merges = connected_components(edges, "component", "other_component")
    if merges.isEmpty():
        return components
    relabelled = add_component(
        components.withColumnRenamed("parent", "root"), "root", merges
    )
    return materialize(
        relabelled.select("node", col("component").alias("parent")).union(merges)
    )
