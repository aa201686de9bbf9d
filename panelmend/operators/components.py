"""Connected components for clustering directly or transitively linked entities.

Edges are contracted with the alternating large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never grows, and a path of n nodes converges in roughly
O(log n) iterations. A node's neighbours are combined only through partial aggregation, regardless of its degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from panelmend.operators.joins import join_dimension
from panelmend.sources.storage import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` must have two columns of the same orderable type. Edges are undirected and may contain duplicates.
    """
    endpoints = greatest("one", "other").alias("high"), least("one", "other").alias(
        "low"
    )
    edges = _deduplicate_links(edges.toDF("one", "other").select(*endpoints))
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "root")


def link_clusters(df: DataFrame, entity_col: str, link_col: str) -> DataFrame:
    """Return each non-null entity with its `cluster_id` (the smallest entity in the cluster) and `cluster_size`.

    Entities are linked when they share a non-null `link_col` value. Each is connected only to the smallest entity
    with that value, so the edge count is linear rather than quadratic in the number of entities sharing it.
    """
    entity_values = (
        df.where(col(entity_col).isNotNull())
        .select(entity_col, link_col)
        .toDF("node", "value")
    )
    entity_values = materialise(entity_values.distinct())
    with_min_df = _with_group_min(
        entity_values.where(col("value").isNotNull()), "value", "node"
    )
    roots = connected_components(with_min_df.select("node", "smallest"))
    members = entity_values.select("node").distinct().join(roots, "node", "left")
    members = members.withColumn("root", coalesce("root", "node"))
    return join_dimension(
        members, roots.groupBy("root").agg(count("*").alias("others")), "root"
    ).select(
        col("node").alias(entity_col),
        col("root").alias("cluster_id"),
        coalesce(col("others") + 1, lit(1)).alias("cluster_size"),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("high").alias("centre")).agg(
        F.min("low").alias("smallest")
    )
    with_min_df = join_dimension(
        edges.withColumnRenamed("low", "centre"), min_neighbours, "centre"
    )
    return _deduplicate_links(
        with_min_df.select("high", coalesce("smallest", "centre").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    source_node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    with_min_df = _with_group_min(edges, "high", "low")
    return _deduplicate_links(
        with_min_df.select(source_node.alias("high"), col("smallest").alias("low"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    symmetric_edges = (
        edges.select("high", "low")
        .union(edges.select("low", "high"))
        .toDF("node", "other")
    )
    degree_aggs = [
        count("*").alias("all"),
        count_if(col("other") < col("node")).alias("smaller"),
    ]
    degrees = symmetric_edges.groupBy("node").agg(*degree_aggs)
    return degrees.where((col("smaller") > 0) & (col("all") > 1)).isEmpty()


def _with_group_min(df: DataFrame, key: str, column: str) -> DataFrame:
    return join_dimension(df, df.groupBy(key).agg(F.min(column).alias("smallest")), key)


def _deduplicate_links(edges: DataFrame) -> DataFrame:
    return materialise(edges.where(col("high") != col("low")).distinct())
