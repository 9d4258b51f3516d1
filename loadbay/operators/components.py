"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.joins import lookup
from loadbay.sources.scratch import materialize


def _get_min_neighbors(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to its minimum neighbor."""
    joined_df = lookup(edges_df, _get_min_neighbors(edges_df), {"node": F.col("low")})
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbors to its minimum neighbor."""
    joined_df = lookup(edges_df, _get_min_neighbors(edges_df), {"node": F.col("high")})
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes_df.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).count() == 0


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` has the columns ``high`` and ``low``, with ``high > low``. The algorithm takes O(log^2 n)
    iterations, where n is the size of the largest component, and never collects a node's adjacency list.
    """
    edges_df = materialize(edges_df.select("high", "low").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df.select(F.col("high").alias("node"), F.col("low").alias("root"))
