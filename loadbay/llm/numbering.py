"""Consecutive row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.operators.joins import lookup
from loadbay.sources.scratch import materialize


def with_group_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add ``output_col``, a zero-based row number within each group. Ties in ``order_by`` get consecutive numbers.

    Range partitioning spreads a large group across many tasks, even when its sort keys are tied. Each task numbers
    its own rows, so the window processes only one count per partition and group. The input is materialized to
    scratch storage twice, so pass a narrow DataFrame.
    """
    sort_keys = [group_col, *order_by, "_arrival"]
    indexed_df = materialize(df.withColumn("_arrival", F.monotonically_increasing_id()))
    sorted_df = (
        indexed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("_arrival")
    )
    numbered_df = materialize(
        sorted_df.withColumns(
            {"_run": F.spark_partition_id(), "_no": F.monotonically_increasing_id()}
        )
    )
    partition_stats_df = numbered_df.groupBy(group_col, "_run").agg(
        F.min("_no").alias("_first"), F.count("*").alias("_rows")
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(group_col).orderBy("_run")
    ) - F.col("_rows")
    offsets_df = partition_stats_df.select(
        group_col, "_run", (preceding_count - F.col("_first")).alias("_shift")
    )
    joined_df = lookup(
        numbered_df,
        materialize(offsets_df),
        [group_col, "_run"],
        null_matches=[group_col],
    )
    return joined_df.withColumn(output_col, F.col("_no") + F.col("_shift")).drop(
        "_run", "_no", "_shift"
    )
