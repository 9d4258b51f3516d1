"""Approximate statistics from mergeable sketches, computed in one pass with fixed memory and no raw row shuffle."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from loadbay.functions.names import column
from loadbay.operators.run_reports import filter_timed_successes

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# Table-wide sketches are first merged in this many groups, so no single task merges them all.
MERGE_GROUPS = 256


def _distinct_sketch(value: Column) -> Column:
    """Build an HLL sketch. Hashing first supports all types and counts empty strings, which HLL would skip."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), HLL_BITS)


def _distinct_estimate(sketches: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches, True))


def _merge_group() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("_group")


def duration_quantiles(
    log_df: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute the exact count, exact maximum and approximate percentiles of successful run durations per owner."""
    quantiles = F.percentile_approx(
        "elapsed_us",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    estimates = (
        quantiles[i].alias(f"p{percentile}_us")
        for i, percentile in enumerate(percentiles)
    )
    runs_by_owner = filter_timed_successes(log_df).groupBy("load_owner")
    return runs_by_owner.agg(
        F.count("*").alias("num_runs"), F.max("elapsed_us").alias("max_us"), *estimates
    )


def error_reach(errors_df: DataFrame) -> DataFrame:
    """Estimate the distinct sessions affected per error code, for each day and its trailing 7-day window."""
    daily_df = errors_df.groupBy(
        "code", F.col("created_on").cast("date").alias("day")
    ).agg(
        F.count("*").alias("num_errors"),
        _distinct_sketch(F.col("session_id")).alias("sessions"),
    )
    exploded_df = daily_df.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )
    is_same_day = F.col("ahead") == 0
    counts_df = exploded_df.groupBy(
        "code", F.date_add("day", "ahead").alias("error_day")
    ).agg(
        F.max(F.when(is_same_day, F.col("num_errors"))).alias("num_errors"),
        F.max(F.when(is_same_day, F.hll_sketch_estimate("sessions"))).alias(
            "sessions_day"
        ),
        _distinct_estimate(F.col("sessions")).alias("sessions_week"),
    )
    return counts_df.filter(F.col("num_errors").isNotNull())


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    def build_column_stats(field: StructField) -> Column:
        value = column(field.name)
        max_bytes = (
            F.max(F.octet_length(value))
            if isinstance(field.dataType, StringType)
            else F.lit(None)
        )
        return F.struct(
            F.lit(field.name.lower()).alias("column_name"),
            F.count("_present").alias("num_rows"),
            F.count(value).alias("num_values"),
            max_bytes.cast("long").alias("max_bytes"),
            _distinct_sketch(value).alias("sketch"),
        )

    # Add an all-null row so an empty table still reports its columns. It does not affect the counts.
    tagged_df = df.withColumns({"_present": F.lit(True), "_group": _merge_group()})
    tagged_df = tagged_df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
    partials_df = tagged_df.groupBy("_group").agg(
        F.array(*map(build_column_stats, df.schema)).alias("columns")
    )
    column_stats_df = partials_df.select(
        F.lit(table_name.lower()).alias("table_name"), F.inline("columns")
    )
    return column_stats_df.groupBy("table_name", "column_name").agg(
        F.sum("num_rows").alias("num_rows"),
        (F.sum("num_rows") - F.sum("num_values")).alias("num_null"),
        F.max("max_bytes").alias("max_bytes"),
        _distinct_estimate(F.col("sketch")).alias("num_distinct"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table's columns: row count, null count, maximum string bytes and approximate distinct count."""
    return reduce(
        DataFrame.unionByName, (_profile_table(name, df) for name, df in tables.items())
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_fraction: float = 0.01
) -> DataFrame:
    """Find values that occur in roughly ``min_fraction`` of the rows or more. Columns must have a common type.

    Returns every value at or above the threshold and none below half of it. The sketch's count error is at
    most ``3.5 * total_rows / max_tracked``, and it is sized to keep that within a tenth of the threshold.
    """
    max_tracked = math.ceil(35 / min_fraction)
    top_k = math.ceil(2 / min_fraction)
    keys_df = df.unpivot([], [column(name) for name in columns], "column_name", "key")
    partials_df = keys_df.groupBy(
        F.lower("column_name").alias("column_name"), _merge_group()
    ).agg(
        F.count("*").alias("num_rows"),
        F.call_function(
            "approx_top_k_accumulate", F.col("key"), F.lit(max_tracked)
        ).alias("sketch"),
    )
    merged_df = partials_df.groupBy("column_name").agg(
        F.sum("num_rows").alias("total_rows"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
        ).alias("sketch"),
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(top_k)
    )
    top_k_df = merged_df.select(
        "column_name",
        F.inline(frequent_items).alias("key_value", "est_rows"),
        "total_rows",
    )
    return top_k_df.filter(
        F.col("key_value").isNotNull()
        & (F.col("est_rows") >= 0.75 * min_fraction * F.col("total_rows"))
    )
