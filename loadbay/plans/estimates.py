"""Approximate aggregations over the plant's largest tables."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators import sketches
from loadbay.sources.tables import read_table


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile load durations per owner."""
    return sketches.duration_quantiles(read_table(spark, data_dir, "run_log"))


def approx_error_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct sessions affected by each error code, per day and over the trailing week."""
    return sketches.error_reach(read_table(spark, data_dir, "error_log"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, lengths and cardinality for each source and target column to help choose keys and types."""
    table_names = ("source_rows", "target_rows")
    return sketches.profile_columns(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lots and steps that account for at least 1% of the target rows."""
    return sketches.find_hot_keys(
        read_table(spark, data_dir, "target_rows"), ["lot_id", "step_id"]
    )
