"""Comparison of two table snapshots: changed rows, changed fields and row count reconciliation."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from loadbay.functions.change_text import (
    format_actor,
    format_change,
    classify_change,
    diff_fields,
)
from loadbay.functions.names import column
from loadbay.functions.times import timestamp_ntz_literal
from loadbay.operators.loads import align_to_target


@dataclass(frozen=True)
class Actor:
    """The user who made a change, and the host and module it came from."""

    user: str
    os_user: str | None = None
    host: str | None = None
    module: str | None = None


def _get_compared_fields(
    before_df: DataFrame, revision: str | None
) -> list[StructField]:
    return [field for field in before_df.schema if field.name != revision]


def _diff_snapshots(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str], revision: str | None
) -> DataFrame:
    """Return the changed keys with their ``_old`` and ``_new`` row structs, null for a missing row.

    A single aggregation over both snapshots deduplicates each side and pairs the rows in one shuffle.
    """
    row = F.struct(
        *(column(field.name) for field in _get_compared_fields(before_df, revision))
    )
    rank = F.struct(F.lit(0) if revision is None else column(revision))
    is_new = F.col("_is_new")
    old_df = before_df
    new_df = align_to_target(after_df, before_df.schema)
    combined_df = old_df.withColumn("_is_new", F.lit(False)).unionByName(
        new_df.withColumn("_is_new", F.lit(True))
    )
    pairs_df = combined_df.groupBy(*keys).agg(
        F.max_by(row, F.when(~is_new, rank)).alias("_old"),
        F.max_by(row, F.when(is_new, rank)).alias("_new"),
    )
    return pairs_df.filter(~F.col("_old").eqNullSafe(F.col("_new")))


def build_change_log(
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    actor: Actor,
    as_of: datetime,
    revision: str | None = None,
) -> DataFrame:
    """Return one audit row per key that was inserted, updated or deleted between two snapshots.

    If a snapshot has several different rows for a key, pass a ``revision`` column to keep the row
    with the highest revision. That column is excluded from the comparison.
    """
    old_row, new_row = F.col("_old"), F.col("_new")
    return _diff_snapshots(before_df, after_df, keys, revision).select(
        *keys,
        timestamp_ntz_literal(as_of).alias("modified_on"),
        format_actor(F.lit(actor.user), F.lit(actor.os_user)).alias("modified_by"),
        format_actor(F.lit(actor.host), F.lit(actor.module)).alias("modified_through"),
        classify_change(old_row, new_row).alias("modification_type"),
        format_change(
            old_row, new_row, _get_compared_fields(before_df, revision)
        ).alias("modifications"),
    )


def get_field_changes(
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    revision: str | None = None,
) -> DataFrame:
    """Return one row per changed field of each updated key, with the old and new values as strings."""
    fields = [
        field
        for field in _get_compared_fields(before_df, revision)
        if field.name not in keys
    ]
    old_row, new_row = F.col("_old"), F.col("_new")
    updated_df = _diff_snapshots(before_df, after_df, keys, revision).filter(
        old_row.isNotNull() & new_row.isNotNull()
    )
    field_diffs_df = updated_df.select(
        *keys, F.inline(diff_fields(old_row, new_row, fields))
    )
    return field_diffs_df.filter(F.col("column_name").isNotNull())


def reconcile(
    source_df: DataFrame, target_df: DataFrame, by: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Count the total, matched and unmatched rows on each side per ``by`` group, including duplicates.

    ``keys_missing`` counts source keys that have no rows in the target. Three successively coarser
    aggregations replace the joins, and the first one collapses duplicate rows.
    """
    combined_df = source_df.withColumn("_in_source", F.lit(True)).unionByName(
        target_df.withColumn("_in_source", F.lit(False))
    )
    row_counts_df = combined_df.groupBy(*map(column, source_df.columns)).agg(
        F.count_if("_in_source").alias("source_count"),
        F.count_if(~F.col("_in_source")).alias("target_count"),
    )
    count_aggs = [
        F.sum(name).alias(name) for name in ("source_count", "target_count", "matched")
    ]
    grouped_by_key = row_counts_df.withColumn(
        "matched", F.least("source_count", "target_count")
    ).groupBy(*by, *keys)
    return (
        grouped_by_key.agg(*count_aggs)
        .groupBy(*by)
        .agg(
            *count_aggs,
            F.sum(F.col("source_count") - F.col("matched")).alias("only_source"),
            F.sum(F.col("target_count") - F.col("matched")).alias("only_target"),
            F.count_if(F.col("target_count") == 0).alias("keys_missing"),
        )
    )
