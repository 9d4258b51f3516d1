"""Skew-resistant running aggregates per key.

A standard window sends all rows of a key to one task. A ``Timeline`` first counts the rows per key.
Small keys use a standard window. Hot keys are range-partitioned into consecutive slices; each slice
is scanned independently and merged with a one-row aggregate of the preceding slices.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadbay.operators.joins import lookup
from loadbay.sources.scratch import materialize, materialize_with_metrics

# Session setting for the row count above which a key is split into slices.
SLICE_ROWS_SETTING = "spark.loadbay.sliceRows"
DEFAULT_SLICE_ROWS = 100_000
SLICES_PER_SHUFFLE_PARTITION = 8

_SLICE = "_slice"
_UNSLICED = -1


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be merged. Nulls are ignored."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> MergeableAggregate:
    """Build a mergeable sum, which is null for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def max_aggregate(value: Column) -> MergeableAggregate:
    """Build a mergeable maximum. For a struct whose first field is a timestamp, this selects the latest row."""
    return MergeableAggregate(value, F.max, F.greatest)


def min_aggregate(value: Column) -> MergeableAggregate:
    """Build a mergeable minimum. For a struct whose first field is a timestamp, this selects the earliest row."""
    return MergeableAggregate(value, F.min, F.least)


def _assign_slices(
    df: DataFrame, range_cols: Sequence[str], num_slices: int
) -> DataFrame:
    """Assign slice IDs by range partitioning, and materialize them so recomputation cannot change them."""
    return materialize(
        df.repartitionByRange(num_slices, *range_cols).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and ordered within each key. Successive scans share one shuffle."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_slices: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Build a timeline sorted by ``order``, which must be unique per key. With no keys, all rows form one group."""
        spark_conf = df.sparkSession.conf
        rows_per_slice = int(
            spark_conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        num_partitions = int(spark_conf.get("spark.sql.shuffle.partitions"))
        if not keys:
            return cls(_assign_slices(df, order, num_partitions), keys, order, True)

        key_hash = F.xxhash64(*keys)
        key_counts_df = (
            df.groupBy(key_hash.alias("key_hash"))
            .count()
            .filter(F.col("count") > rows_per_slice)
        )
        hot_keys_df, metrics = materialize_with_metrics(
            key_counts_df, size=F.sum("count")
        )
        if not metrics["size"]:
            return cls(df.withColumn(_SLICE, F.lit(_UNSLICED)), keys, order, False)

        skewed_df, unskewed_df = (
            lookup(df, hot_keys_df, {"key_hash": key_hash}, how)
            for how in ("left_semi", "left_anti")
        )
        num_slices = min(
            math.ceil(metrics["size"] / rows_per_slice),
            SLICES_PER_SHUFFLE_PARTITION * num_partitions,
        )
        sliced_df = _assign_slices(skewed_df, [*keys, *order], num_slices)
        return cls(
            unskewed_df.withColumn(_SLICE, F.lit(_UNSLICED)).unionByName(sliced_df),
            keys,
            order,
            True,
        )

    def before(self, **aggregates: MergeableAggregate) -> Self:
        """Add one column per aggregate, computed over the key's strictly earlier rows."""
        return self._scan(aggregates, F.asc)

    def after(self, **aggregates: MergeableAggregate) -> Self:
        """Add one column per aggregate, computed over the key's strictly later rows."""
        return self._scan(aggregates, F.desc)

    def preceding(self, output_col: str, value_col: str, count: int) -> Self:
        """Add an array of the previous ``count`` values of a non-null column, newest first."""
        window = self._within_slice(F.asc)
        local_lags = F.array_compact(
            F.array(
                *(
                    F.lag(value_col, offset).over(window)
                    for offset in range(1, count + 1)
                )
            )
        )
        if not self.has_slices:
            return replace(self, rows=self.rows.withColumn(output_col, local_lags))

        ranked_df = self._sliced_rows().withColumn(
            "_back", F.row_number().over(self._within_slice(F.desc))
        )
        slice_tails_df = (
            ranked_df.filter(F.col("_back") <= count)
            .groupBy(*self.keys, _SLICE)
            .agg(
                F.sort_array(F.collect_list(F.struct("_back", value_col)))[
                    value_col
                ].alias(output_col)
            )
        )
        preceding_tails = F.collect_list(output_col).over(
            self._across_slices(F.asc).rowsBetween(-count, -1)
        )
        joined_df = self._with_carry(
            slice_tails_df, {output_col: F.flatten(F.reverse(preceding_tails))}
        )
        merged_lags = F.coalesce(
            F.slice(F.concat(local_lags, F.col("_carry")[output_col]), 1, count),
            local_lags,
        )
        return replace(
            self, rows=joined_df.withColumn(output_col, merged_lags).drop("_carry")
        )

    def with_columns(self, **columns: Column) -> Self:
        """Add row-level derived columns between scans."""
        return replace(self, rows=self.rows.withColumns(columns))

    def to_frame(self) -> DataFrame:
        """Return the DataFrame with all added columns, dropping the internal slice ID."""
        return self.rows.drop(_SLICE)

    def _scan(
        self,
        aggregates: dict[str, MergeableAggregate],
        direction: Callable[[str], Column],
    ) -> Self:
        local_window = self._within_slice(direction).rowsBetween(
            Window.unboundedPreceding, -1
        )
        local_exprs = {
            name: agg.aggregate(agg.value).over(local_window)
            for name, agg in aggregates.items()
        }
        if not self.has_slices:
            return replace(self, rows=self.rows.withColumns(local_exprs))

        partial_exprs = (
            agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
        )
        cross_slice_window = self._across_slices(direction).rowsBetween(
            Window.unboundedPreceding, -1
        )
        joined_df = self._with_carry(
            self._sliced_rows().groupBy(*self.keys, _SLICE).agg(*partial_exprs),
            {
                name: agg.aggregate(F.col(name)).over(cross_slice_window)
                for name, agg in aggregates.items()
            },
        )
        merged_exprs = {
            name: agg.merge(F.col("_carry")[name], local_exprs[name])
            for name, agg in aggregates.items()
        }
        return replace(self, rows=joined_df.withColumns(merged_exprs).drop("_carry"))

    def _sliced_rows(self) -> DataFrame:
        return self.rows.filter(F.col(_SLICE) != _UNSLICED)

    def _within_slice(self, direction: Callable[[str], Column]) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE).orderBy(
            *map(direction, self.order)
        )

    def _across_slices(self, direction: Callable[[str], Column]) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(direction(_SLICE))

    def _with_carry(
        self, partials_df: DataFrame, carry_exprs: dict[str, Column]
    ) -> DataFrame:
        """Join each slice to its carry-over values. Spark broadcasts them if their materialized size allows."""
        slice_key = F.struct(*self.keys, _SLICE)
        carry = F.struct(*(expr.alias(name) for name, expr in carry_exprs.items()))
        carry_df = partials_df.select(slice_key.alias("_piece"), carry.alias("_carry"))
        return self.rows.join(
            materialize(carry_df), slice_key == F.col("_piece"), "left"
        ).drop("_piece")
