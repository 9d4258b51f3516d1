"""Pairwise metric correlations, each computed over only the snapshots that contain both metrics.

A self-join would expand a snapshot of 90 metrics into 4,005 rows. Instead, each task uses matrix
multiplication on a batch of snapshots and emits one row of partial sums per metric pair.
If there are too many metrics for one matrix, they are hashed into tiles that are processed in pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.operators.joins import lookup
from loadbay.operators.metrics import deduplicate_metrics
from loadbay.sources.scratch import materialize_with_metrics
from loadbay.sources.tables import SNAPSHOT_KEY

TILE_METRICS = 250

_SUMS_SCHEMA = (
    "metric_a string, metric_b string, n bigint, products double, sum_a double, sum_b double, "
    "squares_a double, squares_b double, low_a double, low_b double, high_a double, high_b double"
)


def _sum_batches(snapshots: DataFrame) -> DataFrame:
    """Compute partial sums per metric pair for each Arrow batch.

    The helpers are closures, which Spark serializes by value, so executors need not import this package.
    """

    def compute_pairwise_min(values: np.ndarray, present: np.ndarray) -> np.ndarray:
        """Return a matrix whose entry (a, b) is the minimum of metric a over snapshots that also contain b."""
        sort_indices = np.argsort(values, axis=0).T
        return np.array(
            [
                values[order[present[order].argmax(axis=0)], a]
                for a, order in enumerate(sort_indices)
            ]
        )

    def sum_block(cells: pa.ListArray, is_cross_tile: bool) -> pa.RecordBatch:
        flat = cells.flatten()
        encoded = flat.field("metric_name").dictionary_encode()
        names, metric_indices = np.unique(
            encoded.dictionary.to_numpy(zero_copy_only=False), return_inverse=True
        )
        metric_indices = metric_indices[encoded.indices.to_numpy()]
        tiles = np.zeros(len(names))
        values = np.full((len(cells), len(names)), np.nan)
        tiles[metric_indices] = flat.field("tile").to_numpy()
        values[cells.value_parent_indices().to_numpy(), metric_indices] = flat.field(
            "value"
        ).to_numpy()

        present = ~np.isnan(values)
        weights = present.astype(float)
        filled = np.nan_to_num(values)
        pair_counts = weights.T @ weights
        a, b = np.nonzero(
            np.triu(pair_counts, 1)
            * (np.not_equal.outer(tiles, tiles) == is_cross_tile)
        )
        sums = {
            "metric_a": names[a],
            "metric_b": names[b],
            "n": pair_counts[a, b].astype("int64"),
        }
        sums["products"] = (filled.T @ filled)[a, b]
        marginal_stats = {
            "sum": filled.T @ weights,
            "squares": (filled * filled).T @ weights,
            "low": compute_pairwise_min(values, present),
            "high": -compute_pairwise_min(-values, present),
        }
        for name, matrix in marginal_stats.items():
            sums |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
        return pa.RecordBatch.from_pydict(sums)

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = np.column_stack(
                [batch.column("first_tile"), batch.column("second_tile")]
            )
            for block in np.unique(blocks, axis=0):
                sums = sum_block(
                    batch.column("cells").filter((blocks == block).all(axis=1)),
                    block[0] != block[1],
                )
                if sums.num_rows:
                    yield sums

    return snapshots.mapInArrow(sum_blocks, _SUMS_SCHEMA)


def compute_pair_sums(
    values: DataFrame, centres: DataFrame, num_metrics: int
) -> DataFrame:
    """Compute partial sums for every pair ``metric_a < metric_b`` of the metrics in ``centres``.

    Each metric's ``centre`` is subtracted from its values to avoid precision loss in the sums of squares.
    """
    num_tiles = max(1, math.ceil(num_metrics / TILE_METRICS))
    centres = centres.withColumn(
        "tile", F.pmod(F.hash("metric_name"), F.lit(num_tiles))
    )
    tiled = lookup(values, centres, ["metric_name"], "inner")
    tiled = tiled.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1)))
    )
    block_key = {
        "first_tile": F.least("tile", "partner"),
        "second_tile": F.greatest("tile", "partner"),
    }
    cell = F.struct(
        "metric_name", "tile", (F.col("value") - F.col("centre")).alias("value")
    )
    snapshots = (
        tiled.withColumns(block_key)
        .groupBy(*block_key, *SNAPSHOT_KEY)
        .agg(F.collect_list(cell).alias("cells"))
    )
    return _sum_batches(
        snapshots.select(*block_key, "cells").sortWithinPartitions(*block_key)
    )


def metric_correlations(metrics: DataFrame) -> DataFrame:
    """Return the Pearson correlation of each metric pair with shared snapshots; null if either is constant over them."""
    # Centre on the median because it is robust to outliers.
    medians = metrics.groupBy("metric_name").agg(
        F.percentile_approx("average", 0.5, 100).alias("centre")
    )
    centres, observed = materialize_with_metrics(medians, metrics=F.count("*"))

    def compute_comoment(products: str, left: str, right: str) -> Column:
        return F.sum(products) - F.sum(left) * F.sum(right) / F.sum("n")

    denominator = F.sqrt(compute_comoment("squares_a", "sum_a", "sum_a")) * F.sqrt(
        compute_comoment("squares_b", "sum_b", "sum_b")
    )
    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    pearson = F.nanvl(
        F.try_divide(compute_comoment("products", "sum_a", "sum_b"), denominator),
        F.lit(None),
    )
    clamped = F.signum(pearson) * F.least(F.abs(pearson), F.lit(1.0))
    pairs = compute_pair_sums(
        deduplicate_metrics(metrics), centres, observed["metrics"]
    ).groupBy("metric_a", "metric_b")
    return pairs.agg(
        F.sum("n").alias("num_snapshots"),
        F.when(both_vary, clamped).alias("correlation"),
    )
