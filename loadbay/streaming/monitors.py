"""Streaming jobs that maintain monitoring tables from the run log, error log and system metrics."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.numbers import sample_stddev
from loadbay.functions.times import micros_to_seconds
from loadbay.operators import loads
from loadbay.operators.error_reports import (
    ERROR_LAG,
    ERROR_LEAD,
    LOAD_ERROR_PREFIX,
    filter_load_errors,
    join_runs_to_errors,
)
from loadbay.operators.joins import lookup
from loadbay.operators.metrics import build_pivot_aggregates
from loadbay.operators.run_reports import (
    pivot_durations_by_rank,
    get_latest_runs,
    succeeded,
    trend_seconds,
    with_age,
)
from loadbay.sources.layouts import partition_by_hash, partition_by_period
from loadbay.sources.store import MicroBatch, StoredTable
from loadbay.sources.tables import RUN_KEY, RUN_TARGET, SNAPSHOT_KEY
from loadbay.streaming.feeds import StreamConfig, merge_into_partitions

# Hash bucket count for tables with a few rows per target. A micro-batch rewrites only the buckets it changes.
TARGET_BUCKETS = 64


def maintain_run_statistics(
    runs_df: DataFrame,
    config: StreamConfig,
    stats_table: StoredTable,
    as_of: datetime,
    buckets: int = TARGET_BUCKETS,
) -> StreamingQuery:
    """Maintain each target's run counts, duration statistics and duration forecast for ``as_of``.

    State is limited to a few running moments per target, regardless of the number of runs.
    """
    elapsed = F.when(succeeded(), F.col("elapsed_us"))
    trend = trend_seconds(elapsed)
    mean = micros_to_seconds(F.avg(elapsed))
    stats_df = (
        with_age(runs_df, as_of)
        .groupBy(RUN_TARGET)
        .agg(
            F.count("*").alias("num_runs"),
            F.count_if(~succeeded()).alias("num_failed"),
            micros_to_seconds(F.min(elapsed)).alias("min_sec"),
            mean.alias("avg_sec"),
            micros_to_seconds(F.max(elapsed)).alias("max_sec"),
            micros_to_seconds(sample_stddev(elapsed)).alias("std_sec"),
            F.when(trend > 0, trend).otherwise(mean).alias("pred_sec"),
        )
    )
    stats_table.ensure(stats_df.schema, partition_by_hash(RUN_TARGET, buckets))

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        loads.overwrite_keys(stats_table, batch_df, RUN_TARGET, micro_batch)

    return config.start(stats_df, process_batch, "update")


def _filter_recent_runs(runs_df: DataFrame, count: int) -> DataFrame:
    """Return each target's latest successful runs, ranked in ``place``, and all failures since its last success."""
    successes_df = get_latest_runs(runs_df.filter(succeeded()), count)
    last_success_df = (
        runs_df.filter(succeeded())
        .groupBy(RUN_TARGET)
        .agg(F.max("load_inst").alias("last_success"))
    )
    is_unrecovered = F.col("last_success").isNull() | (
        F.col("load_inst") > F.col("last_success")
    )
    failures_df = (
        lookup(runs_df.filter(~succeeded()), last_success_df, RUN_TARGET)
        .filter(is_unrecovered)
        .drop("last_success")
    )
    return successes_df.unionByName(failures_df, allowMissingColumns=True)


def maintain_run_status(
    runs_df: DataFrame,
    config: StreamConfig,
    status_table: StoredTable,
    memory: StoredTable,
    count: int = 5,
    buckets: int = TARGET_BUCKETS,
) -> StreamingQuery:
    """Maintain each target's last run, last success, subsequent failure count and latest durations.

    A late-arriving success can split a series of failures at any point, so the state table ``memory``
    stores those failures individually, along with the ``count`` latest successes. Older runs are
    evicted. Each micro-batch recomputes only the targets it contains.
    """

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        layout = partition_by_hash(RUN_TARGET, buckets)
        targets_df = batch_df.select(RUN_TARGET).distinct()

        def read_state() -> DataFrame:
            version = memory.version()
            return lookup(
                memory.read(version, version.folders_for(batch_df)),
                targets_df,
                RUN_TARGET,
                "left_semi",
                RUN_TARGET,
            )

        memory.ensure(batch_df.withColumn("place", F.lit(0)).schema, layout)
        recent_runs_df = _filter_recent_runs(
            read_state().drop("place").unionByName(batch_df), count
        )
        loads.overwrite_keys(memory, recent_runs_df, RUN_TARGET, micro_batch)
        status_df = (
            read_state()
            .groupBy(RUN_TARGET)
            .agg(
                F.max("load_inst").alias("last_run"),
                F.max(F.when(succeeded(), F.col("load_inst"))).alias("last_success"),
                F.count_if(~succeeded()).alias("failures_since"),
                *pivot_durations_by_rank(count),
            )
        )
        loads.overwrite_keys(
            status_table.ensure(status_df.schema, layout),
            status_df,
            RUN_TARGET,
            micro_batch,
        )

    return config.start(
        runs_df.select(*RUN_KEY, "is_success", "elapsed_us"), process_batch
    )


def maintain_error_windows(
    errors_df: DataFrame,
    config: StreamConfig,
    windows_table: StoredTable,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
    period: str = "day",
) -> StreamingQuery:
    """Maintain error counts per code and sliding window, including open windows. Late rows update their windows."""

    def aggregate_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("window_start", "window_end", "code").agg(
            F.sum("num_errors").alias("num_errors"),
            F.sum("num_load_errors").alias("num_load_errors"),
            F.max("last_seen").alias("last_seen"),
        )

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        counts_df = batch_df.withColumn(
            "window", F.window("created_on", window_duration, slide_duration)
        ).select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "code",
            F.lit(1).cast("long").alias("num_errors"),
            F.col("of_load").eqNullSafe(True).cast("long").alias("num_load_errors"),
            F.col("created_on").alias("last_seen"),
        )
        merge_into_partitions(
            windows_table.ensure(
                counts_df.schema, partition_by_period("window_start", period)
            ),
            counts_df,
            aggregate_counts,
            micro_batch,
        )

    is_load_error = F.col("description").startswith(LOAD_ERROR_PREFIX).alias("of_load")
    return config.start(
        errors_df.select("created_on", "code", is_load_error), process_batch
    )


def maintain_wide_metrics(
    metrics_df: DataFrame,
    config: StreamConfig,
    wide_table: StoredTable,
    metric_names: Sequence[str],
    column_exprs: Mapping[str, str],
    period: str = "day",
) -> StreamingQuery:
    """Maintain one pivoted row per snapshot, updating it as metric values arrive.

    ``column_exprs`` maps output columns to SQL expressions over ``metric_names``. Each row also stores
    those metrics' raw values and the names seen so far, which is enough state to merge later values.
    """

    def merge_snapshots(partials_df: DataFrame) -> DataFrame:
        merged_df = partials_df.groupBy(SNAPSHOT_KEY).agg(
            F.struct(
                *(F.max(F.col("raw")[name]).alias(name) for name in metric_names)
            ).alias("raw"),
            F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen"),
        )
        derived_columns = (
            F.expr(expr).alias(name) for name, expr in column_exprs.items()
        )
        num_metrics = F.size("seen").cast("long").alias("num_metrics")
        return merged_df.select("*", "raw.*").select(
            *SNAPSHOT_KEY, num_metrics, *derived_columns, "raw", "seen"
        )

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        partials_df = batch_df.groupBy(SNAPSHOT_KEY).agg(
            F.struct(*build_pivot_aggregates(metric_names)).alias("raw"),
            F.collect_set(
                F.when(F.col("average").isNotNull(), F.col("metric_name"))
            ).alias("seen"),
        )
        merge_into_partitions(
            wide_table.ensure(
                merge_snapshots(partials_df).schema,
                partition_by_period("begin_time", period),
            ),
            partials_df,
            merge_snapshots,
            micro_batch,
        )

    return config.start(metrics_df, process_batch)


def maintain_unexplained_failures(
    runs_df: DataFrame,
    errors_df: DataFrame,
    config: StreamConfig,
    unexplained_table: StoredTable,
    memory: StoredTable,
    period: str = "day",
) -> StreamingQuery:
    """Maintain a table of failed runs with no matching error log entry, regardless of arrival order.

    A failure is inserted immediately and deleted when a matching error arrives. The state table
    ``memory`` stores all load errors seen so far, to match against failures that arrive later.
    """
    failures_df = runs_df.filter(~succeeded()).select(*RUN_KEY, "elapsed_us")
    load_errors_df = filter_load_errors(errors_df).select(
        "created_on", "code", "description"
    )
    unexplained_table.ensure(
        failures_df.schema, partition_by_period("load_inst", period)
    )
    memory.ensure(load_errors_df.schema, partition_by_period("created_on", period))

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        event_time = F.coalesce("load_inst", "created_on")
        tolerance = F.lit(max(ERROR_LEAD, ERROR_LAG))
        time_bounds_df = batch_df.select(
            F.explode(F.array(event_time - tolerance, event_time + tolerance)).alias(
                "load_inst"
            )
        )
        memory.append(
            batch_df.filter(F.col("created_on").isNotNull())
            .select(load_errors_df.columns)
            .distinct(),
            micro_batch,
        )
        state_version = memory.version()
        base_version = unexplained_table.version()
        nearby_errors_df = memory.read(
            state_version, state_version.folders_for(time_bounds_df.toDF("created_on"))
        )
        partition_dirs = base_version.folders_for(time_bounds_df)
        new_failures_df = batch_df.filter(F.col("load_inst").isNotNull()).select(
            failures_df.columns
        )
        candidates_df = unexplained_table.read(
            base_version, partition_dirs
        ).unionByName(new_failures_df)
        unexplained_table.exchange(
            base_version,
            partition_dirs,
            join_runs_to_errors(candidates_df, nearby_errors_df, "left_anti"),
            micro_batch,
        )

    return config.start(
        failures_df.unionByName(load_errors_df, allowMissingColumns=True), process_batch
    )
