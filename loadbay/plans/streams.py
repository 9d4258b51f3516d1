"""Backfills for the streaming jobs. Each replays a plant table in micro-batches and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.plans import NOW
from loadbay.plans.metrics import (
    CENTISECOND_METRICS,
    DERIVED_COLUMNS,
    DOWNGRADE_METRICS,
)
from loadbay.plans.workspace import (
    MOVES,
    store_latest_moves,
    create_scratch_journal,
    create_scratch_table,
)
from loadbay.sources.layouts import partition_by_key_range
from loadbay.sources.scratch import scratch_path
from loadbay.sources.tables import MOVE_SCHEMA, SCHEMAS, read_table, table_path
from loadbay.streaming import loads, monitors
from loadbay.streaming.feeds import StreamConfig, replay_as_stream

# Backfill batches span the full history, so daily partitions would be too granular.
BACKFILL_PERIOD = "month"
KEY_METRICS = ("host_cpu_util", "io_mb_per_sec", "usr_txn_per_sec")


def _replay_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return replay_as_stream(
        spark, table_path(data_dir, table_name), SCHEMAS[table_name]
    )


def _create_scratch_feed(spark: SparkSession) -> StreamConfig:
    return StreamConfig(scratch_path(spark))


def stream_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the source rows to an empty target, storing each revision of a move exactly once."""
    run_logger = create_scratch_journal(spark)
    layout = partition_by_key_range(
        read_table(spark, data_dir, "source_rows"), "move_id"
    )
    target_table = run_logger.warehouse.table(*MOVES).create(MOVE_SCHEMA, layout)
    moves_stream = _replay_table(spark, data_dir, "source_rows")
    loads.append_stream(
        moves_stream,
        _create_scratch_feed(spark),
        run_logger,
        *MOVES,
        ["move_id", "revision"]
    ).awaitTermination()
    return target_table.read()


def stream_upsert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the source rows into the moves table, keeping the latest revision of each move."""
    run_logger = create_scratch_journal(spark)
    target_table = store_latest_moves(run_logger, data_dir)
    moves_stream = _replay_table(spark, data_dir, "source_rows")
    loads.upsert_stream(
        moves_stream,
        _create_scratch_feed(spark),
        run_logger,
        *MOVES,
        ["move_id"],
        "revision"
    ).awaitTermination()
    return target_table.read()


def stream_conf_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route configuration edits to accepted and rejected tables and return each edit's validation result."""
    accepted_table = create_scratch_table(spark)
    rejected_table = create_scratch_table(spark)
    edits_stream = _replay_table(spark, data_dir, "conf_edits")
    objects_df = read_table(spark, data_dir, "dict_objects")
    loads.route_edits(
        edits_stream,
        _create_scratch_feed(spark),
        objects_df,
        accepted_table,
        rejected_table,
    ).awaitTermination()
    return (
        accepted_table.read()
        .unionByName(rejected_table.read())
        .select("edit_id", "edit_type", "verdict")
    )


def stream_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain duration statistics and the next-load forecast per target."""
    stats_table = create_scratch_table(spark)
    # The state is one small row per target, so one partition per core is enough.
    num_cores = spark.sparkContext.defaultParallelism
    stream_config = StreamConfig(scratch_path(spark), partitions=num_cores)
    monitors.maintain_run_statistics(
        _replay_table(spark, data_dir, "run_log"),
        stream_config,
        stats_table,
        NOW,
        num_cores,
    ).awaitTermination()
    return stats_table.read()


def stream_recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each target's last five successful run durations and its failure count since the last success."""
    status_table = create_scratch_table(spark)
    runs_stream = _replay_table(spark, data_dir, "run_log")
    num_buckets = spark.sparkContext.defaultParallelism
    monitors.maintain_run_status(
        runs_stream,
        _create_scratch_feed(spark),
        status_table,
        memory=create_scratch_table(spark),
        buckets=num_buckets,
    ).awaitTermination()
    return status_table.read()


def stream_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per code over one-hour windows that slide every 15 minutes."""
    counts_table = create_scratch_table(spark)
    errors_stream = _replay_table(spark, data_dir, "error_log")
    monitors.maintain_error_windows(
        errors_stream, _create_scratch_feed(spark), counts_table, period=BACKFILL_PERIOD
    ).awaitTermination()
    return counts_table.read()


def stream_metrics_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally pivot the main metrics to one row per snapshot as values arrive across micro-batches."""
    wide_table = create_scratch_table(spark)
    metrics_stream = _replay_table(spark, data_dir, "sys_metrics")
    metric_names = [*KEY_METRICS, *CENTISECOND_METRICS, *DOWNGRADE_METRICS]
    column_exprs = {name: name for name in KEY_METRICS} | DERIVED_COLUMNS
    monitors.maintain_wide_metrics(
        metrics_stream,
        _create_scratch_feed(spark),
        wide_table,
        metric_names,
        column_exprs,
        BACKFILL_PERIOD,
    ).awaitTermination()
    return wide_table.read().drop("raw", "seen")


def stream_unexplained_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the run and error streams and return the failed loads with no logged error."""
    failures_table = create_scratch_table(spark)
    state_table = create_scratch_table(spark)
    log_streams = (
        _replay_table(spark, data_dir, name) for name in ("run_log", "error_log")
    )
    monitors.maintain_unexplained_failures(
        *log_streams,
        _create_scratch_feed(spark),
        failures_table,
        state_table,
        BACKFILL_PERIOD
    ).awaitTermination()
    return failures_table.read()
