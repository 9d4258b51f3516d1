"""Run log reports on load volumes, durations and duration forecasts.

Logs are aggregated before joining, so a target with most of the runs does not skew the join.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.numbers import (
    ceil_mean,
    exact_sum,
    round_half_away,
    sample_stddev,
)
from loadbay.functions.times import (
    MICROS_PER_DAY,
    timestamp_ntz_literal,
    interval_micros,
    micros_to_seconds,
)
from loadbay.operators.joins import lookup
from loadbay.operators.timeline import Timeline, total
from loadbay.sources.tables import BATCH_ORDER, CONF_COLUMNS, CONF_KEY, RUN_TARGET

RUN_GROUP = [*RUN_TARGET, "is_success"]
UNCONFIGURED = "UNCONFIGURED"


def succeeded() -> Column:
    """Return a predicate that matches successful runs in the run log."""
    return F.col("is_success") == "Y"


def filter_timed_successes(log_df: DataFrame) -> DataFrame:
    """Return successful runs with a non-null duration."""
    return log_df.filter(succeeded() & F.col("elapsed_us").isNotNull())


def rename_to_run_keys(conf_df: DataFrame) -> DataFrame:
    """Rename the configuration's key columns to match the run log."""
    return conf_df.withColumnsRenamed(dict(zip(CONF_KEY, RUN_TARGET, strict=True)))


def rename_to_conf_keys(runs_df: DataFrame) -> DataFrame:
    """Rename the run log's target columns to match the configuration."""
    return runs_df.withColumnsRenamed(dict(zip(RUN_TARGET, CONF_KEY, strict=True)))


def with_age(log_df: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``age_us`` as a column so regressions do not re-evaluate the expression dozens of times per row."""
    return log_df.withColumn(
        "age_us",
        interval_micros(timestamp_ntz_literal(as_of) - F.col("load_inst")).cast(
            "double"
        ),
    )


def trend_seconds(elapsed_us: Column) -> Column:
    """Return the intercept, in seconds, of a group's linear regression of duration on ``age_us``."""
    return micros_to_seconds(F.regr_intercept(elapsed_us.cast("double"), "age_us"))


def _to_rounded_seconds(micros: Column) -> Column:
    """Convert to seconds with two decimals. Rounding the exact microseconds first ensures ties round correctly."""
    return micros_to_seconds(F.round(micros, -4))


def _get_aggregates(*names: str) -> list[Column]:
    """Return the named aggregate expressions, using definitions shared by all reports."""
    elapsed = F.col("elapsed_us")
    mean_sec = _to_rounded_seconds(F.try_divide(exact_sum(elapsed), F.count(elapsed)))
    throughput = F.try_divide(
        F.col("num_inserted") + F.col("num_deleted"), micros_to_seconds(elapsed)
    )
    trend_sec = round_half_away(trend_seconds(elapsed))
    aggregates = {
        "num_entries": F.count("*"),
        "last_successful_load": F.max("load_inst"),
        "avg_num_rows_inserted": ceil_mean(F.col("num_inserted")),
        "avg_num_rows_deleted": ceil_mean(F.col("num_deleted")),
        "min_elapsed_time_sec": _to_rounded_seconds(F.min(elapsed)),
        "avg_elapsed_time_sec": mean_sec,
        "max_elapsed_time_sec": _to_rounded_seconds(F.max(elapsed)),
        "std_elapsed_time_sec": round_half_away(
            micros_to_seconds(sample_stddev(elapsed))
        ),
        "avg_rows_per_sec": round_half_away(F.avg(throughput)),
        "pred_exec_time_sec": F.when(trend_sec > 0, trend_sec).otherwise(mean_sec),
    }
    return [aggregates[name].alias(name) for name in names]


_SIZE_AND_DURATION = (
    "num_entries",
    "avg_num_rows_inserted",
    "avg_num_rows_deleted",
    "min_elapsed_time_sec",
    "avg_elapsed_time_sec",
    "max_elapsed_time_sec",
    "std_elapsed_time_sec",
)


def run_stats(log_df: DataFrame) -> DataFrame:
    """Compute run count, volume, duration and throughput per target and outcome."""
    return log_df.groupBy(RUN_GROUP).agg(
        *_get_aggregates(*_SIZE_AND_DURATION, "avg_rows_per_sec")
    )


def run_forecast(log_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return ``run_stats`` plus the predicted duration in seconds of a successful load starting at ``as_of``.

    The forecast uses the linear duration trend, falling back to the mean if the prediction is not positive.
    """
    aggregates = _get_aggregates(
        *_SIZE_AND_DURATION, "pred_exec_time_sec", "avg_rows_per_sec"
    )
    stats_df = with_age(log_df, as_of).groupBy(RUN_GROUP).agg(*aggregates)
    return stats_df.withColumn(
        "pred_exec_time_sec", F.when(succeeded(), F.col("pred_exec_time_sec"))
    )


def run_trend(log_df: DataFrame, as_of: datetime) -> DataFrame:
    """Regress duration in seconds on run age in days. A negative slope means loads are slowing down."""
    elapsed = F.col("elapsed_us").cast("double")
    age = F.col("age_us")
    # Merging partial aggregates can give constant durations a tiny nonzero variance, making R-squared arbitrary.
    is_constant = (F.count(elapsed) > 1) & (F.min(elapsed) == F.max(elapsed))
    return (
        with_age(log_df, as_of)
        .groupBy(RUN_GROUP)
        .agg(
            F.count(elapsed).alias("num_timed"),
            round_half_away(
                micros_to_seconds(F.regr_slope(elapsed, age) * MICROS_PER_DAY)
            ).alias("slope_sec_per_day"),
            round_half_away(trend_seconds(elapsed)).alias("intercept_sec"),
            F.when(is_constant, 1.0)
            .otherwise(round_half_away(F.regr_r2(elapsed, age)))
            .alias("r2"),
        )
    )


def _aggregate_successful_runs(
    log_df: DataFrame, as_of: datetime, *names: str
) -> DataFrame:
    return (
        rename_to_conf_keys(with_age(log_df.filter(succeeded()), as_of))
        .groupBy(CONF_KEY)
        .agg(*_get_aggregates(*names))
    )


def run_history(
    conf_df: DataFrame, log_df: DataFrame, changes_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Return all configuration entries in batch order, with run averages, forecast and last modification time."""
    stats_df = _aggregate_successful_runs(
        log_df,
        as_of,
        "last_successful_load",
        "avg_elapsed_time_sec",
        "pred_exec_time_sec",
        "avg_num_rows_inserted",
        "avg_num_rows_deleted",
    )
    last_change_df = changes_df.groupBy(CONF_KEY).agg(
        F.max("modified_on").alias("last_conf_modification")
    )
    report_df = (
        conf_df.select(CONF_COLUMNS)
        .join(stats_df, CONF_KEY, "left")
        .join(last_change_df, CONF_KEY, "left")
    )
    return report_df.select(
        *CONF_COLUMNS, *report_df.drop(*CONF_COLUMNS).columns
    ).orderBy(BATCH_ORDER)


def get_latest_runs(runs_df: DataFrame, num_runs: int) -> DataFrame:
    """Return the latest ``num_runs`` runs per target, with a 1-based rank in ``place``.

    Spark applies the rank limit before the shuffle, so each task emits at most ``num_runs``
    rows per target regardless of its input size.
    """
    newest_first = Window.partitionBy(RUN_TARGET).orderBy(F.desc("load_inst"))
    return runs_df.withColumn("place", F.row_number().over(newest_first)).filter(
        F.col("place") <= num_runs
    )


def pivot_durations_by_rank(num_runs: int) -> list[Column]:
    """Build aggregates that pivot ``get_latest_runs`` durations, in seconds, into columns, newest first."""
    return [
        micros_to_seconds(
            F.max(F.when(F.col("place") == rank, F.col("elapsed_us")))
        ).alias(f"elapsed_time_sec_{rank}")
        for rank in range(1, num_runs + 1)
    ]


def recent_runs(
    conf_df: DataFrame, log_df: DataFrame, as_of: datetime, num_runs: int = 5
) -> DataFrame:
    """Return successfully loaded entries in batch order, with duration statistics, forecast and latest durations."""
    stats_df = _aggregate_successful_runs(
        log_df,
        as_of,
        "last_successful_load",
        "min_elapsed_time_sec",
        "max_elapsed_time_sec",
        "avg_elapsed_time_sec",
        "pred_exec_time_sec",
    )
    latest_df = (
        get_latest_runs(log_df.filter(succeeded()), num_runs)
        .groupBy(RUN_TARGET)
        .agg(*pivot_durations_by_rank(num_runs))
    )
    conf_cols = CONF_COLUMNS[: CONF_COLUMNS.index("is_active")]
    report_df = conf_df.select(conf_cols).join(
        stats_df.join(rename_to_conf_keys(latest_df), CONF_KEY), CONF_KEY
    )
    return report_df.select(*conf_cols, *report_df.drop(*conf_cols).columns).orderBy(
        BATCH_ORDER
    )


def batch_schedule_forecast(
    conf_df: DataFrame, log_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Forecast each load's start and end offsets, in seconds, for a full batch starting at ``as_of``."""
    forecast_df = _aggregate_successful_runs(log_df, as_of, "pred_exec_time_sec")
    steps_df = (
        conf_df.filter(F.col("is_active") == "Y")
        .select(BATCH_ORDER)
        .join(forecast_df, CONF_KEY, "left")
    )
    pred_centisec = F.coalesce(
        F.round(F.col("pred_exec_time_sec") * 100).cast("long"), F.lit(0)
    )
    timeline = Timeline.of(steps_df, [], BATCH_ORDER).before(
        steps=total(F.lit(1)), waited=total(pred_centisec)
    )
    start_centisec = F.coalesce("waited", F.lit(0))
    return timeline.to_frame().select(
        *CONF_KEY,
        (F.coalesce("steps", F.lit(0)) + 1).alias("step_no"),
        "load_category",
        F.col("pred_exec_time_sec").alias("pred_sec"),
        (start_centisec / 100).alias("start_offset_sec"),
        ((start_centisec + pred_centisec) / 100).alias("end_offset_sec"),
    )


def find_overdue_loads(
    conf_df: DataFrame, log_df: DataFrame, as_of: datetime, max_intervals: float = 3
) -> DataFrame:
    """Find active entries that never succeeded or have been idle for over ``max_intervals`` average load intervals.

    An entry with a single success has no interval of its own and falls back to its category's mean interval. The
    ``reason`` is ``never_loaded``, ``own_interval``, ``category_interval``, or ``no_interval`` if neither exists.
    """
    span_us = interval_micros(F.max("load_inst") - F.min("load_inst"))
    load_stats = rename_to_conf_keys(log_df.filter(succeeded())).groupBy(CONF_KEY)
    load_stats = load_stats.agg(
        F.max("load_inst").alias("last_successful_load"),
        F.try_divide(micros_to_seconds(span_us), F.count("*") - 1).alias(
            "own_interval"
        ),
        micros_to_seconds(
            interval_micros(timestamp_ntz_literal(as_of) - F.max("load_inst"))
        ).alias("idle_sec"),
    )
    active_df = (
        conf_df.filter(F.col("is_active") == "Y")
        .select(*CONF_KEY, "load_category")
        .join(load_stats, CONF_KEY, "left")
    )
    categories_df = active_df.groupBy("load_category").agg(
        F.avg("own_interval").alias("category_interval")
    )
    interval_cols = ["own_interval", "category_interval"]
    avg_interval = F.coalesce(*interval_cols)
    reasons = [F.when(F.col(name).isNotNull(), name) for name in interval_cols]
    reason = F.when(F.col("idle_sec").isNull(), "never_loaded").otherwise(
        F.coalesce(*reasons, F.lit("no_interval"))
    )
    is_on_time = F.coalesce(
        F.col("idle_sec") <= max_intervals * avg_interval, F.lit(False)
    )
    overdue_df = lookup(active_df, categories_df, ["load_category"]).filter(~is_on_time)
    return overdue_df.select(
        *CONF_KEY,
        "last_successful_load",
        avg_interval.alias("usual_interval_sec"),
        "idle_sec",
        reason.alias("reason"),
    )


def run_volume_rollup(conf_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Roll up runs, failures, row counts and duration by category, owner and day, with subtotals at each level.

    Each level aggregates one row per target, so its row count equals the distinct target count.
    """
    categories_df = rename_to_run_keys(conf_df).select(*RUN_TARGET, "load_category")

    def aggregate_by_target(*extra_keys: Column) -> DataFrame:
        totals_df = log_df.groupBy(*RUN_TARGET, *extra_keys).agg(
            F.count("*").alias("num_runs"),
            F.count_if(~succeeded()).alias("num_failed"),
            F.sum("num_inserted").alias("rows_inserted"),
            F.sum("num_deleted").alias("rows_deleted"),
            F.sum(F.coalesce("elapsed_us", F.lit(0)).cast("double")).alias("total_us"),
        )
        return totals_df.join(categories_df, RUN_TARGET, "left").fillna(
            {"load_category": UNCONFIGURED}
        )

    aggregates = [
        F.sum("num_runs").alias("num_runs"),
        F.sum("num_failed").alias("num_failed"),
        F.count("*").alias("num_targets"),
        F.sum("rows_inserted").alias("rows_inserted"),
        F.sum("rows_deleted").alias("rows_deleted"),
        micros_to_seconds(F.sum("total_us")).alias("total_sec"),
    ]
    target_daily_df = aggregate_by_target(
        F.col("load_inst").cast("date").alias("run_day")
    )
    daily_df = target_daily_df.groupBy("load_category", "load_owner", "run_day").agg(
        *aggregates
    )
    grain = F.lit(["owner", "category", "all"])[F.bit_count(F.grouping_id())].alias(
        "grain"
    )
    subtotals_df = (
        aggregate_by_target()
        .rollup("load_category", "load_owner")
        .agg(grain, *aggregates)
    )
    return daily_df.select(F.lit("day").alias("grain"), "*").unionByName(
        subtotals_df, allowMissingColumns=True
    )
