"""Run log analyses that compare each run with preceding, following or concurrent runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
    interval_micros,
    to_period_index,
    micros_to_seconds,
)
from loadbay.operators.joins import lookup
from loadbay.operators.run_reports import (
    rename_to_run_keys,
    succeeded,
    filter_timed_successes,
)
from loadbay.operators.timeline import Timeline, max_aggregate, min_aggregate, total
from loadbay.sources.tables import CONF_KEY, RUN_KEY, RUN_TARGET

# Time bucket width for the sweep over start and end events. Bounds the number of timestamps a task sorts.
SWEEP_BUCKET_MICROS = 10 * MICROS_PER_SECOND


def build_target_timeline(runs_df: DataFrame, *columns: str) -> Timeline:
    """Build a timeline of each target's runs, keeping only the run key and the given columns."""
    return Timeline.of(runs_df.select(*RUN_KEY, *columns), RUN_TARGET, ["load_inst"])


def find_failure_streaks(log_df: DataFrame) -> DataFrame:
    """Find streaks of consecutive failed loads, with the time from the first failure to the next success."""
    timeline = build_target_timeline(log_df, "is_success")
    runs_df = timeline.after(
        recovered_at=min_aggregate(F.when(succeeded(), F.col("load_inst")))
    ).to_frame()
    streaks_df = (
        runs_df.filter(~succeeded())
        .groupBy(*RUN_TARGET, "recovered_at")
        .agg(
            F.min("load_inst").alias("first_failed"),
            F.max("load_inst").alias("last_failed"),
            F.count("*").alias("num_failures"),
        )
    )
    outage_sec = micros_to_seconds(
        interval_micros(F.col("recovered_at") - F.col("first_failed"))
    ).alias("outage_sec")
    return streaks_df.select(
        *RUN_TARGET,
        "first_failed",
        "last_failed",
        "num_failures",
        "recovered_at",
        outage_sec,
    )


def find_duration_outliers(
    log_df: DataFrame, window_size: int = 5, factor: float = 3
) -> DataFrame:
    """Find successful runs that took over ``factor`` times the median of the previous ``window_size`` successes."""
    timeline = build_target_timeline(filter_timed_successes(log_df), "elapsed_us")
    runs_df = timeline.preceding("earlier", "elapsed_us", window_size).to_frame()
    sorted_us = F.when(F.size("earlier") == window_size, F.sort_array("earlier"))
    runs_df = runs_df.withColumn(
        "median_us",
        (sorted_us[(window_size - 1) // 2] + sorted_us[window_size // 2]) / 2,
    )
    elapsed = F.col("elapsed_us")
    median = F.col("median_us")
    return runs_df.filter((median > 0) & (elapsed > factor * median)).select(
        *RUN_KEY,
        micros_to_seconds(elapsed).alias("elapsed_sec"),
        micros_to_seconds(median).alias("median_sec"),
        (elapsed / median).alias("slowdown"),
    )


def backtest_forecasts(log_df: DataFrame, min_history: int = 5) -> DataFrame:
    """Backtest the trend, mean and last-run forecasts and return their mean absolute error per target.

    Each prediction uses running sums over the preceding runs, so the history is read only once.
    """
    actual = micros_to_seconds(F.col("elapsed_us"))
    x, y = F.col("x"), F.col("y")
    runs_df = (
        build_target_timeline(filter_timed_successes(log_df), "elapsed_us")
        .before(
            origin=min_aggregate(F.col("load_inst")),
            previous=max_aggregate(F.struct("load_inst", "elapsed_us")),
        )
        # Measuring time from the target's first run keeps the sums of squares well conditioned.
        .with_columns(
            x=F.coalesce(
                micros_to_seconds(
                    interval_micros(F.col("load_inst") - F.col("origin"))
                ),
                F.lit(0.0),
            ),
            y=actual,
        )
        .before(
            n=total(F.lit(1)),
            sx=total(x),
            sy=total(y),
            sxx=total(x * x),
            sxy=total(x * y),
        )
        .to_frame()
        .filter(F.col("n") >= min_history)
    )
    mean_x = F.col("sx") / F.col("n")
    mean_y = F.col("sy") / F.col("n")
    slope = F.try_divide(
        F.col("sxy") - F.col("sx") * mean_y, F.col("sxx") - F.col("sx") * mean_x
    )
    trend_sec = mean_y + slope * (x - mean_x)
    forecasts = {
        "mae_trend": F.when(trend_sec > 0, trend_sec).otherwise(mean_y),
        "mae_mean": mean_y,
        "mae_last": micros_to_seconds(F.col("previous.elapsed_us")),
    }
    mae_exprs = (
        F.avg(F.abs(forecast - y)).alias(name) for name, forecast in forecasts.items()
    )
    return runs_df.groupBy(RUN_TARGET).agg(F.count("*").alias("num_scored"), *mae_exprs)


def audit_refresh_counts(
    conf_df: DataFrame, log_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Find refreshes whose delete count differs from the previous insert count, indicating an external write.

    Only runs after an entry's last load method change are known to be refreshes.
    """
    method_changes_df = changes_df.filter(
        F.col("modifications").contains("LOAD_METHOD: ")
    )
    last_change_df = method_changes_df.groupBy(CONF_KEY).agg(
        F.max("modified_on").alias("since")
    )
    targets_df = (
        conf_df.filter(F.col("load_method") == "REF")
        .select(CONF_KEY)
        .join(last_change_df, CONF_KEY, "left")
    )
    # The previous successful run counts as a refresh only if it also came after the load method change.
    timeline = build_target_timeline(
        log_df.filter(succeeded()), "num_inserted", "num_deleted"
    )
    runs_df = timeline.before(
        previous=max_aggregate(F.struct("load_inst", "num_inserted"))
    ).to_frame()
    mismatches_df = runs_df.select(
        *RUN_KEY,
        F.col("previous.load_inst").alias("previous_inst"),
        F.col("previous.num_inserted").alias("previous_inserted"),
        "num_deleted",
        (F.col("num_deleted") - F.col("previous.num_inserted")).alias(
            "unexplained_rows"
        ),
    ).filter(F.col("unexplained_rows") != 0)
    audit_df = lookup(
        mismatches_df, rename_to_run_keys(targets_df), RUN_TARGET, "inner"
    )
    is_after_change = F.col("since").isNull() | (
        F.col("previous_inst") > F.col("since")
    )
    return audit_df.filter(is_after_change).select(mismatches_df.columns)


def _count_start_end_events(log_df: DataFrame) -> DataFrame:
    """Compute run starts and the net concurrency change per day and timestamp, splitting runs at midnight."""
    end = epoch_micros(F.col("load_inst"))
    runs_df = log_df.filter(F.col("elapsed_us") > 0).select(
        (end - F.col("elapsed_us")).alias("start"), end.alias("end")
    )
    first_day, last_day = (
        to_period_index(bound, MICROS_PER_DAY)
        for bound in (F.col("start"), F.col("end") - 1)
    )
    run_days_df = runs_df.withColumn("day", F.explode(F.sequence(first_day, last_day)))
    midnight = F.col("day") * MICROS_PER_DAY

    def build_event(timestamp_us: Column, delta: int) -> Column:
        return F.struct(
            (timestamp_us - midnight).alias("at"), F.lit(delta).alias("step")
        )

    start_event = build_event(F.greatest("start", midnight), 1)
    end_event = build_event(F.least("end", midnight + MICROS_PER_DAY), -1)
    events_df = run_days_df.select("day", F.inline(F.array(start_event, end_event)))
    return events_df.groupBy("day", "at").agg(
        F.sum("step").alias("net"), F.count_if(F.col("step") > 0).alias("starts")
    )


def run_concurrency(log_df: DataFrame) -> DataFrame:
    """Compute each day's active run count, peak concurrency, peak time and total runtime in seconds.

    Uses a two-level sweep line over start and end events: find the local peak in each time bucket,
    then add the runs already active at its start, given by the net change of all earlier buckets.
    """
    events_df = _count_start_end_events(log_df).withColumn(
        "stretch", to_period_index(F.col("at"), SWEEP_BUCKET_MICROS)
    )
    running_delta = F.sum("net").over(
        Window.partitionBy("day", "stretch").orderBy("at")
    )
    buckets_df = (
        events_df.withColumn("rise", running_delta)
        .groupBy("day", "stretch")
        .agg(
            F.max(F.struct("rise", (-F.col("at")).alias("earliness"))).alias("peak"),
            F.sum("net").alias("net"),
            F.sum("starts").alias("starts"),
            F.sum(-F.col("net").cast("decimal(20,0)") * F.col("at")).alias("busy_us"),
        )
    )
    active_at_start = F.sum("net").over(
        Window.partitionBy("day").orderBy("stretch")
    ) - F.col("net")
    daily_df = (
        buckets_df.withColumn("level", active_at_start + F.col("peak.rise"))
        .groupBy("day")
        .agg(
            F.sum("starts").alias("num_runs"),
            F.max(F.struct("level", "peak.earliness")).alias("peak"),
            F.sum("busy_us").alias("busy_us"),
        )
    )
    midnight = F.col("day") * MICROS_PER_DAY
    return daily_df.select(
        F.date_from_unix_date("day").alias("run_day"),
        "num_runs",
        F.col("peak.level").alias("peak_runs"),
        from_epoch_micros(midnight - F.col("peak.earliness")).alias("peak_at"),
        micros_to_seconds(F.col("busy_us")).alias("busy_sec"),
    )
