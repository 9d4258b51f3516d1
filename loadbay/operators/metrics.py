"""Analysis of long-format system metrics: pivots, rates, spikes, gaps and correlation with load durations."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.numbers import correlation
from loadbay.functions.times import (
    MICROS_PER_HOUR,
    epoch_micros,
    from_epoch_micros,
    to_epoch_hour,
    timestamp_ntz_literal,
    to_period_index,
)
from loadbay.operators.joins import lookup
from loadbay.operators.run_reports import succeeded
from loadbay.sources.tables import RUN_TARGET, SNAPSHOT_KEY

SERIES_KEY = ["db_id", "instance_number", "metric_name"]


def deduplicate_metrics(metrics: DataFrame) -> DataFrame:
    """Deduplicate to one ``value`` per snapshot and metric, keeping the maximum non-null value."""
    non_null = metrics.filter(F.col("average").isNotNull())
    return non_null.groupBy(*SNAPSHOT_KEY, "metric_name").agg(
        F.max("average").alias("value")
    )


def build_pivot_aggregates(names: Sequence[str]) -> list[Column]:
    """Build one aggregate column per named metric, containing its maximum value in the group."""
    return [
        F.max(F.when(F.col("metric_name") == name, F.col("average"))).alias(name)
        for name in names
    ]


def get_complete_snapshots(metrics: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot a small set of metrics to one row per snapshot, dropping snapshots that lack any of them."""
    selected = metrics.filter(F.col("metric_name").isin(list(names)))
    return (
        selected.groupBy(SNAPSHOT_KEY)
        .agg(*build_pivot_aggregates(names))
        .dropna(subset=list(names))
    )


def pivot_metrics(
    metrics: DataFrame,
    names: Sequence[str] | Mapping[str, str],
    as_of: datetime,
    derived: Mapping[str, str] | None = None,
    days: float = 365,
    by: Sequence[str] = ("begin_time",),
) -> DataFrame:
    """Pivot readings strictly within the last ``days`` to one row per ``by`` group and one column per metric.

    ``names`` lists the metrics, or maps them to column names. Each cell contains the maximum value,
    or null. ``derived`` adds or replaces columns using SQL expressions over the pivoted columns.

    Readings are repartitioned on ``by`` and time before aggregation. Regardless of storage order,
    each task therefore holds only its share of the wide rows, with no per-reading state.
    """
    aliases = (
        dict(names) if isinstance(names, Mapping) else {name: name for name in names}
    )
    recent = metrics.filter(
        F.col("begin_time") > timestamp_ntz_literal(as_of - timedelta(days=days))
    )
    keys = dict.fromkeys([*by, "begin_time"])
    metric_position = F.array_position(F.lit(list(aliases)), F.col("metric_name"))
    repartitioned = recent.select(
        *keys, metric_position.alias("_place"), F.col("average").alias("_value")
    ).repartition(*keys)
    aggregates = [
        F.max(F.when(F.col("_place") == i + 1, F.col("_value")))
        for i in range(len(aliases))
    ]
    wide = repartitioned.groupBy(*by).agg(F.array(*aggregates).alias("_cells"))
    wide = wide.select(
        *by,
        *(F.col("_cells")[i].alias(alias) for i, alias in enumerate(aliases.values())),
    )
    return wide.withColumns(
        {name: F.expr(formula) for name, formula in (derived or {}).items()}
    )


def rates_per_second(
    metrics: DataFrame,
    suffix: str = "_per_txn",
    txn_rate_metric: str = "usr_txn_per_sec",
) -> DataFrame:
    """Convert per-transaction metrics to per-second rates, aggregated by database and day."""
    metric_name = F.col("metric_name")
    txn_rates = deduplicate_metrics(
        metrics.filter(metric_name == txn_rate_metric)
    ).select(*SNAPSHOT_KEY, F.col("value").alias("pace"))
    rates = deduplicate_metrics(metrics.filter(metric_name.endswith(suffix))).join(
        txn_rates, SNAPSHOT_KEY
    )
    rate = F.col("value") * F.col("pace")
    return rates.groupBy(
        "db_id", F.col("begin_time").cast("date").alias("metric_day"), "metric_name"
    ).agg(
        F.count("*").alias("num_snapshots"),
        F.avg(rate).alias("avg_per_sec"),
        F.max(rate).alias("max_per_sec"),
    )


def detect_metric_spikes(
    metrics: DataFrame, hours: int = 24, ratio: float = 2, num_stddevs: float = 4
) -> DataFrame:
    """Return values above both ``ratio`` times the rolling mean and that mean plus ``num_stddevs`` standard deviations.

    The baseline is the preceding ``hours`` of the same series. Time is bucketed into periods of that length,
    so a baseline spans the start of the current period and the end of the previous one. Both parts are running
    sums within one period, so no task holds a whole series, and dense series cost no more per value.
    """
    period_micros = hours * MICROS_PER_HOUR
    time_micros = F.col("at")
    value = F.col("value")
    baseline_count = F.col("size")
    is_shifted = F.col("is_echo")
    values = deduplicate_metrics(metrics).withColumn(
        "at", epoch_micros(F.col("begin_time"))
    )
    # Add a copy of each value, shifted forward by one period.
    replicated = values.withColumn("is_echo", F.explode(F.lit([False, True])))
    bucketed = replicated.withColumns(
        {
            "period": to_period_index(time_micros, period_micros)
            + is_shifted.cast("int"),
            "offset": F.pmod(time_micros, period_micros),
        }
    )
    period_window = Window.partitionBy(*SERIES_KEY, "period")
    prefix_window = period_window.orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = period_window.orderBy(F.desc("offset")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def sum_over_baseline(term: Column) -> Column:
        current_term, shifted_term = (
            F.when(condition, term).otherwise(0)
            for condition in (~is_shifted, is_shifted)
        )
        return F.coalesce(F.sum(current_term).over(prefix_window), F.lit(0)) + F.sum(
            shifted_term
        ).over(suffix_window)

    terms = {"size": F.lit(1), "total": value, "squares": value * value}
    baseline_sums = bucketed.withColumns(
        {name: sum_over_baseline(term) for name, term in terms.items()}
    )
    # Uncentred sums lose precision only if the standard deviation is far below the mean; the ratio then sets the limit.
    mean = F.try_divide("total", baseline_count)
    variance = F.greatest(
        F.try_divide(F.col("squares") - F.col("total") * mean, baseline_count - 1),
        F.lit(0.0),
    )
    with_limits = baseline_sums.filter(~is_shifted).select(
        *SERIES_KEY,
        "begin_time",
        value.alias("metric_value"),
        baseline_count.alias("baseline_count"),
        mean.alias("baseline_mean"),
        F.greatest(ratio * mean, mean + num_stddevs * F.sqrt(variance)).alias(
            "spike_limit"
        ),
    )
    # Use a relative tolerance so that rounding error cannot flag a value equal to its limit.
    exceeds_limit = (
        F.col("metric_value") - F.col("spike_limit") > F.col("spike_limit") * 1e-6
    )
    has_baseline = (F.col("baseline_count") >= 2) & (F.col("baseline_mean") > 0)
    return with_limits.filter(has_baseline & exceeds_limit)


def fill_hourly_gaps(metrics: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return the missing hours within each series, linearly interpolating gaps of up to ``max_gap_hours``.

    The window runs over one row per clock hour, so its size is bounded by the time range.
    """
    hourly = (
        metrics.filter(F.col("average").isNotNull())
        .groupBy(*SERIES_KEY, to_epoch_hour(F.col("begin_time")).alias("hour"))
        .agg(F.max("average").alias("value"))
    )
    series_window = Window.partitionBy(SERIES_KEY).orderBy("hour")
    gaps = hourly.withColumns(
        {
            "gap_hours": F.lead("hour").over(series_window) - F.col("hour") - 1,
            "climb": F.lead("value").over(series_window) - F.col("value"),
        }
    ).filter(F.col("gap_hours") > 0)
    interpolated = F.col("value") + F.col("climb") * F.col("step") / (
        F.col("gap_hours") + 1
    )
    return gaps.withColumn("step", F.explode(F.sequence(F.lit(1), "gap_hours"))).select(
        *SERIES_KEY,
        from_epoch_micros((F.col("hour") + F.col("step")) * MICROS_PER_HOUR).alias(
            "hour_start"
        ),
        "gap_hours",
        F.when(F.col("gap_hours") <= max_gap_hours, interpolated).alias("filled_value"),
    )


def _hourly_slowdown(run_log: DataFrame) -> DataFrame:
    """Return the mean slowdown per clock hour, where slowdown is a run's duration divided by its target's mean."""
    hourly = (
        run_log.filter(succeeded() & (F.col("elapsed_us") > 0))
        .groupBy(*RUN_TARGET, to_epoch_hour(F.col("load_inst")).alias("hour"))
        .agg(
            F.count("*").alias("runs"),
            F.sum(F.col("elapsed_us").cast("double")).alias("elapsed"),
        )
    )
    target_window = Window.partitionBy(RUN_TARGET)
    mean_duration = F.sum("elapsed").over(target_window) / F.sum("runs").over(
        target_window
    )
    ratios = hourly.withColumn("ratios", F.col("elapsed") / mean_duration)
    return ratios.groupBy("hour").agg(
        (F.sum("ratios") / F.sum("runs")).alias("slowdown")
    )


def run_metric_correlation(run_log: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the correlation between each metric's hourly mean and the hourly load slowdown."""
    values = metrics.groupBy(*SNAPSHOT_KEY, "metric_name").agg(
        F.max("average").alias("value")
    )
    by_metric_hour = values.groupBy(
        "metric_name", to_epoch_hour(F.col("begin_time")).alias("hour")
    )
    hourly = lookup(
        by_metric_hour.agg(F.avg("value").alias("level")),
        _hourly_slowdown(run_log),
        ["hour"],
    )
    both_non_null = F.col("level").isNotNull() & F.col("slowdown").isNotNull()
    return hourly.groupBy("metric_name").agg(
        F.count_if(both_non_null).alias("num_hours"),
        correlation(
            F.when(both_non_null, F.col("level")),
            F.when(both_non_null, F.col("slowdown")),
        ).alias("correlation"),
    )
