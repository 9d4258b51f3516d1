"""Reports on the plant's run log."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators import run_reports, run_sequences
from loadbay.plans import NOW
from loadbay.sources.tables import read_table, read_tables


def run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run row counts, duration and throughput by target and outcome."""
    return run_reports.run_stats(read_table(spark, data_dir, "run_log"))


def run_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each target's load durations and report its slope, intercept and R-squared."""
    return run_reports.run_trend(read_table(spark, data_dir, "run_log"), NOW)


def run_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's run statistics and the forecast duration of a load starting now."""
    return run_reports.run_forecast(read_table(spark, data_dir, "run_log"), NOW)


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configuration entry with its last success, run averages, forecast and last modification."""
    return run_reports.run_history(
        *read_tables(spark, data_dir, "load_conf", "run_log", "conf_log"), NOW
    )


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configured target's last five successful run durations, duration range and forecast."""
    return run_reports.recent_runs(
        *read_tables(spark, data_dir, "load_conf", "run_log"), NOW
    )


def batch_schedule_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the start and end offsets of each load in a full batch starting now."""
    return run_reports.batch_schedule_forecast(
        *read_tables(spark, data_dir, "load_conf", "run_log"), NOW
    )


def overdue_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active targets that were never loaded or have been idle for over three times their mean load interval."""
    return run_reports.find_overdue_loads(
        *read_tables(spark, data_dir, "load_conf", "run_log"), NOW
    )


def run_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up run, failure and row counts and duration by category, owner and day, with subtotals."""
    return run_reports.run_volume_rollup(
        *read_tables(spark, data_dir, "load_conf", "run_log")
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the duration trend forecast against mean and last-run baselines."""
    return run_sequences.backtest_forecasts(read_table(spark, data_dir, "run_log"))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed loads and their time to recovery."""
    return run_sequences.find_failure_streaks(read_table(spark, data_dir, "run_log"))


def run_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that took over three times the median duration of their target's previous five runs."""
    return run_sequences.find_duration_outliers(read_table(spark, data_dir, "run_log"))


def run_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent loads per day."""
    return run_sequences.run_concurrency(read_table(spark, data_dir, "run_log"))


def refresh_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refreshes whose delete count differs from the previous insert count, indicating external writes."""
    return run_sequences.audit_refresh_counts(
        *read_tables(spark, data_dir, "load_conf", "run_log", "conf_log")
    )
