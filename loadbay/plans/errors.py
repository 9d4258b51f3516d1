"""Reports on the plant's error log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators import error_reports
from loadbay.plans import NOW
from loadbay.sources.tables import read_table, read_tables


def recent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full error records from the last hour, newest first."""
    return error_reports.get_recent_rows(
        read_table(spark, data_dir, "error_log"), "created_on", NOW
    )


def recent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that ended in the last day, newest first, as context for recent errors."""
    return error_reports.get_recent_rows(
        read_table(spark, data_dir, "run_log"), "load_inst", NOW, timedelta(days=1)
    )


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group errors by message, with names and numbers masked, to identify recurring problems."""
    return error_reports.group_errors_by_signature(
        read_table(spark, data_dir, "error_log")
    )


def error_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the code lines that errors originate from or propagate through."""
    return error_reports.summarize_error_origins(
        read_table(spark, data_dir, "error_log")
    )


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each session's error bursts into incidents and report the first error code of each."""
    return error_reports.sessionize_errors(read_table(spark, data_dir, "error_log"))


def failed_run_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed load with the errors logged for its target around the time of failure."""
    return error_reports.get_failed_run_errors(
        *read_tables(spark, data_dir, "run_log", "error_log")
    )
