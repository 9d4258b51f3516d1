"""Jobs for the plant's load configuration: validation, edits, history and lineage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators import (
    conf_checks,
    conf_edits,
    conf_history,
    hierarchy,
    validation,
)
from loadbay.operators.journal import LOG_OWNER
from loadbay.plans.workspace import create_scratch_journal
from loadbay.sources.store import StoredTable
from loadbay.sources.tables import CONF_KEY, read_table, read_tables


def check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule violations for each requested insert or update."""
    edits = read_table(spark, data_dir, "conf_edits").filter(
        F.col("edit_type").isin("INSERT", "UPDATE")
    )
    return (
        validation.check_rows(edits, conf_checks.build_conf_rules())
        .select("edit_id", "rule_name")
        .distinct()
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested inserts that reference a link, source or target missing from the data dictionary."""
    edits, objects = read_tables(spark, data_dir, "conf_edits", "dict_objects")
    inserts = edits.filter(F.col("edit_type") == "INSERT")
    violations = validation.check_references(
        inserts, conf_checks.build_conf_lookups(objects)
    )
    return violations.select("edit_id", *CONF_KEY, "failed_check").distinct()


def check_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each configured source exists and is valid, locally or through its database link."""
    return conf_checks.check_sources(
        *read_tables(spark, data_dir, "load_conf", "dict_objects")
    )


def load_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that would fail on a missing source column or require a type conversion."""
    return conf_checks.check_columns(
        *read_tables(spark, data_dir, "load_conf", "dict_columns")
    )


def load_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's direct and transitive upstream loads, flagging those scheduled after it."""
    return hierarchy.load_lineage(read_table(spark, data_dir, "load_conf"))


def _apply_edits(spark: SparkSession, data_dir: str) -> tuple[StoredTable, DataFrame]:
    entries, edits, objects = read_tables(
        spark, data_dir, "load_conf", "conf_edits", "dict_objects"
    )
    journal = create_scratch_journal(spark)
    initial_conf = entries.withColumns(
        {"last_edit_id": F.lit(None).cast("long"), "order_clash": F.lit(False)}
    )
    conf_table = journal.warehouse.table(LOG_OWNER, "load_conf").save(initial_conf)
    return conf_table, conf_edits.apply_edits(conf_table, edits, objects, journal)


def conf_apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested edits to a stored copy of the configuration and return the updated copy."""
    conf_table, _ = _apply_edits(spark, data_dir)
    return conf_table.read()


def conf_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested edits and return the resulting change log rows."""
    _, replayed_edits = _apply_edits(spark, data_dir)
    return conf_edits.build_audit_trail(replayed_edits)


def conf_edit_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the requested edits, reporting whether each would be applied or why it would be rejected."""
    tables = read_tables(spark, data_dir, "load_conf", "conf_edits", "dict_objects")
    return conf_edits.replay_edits(*tables).select(
        "edit_id", "edited_at", "edit_type", *CONF_KEY, "verdict"
    )


def conf_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the change log's updates into one row per changed field."""
    return conf_history.parse_changed_fields(read_table(spark, data_dir, "conf_log"))


def conf_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2023, 12, 1)
) -> DataFrame:
    """Return the load schedule as of a past timestamp, by default 2023-12-01."""
    return conf_history.get_conf_as_of(
        *read_tables(spark, data_dir, "load_conf", "conf_log"), as_of
    )


def run_conf_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run with the load method and active flag in effect when it ran."""
    return conf_history.join_effective_conf(
        *read_tables(spark, data_dir, "load_conf", "run_log", "conf_log")
    )


def conf_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare load durations before and after each switch between refresh and append."""
    return conf_history.measure_method_change_impact(
        *read_tables(spark, data_dir, "conf_log", "run_log")
    )
