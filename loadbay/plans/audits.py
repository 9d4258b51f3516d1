"""Audit jobs for the plant's moves and the loader's control tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators import audit, constraints, validation
from loadbay.plans import NOW
from loadbay.plans.workspace import create_scratch_table
from loadbay.sources.tables import MOVE_COLUMNS, read_table, read_tables

AUDIT_ACTOR = audit.Actor(
    user="LOADER", os_user="batch", host="cluster", module="audit"
)


def _read_snapshots(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the target and source snapshots of the moves, in that order."""
    return [
        df.select(MOVE_COLUMNS)
        for df in read_tables(spark, data_dir, "target_rows", "source_rows")
    ]


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a log of the moves inserted, updated or deleted in the source relative to the target."""
    changes = audit.build_change_log(
        *_read_snapshots(spark, data_dir),
        ["move_id"],
        AUDIT_ACTOR,
        NOW,
        revision="revision"
    )
    log_table = create_scratch_table(spark).create(changes.schema)
    log_table.append(changes)
    return log_table.read()


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each move field that differs between target and source, with its old and new values."""
    return audit.get_field_changes(
        *_read_snapshots(spark, data_dir), ["move_id"], revision="revision"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations of the candidate primary key (lot, step, move time) in the target rows."""
    num_moves = F.count_distinct("move_id").alias("num_moves")
    target_df = read_table(spark, data_dir, "target_rows")
    return validation.check_unique(
        target_df, ["lot_id", "step_id", "moved_at"], primary=True, measures=[num_moves]
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each rule and unique key in the configuration and the three log tables."""
    return constraints.check_constraints(
        {name: read_table(spark, data_dir, name) for name in constraints.UNIQUE_KEYS}
    )
