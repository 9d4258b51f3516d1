"""Scratch warehouses that give jobs writable copies of the read-only plant tables."""

from pyspark.sql import Column, SparkSession

from loadbay.operators.journal import LOG_TIMES, RunLogger
from loadbay.operators.loads import get_latest_revisions
from loadbay.sources.layouts import partition_by_key_range
from loadbay.sources.scratch import scratch_path
from loadbay.sources.store import StoredTable
from loadbay.sources.tables import MOVE_COLUMNS, read_table
from loadbay.sources.warehouse import Warehouse

# Owner and name of the target table that holds all moves.
MOVES = ("WORKS", "MOVES")


def create_scratch_journal(spark: SparkSession) -> RunLogger:
    """Create a run logger backed by a new, empty scratch warehouse."""
    return RunLogger(Warehouse(spark, scratch_path(spark)))


def create_scratch_table(spark: SparkSession) -> StoredTable:
    """Return a table handle at a new scratch path. The table itself is not created yet."""
    return StoredTable(spark, scratch_path(spark))


def store_latest_moves(
    run_logger: RunLogger, data_dir: str, **extra_columns: Column
) -> StoredTable:
    """Save the latest revision of each move as a merge target, range-partitioned by ``move_id``."""
    moves_df = read_table(run_logger.warehouse.spark, data_dir, "target_rows").select(
        MOVE_COLUMNS
    )
    latest_df = get_latest_revisions(moves_df, ["move_id"], "revision").withColumns(
        extra_columns
    )
    return run_logger.warehouse.table(*MOVES).save(
        latest_df, partition_by_key_range(moves_df, "move_id")
    )


def copy_logs(run_logger: RunLogger, data_dir: str) -> None:
    """Initialize the run logger's three log tables with copies of the plant's logs."""
    for log_name in LOG_TIMES:
        run_logger.log(log_name).replace(
            read_table(run_logger.warehouse.spark, data_dir, log_name)
        )
