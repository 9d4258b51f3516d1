"""Tests for a layered batch whose final source is a view over previously loaded targets."""

from loadbay.plans.loads import STEP_DAYS, create_layered_loader
from loadbay.sources.tables import read_table
from tests.support import data_dir, rows, values


def test_layered_batch_counts_distinct_moves_and_is_idempotent(spark):
    loader = create_layered_loader(spark, folder := data_dir("sf0.001"))
    totals_table = loader.warehouse.table(*STEP_DAYS)
    loader.run_batch()
    initial_rows = rows(totals_table.read())
    logged_objects = [
        name for _, name in rows(loader.journal.own_runs(), "step_no", "load_object")
    ]
    move_ids = set(values(read_table(spark, folder, "source_rows"), "move_id"))
    assert sum(values(totals_table.read(), "num_moves")) == len(move_ids)
    assert logged_objects == [
        "STEPS",
        "MOVES",
        "STEP_DAYS",
        "ERROR_LOG/CLEANUP",
        "CONF_LOG/CLEANUP",
        "RUN_LOG/CLEANUP",
    ]
    loader.run_batch()
    assert rows(totals_table.read()) == initial_rows
