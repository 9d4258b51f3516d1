"""Tests that streaming jobs give the same result for any arrival order and recover from stops and crashes."""

import itertools
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loadbay.plans import NOW
from loadbay.sources.store import StoredTable
from loadbay.sources.tables import MOVE_SCHEMA, SCHEMAS
from loadbay.streaming import loads, monitors
from loadbay.streaming.feeds import StreamConfig, read_file_stream, replay_as_stream
from tests.support import entry, make_plant_df, rows, make_run_record, values


class CrashingStreamConfig(StreamConfig):
    """Fails after a batch is written to the tables but before Spark commits it, so the batch is replayed."""

    def start(self, stream_df, process_batch, output_mode="append"):
        def process_batch_and_fail(batch_df, micro_batch):
            process_batch(batch_df, micro_batch)
            raise OSError("the job was killed")

        return super().start(stream_df, process_batch_and_fail, output_mode)


class CrashRecoveryHarness:
    """Writes files to source directories, runs a job until an injected crash, then restarts it to completion."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = itertools.count()

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, self.folder / name)

    def stream(self, name: str):
        (self.folder / name).mkdir(exist_ok=True)
        return read_file_stream(self.spark, str(self.folder / name), SCHEMAS[name])

    def deliver(self, start_query, **records_by_table: list[dict]) -> None:
        for name, records in records_by_table.items():
            (self.folder / name).mkdir(exist_ok=True)
            file_path = self.folder / name / f"{next(self.numbers)}.parquet"
            pq.write_table(
                make_plant_df(self.spark, name, records).toArrow(), file_path
            )
        checkpoint_dir = str(self.folder / "checkpoint")
        with pytest.raises(StreamingQueryException, match="the job was killed"):
            start_query(CrashingStreamConfig(checkpoint_dir)).awaitTermination()
        start_query(StreamConfig(checkpoint_dir)).awaitTermination()


@pytest.fixture
def arrivals(spark, tmp_path):
    return CrashRecoveryHarness(spark, tmp_path)


def make_move_records(*records: tuple[int, int]) -> list[dict]:
    return [{"move_id": move_id, "revision": revision} for move_id, revision in records]


def error(seconds: float, description: str | None = None) -> dict:
    return {
        "created_on": NOW + timedelta(seconds=seconds),
        "code": 1,
        "description": description,
    }


def test_append_stream_stores_and_counts_each_row_exactly_once(arrivals, journal):
    target_table = journal.warehouse.table("O", "T").create(
        MOVE_SCHEMA, "move_id div 10"
    )

    def start_query(config):
        return loads.append_stream(
            arrivals.stream("source_rows"),
            config,
            journal,
            "O",
            "T",
            ["move_id", "revision"],
        )

    arrivals.deliver(
        start_query, source_rows=make_move_records((1, 1), (1, 1), (15, 1))
    )
    arrivals.deliver(start_query, source_rows=make_move_records((1, 1), (1, 2)))
    assert rows(target_table.read(), "move_id", "revision") == [(1, 1), (1, 2), (15, 1)]
    assert values(journal.run_log.read(), "num_inserted") == [1, 2]


def test_upsert_stream_ignores_stale_revisions_and_rewrites_only_affected_partitions(
    arrivals, journal
):
    target_table = journal.warehouse.table("O", "T").create(
        MOVE_SCHEMA, "move_id div 10"
    )

    def start_query(config):
        return loads.upsert_stream(
            arrivals.stream("source_rows"),
            config,
            journal,
            "O",
            "T",
            ["move_id"],
            "revision",
        )

    arrivals.deliver(
        start_query, source_rows=make_move_records((1, 3), (2, 1), (15, 1))
    )
    untouched_folder = target_table.version().folders[1]
    arrivals.deliver(start_query, source_rows=make_move_records((1, 2), (2, 2)))
    assert rows(target_table.read(), "move_id", "revision") == [(1, 3), (2, 2), (15, 1)]
    assert untouched_folder in target_table.version().folders
    assert rows(journal.run_log.read(), "num_inserted", "num_deleted") == [
        (1, 1),
        (3, 0),
    ]


def test_each_edit_is_routed_once(spark, arrivals):
    accepted_table = arrivals.table("accepted")
    rejected_table = arrivals.table("refused")
    edits = [
        {"edit_id": n, "edit_type": edit_type, **entry()}
        for n, edit_type in enumerate(["UPDATE", "INSERT"])
    ]

    def start_query(config):
        objects_df = make_plant_df(spark, "dict_objects", [])
        return loads.route_edits(
            arrivals.stream("conf_edits"),
            config,
            objects_df,
            accepted_table,
            rejected_table,
        )

    arrivals.deliver(start_query, conf_edits=edits)
    arrivals.deliver(
        start_query, conf_edits=[*edits, {"edit_id": 2, "edit_type": "DELETE"}]
    )
    assert rows(accepted_table.read(), "edit_id", "verdict") == [(0, "accepted")]
    assert rows(rejected_table.read(), "edit_id", "verdict") == [
        (1, "source"),
        (2, "no_key"),
    ]


def test_run_statistics_include_late_arriving_runs(arrivals):
    statistics_table = arrivals.table("statistics")

    def start_query(config):
        return monitors.maintain_run_statistics(
            arrivals.stream("run_log"), config, statistics_table, NOW
        )

    arrivals.deliver(
        start_query,
        run_log=[make_run_record(1, 30), make_run_record(1, ok=False, target="U")],
    )
    arrivals.deliver(
        start_query,
        run_log=[
            make_run_record(3, 10),
            make_run_record(2, 20),
            make_run_record(4, None),
        ],
    )
    assert rows(statistics_table.read().drop("load_owner")) == [
        ("T", 4, 0, 10, 20, 30, 10, pytest.approx(40)),
        ("U", 1, 1, None, None, None, None, None),
    ]


def test_late_arriving_success_splits_failure_streak(arrivals):
    status_table = arrivals.table("board")
    state_table = arrivals.table("memory")

    def start_query(config):
        return monitors.maintain_run_status(
            arrivals.stream("run_log"), config, status_table, state_table, count=2
        )

    status_columns = ["failures_since", "elapsed_time_sec_1", "elapsed_time_sec_2"]
    arrivals.deliver(
        start_query, run_log=[make_run_record(days, ok=False) for days in (1, 3, 4)]
    )
    assert rows(status_table.read(), *status_columns) == [(3, None, None)]
    arrivals.deliver(
        start_query,
        run_log=[
            make_run_record(2, None),
            make_run_record(5, 7),
            make_run_record(6, 8),
        ],
    )
    assert rows(status_table.read(), *status_columns) == [(1, None, 7)]
    assert state_table.read().count() == 3


def test_very_late_error_updates_its_sliding_windows(arrivals):
    windows_table = arrivals.table("windows")

    def start_query(config):
        return monitors.maintain_error_windows(
            arrivals.stream("error_log"), config, windows_table
        )

    arrivals.deliver(start_query, error_log=[error(0), error(90 * 86_400)])
    arrivals.deliver(
        start_query, error_log=[error(0), error(900, "Load of O.T failed")]
    )
    counts = [
        row[1:]
        for row in rows(
            windows_table.read(), "window_start", "num_errors", "num_load_errors"
        )
    ]
    assert counts == [(2, 0), (3, 1), (3, 1), (3, 1), (1, 1)] + [(1, 0)] * 4


def test_late_arriving_metric_updates_its_wide_row(arrivals):
    wide_table = arrivals.table("wide")

    def start_query(config):
        return monitors.maintain_wide_metrics(
            arrivals.stream("sys_metrics"),
            config,
            wide_table,
            "ab",
            {"a": "10 * a", "sum": "a + b"},
        )

    def make_snapshot(**averages):
        key = {"db_id": 1, "instance_number": 1, "begin_time": NOW}
        return [
            {**key, "metric_name": name, "average": average}
            for name, average in averages.items()
        ]

    arrivals.deliver(start_query, sys_metrics=make_snapshot(a=2, b=None, c=1))
    assert rows(wide_table.read(), "num_metrics", "a", "sum") == [(2, 20, None)]
    arrivals.deliver(start_query, sys_metrics=make_snapshot(a=1, b=5, c=1))
    assert rows(wide_table.read(), "num_metrics", "a", "sum") == [(3, 20, 7)]


def test_failed_run_matches_error_in_either_arrival_order_and_across_midnight(arrivals):
    unexplained_table = arrivals.table("unexplained")
    state_table = arrivals.table("memory")

    def start_query(config):
        log_streams = map(arrivals.stream, ["run_log", "error_log"])
        return monitors.maintain_unexplained_failures(
            *log_streams, config, unexplained_table, state_table
        )

    def make_failed_run(name):
        return make_run_record(
            0, ok=False, target=name, load_inst=NOW + timedelta(hours=9, seconds=-1)
        )

    def make_load_error(name):
        return error(9 * 3_600 + 2, f"Load of O.{name} failed")

    arrivals.deliver(
        start_query,
        run_log=[make_failed_run("RUN_FIRST"), make_failed_run("NEVER")],
        error_log=[make_load_error("ERROR_FIRST")],
    )
    assert values(unexplained_table.read(), "load_object") == ["NEVER", "RUN_FIRST"]
    arrivals.deliver(start_query, error_log=[make_load_error("RUN_FIRST")])
    arrivals.deliver(start_query, run_log=[make_failed_run("ERROR_FIRST")])
    assert values(unexplained_table.read(), "load_object") == ["NEVER"]


@pytest.mark.parametrize("num_files", [1, 6])
def test_replay_emits_every_row_across_multiple_batches(spark, tmp_path, num_files):
    spark.range(100, numPartitions=num_files).write.parquet(str(tmp_path / "table"))
    batches = []
    stream_df = replay_as_stream(spark, str(tmp_path / "table"), "id bigint")
    config = StreamConfig(str(tmp_path / "checkpoint"))
    config.start(
        stream_df, lambda batch_df, _: batches.append(values(batch_df, "id"))
    ).awaitTermination()
    assert len(batches) == 3 and sorted(itertools.chain(*batches)) == list(range(100))
