"""Tests for stored tables, scratch space and warehouses."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loadbay.errors import (
    ConcurrentModificationError,
    InvalidArgumentError,
    MissingSourceError,
    MissingTableError,
)
from loadbay.sources import files
from loadbay.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    scratch_scope,
)
from loadbay.sources.store import MicroBatch, StoredTable
from loadbay.sources.tables import create_local_df
from loadbay.sources.warehouse import Warehouse
from tests.support import list_data_files, numbers, values


def test_new_table_is_empty_and_preserves_schema(table):
    table.create("b decimal(5,1), a array<string>")
    assert table.read().dtypes == [("b", "decimal(5,1)"), ("a", "array<string>")]
    assert table.read().isEmpty()


def test_reading_missing_table_or_creating_existing_table_raises(table):
    with pytest.raises(MissingTableError):
        table.read()
    table.create("v bigint")
    with pytest.raises(InvalidArgumentError):
        table.create("v bigint")


def test_table_can_be_overwritten_from_its_own_data(spark, table):
    table.save(numbers(spark, 1, 2))
    assert table.replace(table.read().select((F.col("v") * 10).alias("v"))) == (2, 2)
    assert values(StoredTable(spark, table.path).read(), "v") == [10, 20]
    assert len(list_data_files(table)) == len(table.read().inputFiles())


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(InvalidArgumentError):
        table.create("v string").append(numbers(spark, 1))


def test_micro_batch_append_is_idempotent(spark, table):
    table.create("v bigint")
    assert table.append(numbers(spark, 1, 2), MicroBatch("feed", 0)) == (2, 0)
    assert table.append(numbers(spark, 1, 2), MicroBatch("feed", 0)) == (2, 0)
    table.append(numbers(spark, 3), MicroBatch("another feed", 0))
    assert values(table.read(), "v") == [1, 2, 3]


def test_concurrent_appends_all_commit(spark, table):
    table.create("v bigint")
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lambda n: StoredTable(spark, table.path).append(numbers(spark, n)),
                range(6),
            )
        )
    assert values(table.read(), "v") == list(range(6))


def test_rewrite_of_stale_version_is_rejected(spark, table):
    stale_version = table.save(numbers(spark, 1)).version()
    table.replace(numbers(spark, 2))
    with pytest.raises(ConcurrentModificationError):
        table.exchange(
            stale_version, stale_version.folders, numbers(spark, 3), num_old=1
        )
    assert values(table.read(), "v") == [2]
    assert table.unused_folders() == []


def test_partition_pruning_handles_special_characters_empty_strings_and_nulls(
    spark, table
):
    partition_values = ["plain", "a/b=c: 100%", "[x]{y}*", "", None]
    version = table.save(
        create_local_df(spark, [(value,) for value in partition_values], "v string"),
        partition_by="v",
    ).version()
    for value in partition_values:
        folders = version.folders_for(create_local_df(spark, [(value,)], "v string"))
        assert values(table.read(version, folders), "v") == (
            [value] if value else ["", None]
        )


def test_compaction_merges_only_small_folders(spark, table):
    [large_folder] = table.save(spark.range(3, 10_000).toDF("v")).version().folders
    for n in range(3):
        table.append(numbers(spark, n))
    table.compact(below_bytes=10_000)
    assert len(table.version().folders) == 2 and large_folder in table.version().folders
    assert values(table.read(), "v") == list(range(10_000))


def test_external_folders_are_never_deleted(spark, table, tmp_path):
    external_folder = str(tmp_path / "existing")
    numbers(spark, 1).write.parquet(external_folder)
    table.create("v bigint", folders=[external_folder]).replace(numbers(spark, 2))
    assert values(spark.read.parquet(external_folder), "v") == [1]


def test_folders_from_previous_run_are_listed_as_unused_instead_of_deleted(
    spark, table, monkeypatch
):
    previous_folders = table.save(numbers(spark, 1)).version().folders
    monkeypatch.setattr(files, "_made_here", set())
    table.replace(numbers(spark, 2))
    assert tuple(table.unused_folders()) == previous_folders


def test_scratch_data_is_written_to_checkpoint_dir_and_deleted_on_scope_exit(spark):
    outer_df = materialize(numbers(spark, 1))
    with scratch_scope(spark):
        scratch_file = Path(
            materialize(numbers(spark, 2)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            scratch_file.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
            and scratch_file.exists()
        )
    assert not scratch_file.exists()
    assert values(outer_df, "v") == [1]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(InvalidArgumentError, match=CHECKPOINT_SETTING):
        scratch_path(fake_spark)


def test_warehouse_names_are_case_insensitive_and_prevent_path_traversal(
    spark, journal
):
    warehouse = journal.warehouse
    stored_table = warehouse.table("..", "a/b").save(numbers(spark, 1))
    assert stored_table.path.startswith(warehouse.root + "/")
    assert list(warehouse.tables("..")) == ["A/B"]
    assert values(warehouse.source("..", "A/B"), "v") == [1]


def test_source_can_be_resolved_from_spark_catalog(spark, journal):
    numbers(spark, 7).createOrReplaceGlobalTempView("shipments")
    assert values(journal.warehouse.source("global_temp", "SHIPMENTS"), "v") == [7]
    with pytest.raises(MissingSourceError):
        journal.warehouse.source("global_temp", "nothing")


def test_import_splits_extract_into_named_tables(spark, journal):
    extract = [("o", "a", 1), ("O", "A", 2), ("O", "B", 3), ("O", "UNWANTED", 4)]
    table_names = [("O", "A"), ("o", "b"), ("O", "EMPTY")]
    journal.warehouse.import_tables(
        create_local_df(spark, extract, "own string, obj string, v int"),
        "own",
        "obj",
        table_names,
    )
    contents = {
        name: values(table.read(), "v")
        for name, table in journal.warehouse.tables("O").items()
    }
    assert contents == {"A": [1, 2], "B": [3], "EMPTY": []}


def test_warehouse_created_with_relative_path_is_readable_by_uri(spark, tmp_path):
    warehouse = Warehouse(spark, "./" + os.path.relpath(tmp_path))
    extract_df = create_local_df(
        spark, [("O", "A", 1)], "own string, obj string, v int"
    )
    warehouse.import_tables(extract_df, "own", "obj", [("O", "A")])
    assert values(Warehouse(spark, tmp_path.as_uri()).source("O", "A"), "v") == [1]


def test_latest_version_is_resolved_without_relisting_versions(
    spark, table, monkeypatch
):
    table.save(numbers(spark, 1))
    monkeypatch.delattr(files.HadoopFileSystem, "last_name")
    StoredTable(spark, table.path).append(numbers(spark, 2))
    assert table.version().number == 2


def test_streaming_table_snapshot_stays_readable_during_next_batch(spark, table):
    def write_batch(batch_id):
        base_version = table.version()
        table.exchange(
            base_version,
            base_version.folders,
            numbers(spark, batch_id).coalesce(1),
            MicroBatch("feed", batch_id),
        )

    table.create("v bigint")
    write_batch(0)
    snapshot_df = table.read()
    write_batch(1)
    assert values(snapshot_df, "v") == [0]
    write_batch(2)
    assert len(list_data_files(table)) == 2


def test_compaction_skips_single_folder_partitions(spark, table):
    _, untouched_folder = (
        table.save(numbers(spark, 1, 11), "v div 10").version().folders
    )
    table.append(numbers(spark, 2))
    table.compact()
    assert (
        len(table.version().folders) == 2
        and untouched_folder in table.version().folders
    )
