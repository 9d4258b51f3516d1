"""Tests for configured batch loads, their logs, and loads over database links."""

import uuid
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loadbay.errors import (
    InvalidArgumentError,
    MissingSourceError,
    UnknownLinkError,
    LinkConnectionError,
)
from loadbay.operators import journal as journal_module
from loadbay.plans import NOW
from loadbay.sources.links import DatabaseLink
from loadbay.sources.store import RowCounts
from loadbay.sources.tables import create_local_df
from loadbay.sources.warehouse import Warehouse
from tests.support import entry, numbers, rows, make_run_record, values

CLEANUP_STEPS = ["ERROR_LOG/CLEANUP", "CONF_LOG/CLEANUP", "RUN_LOG/CLEANUP"]
INVALID_PURGE_RULE = {
    "load_method": "APD",
    "archive_col_name": "absent",
    "archive_col_oper": "<",
    "archive_col_value": "1",
}


def read_target_values(journal):
    return [values(journal.warehouse.table("O", name).read(), "v") for name in "ABC"]


def get_logged_objects(journal):
    return [name for _, name in rows(journal.own_runs(), "step_no", "load_object")]


def test_invalid_cleanup_is_logged_as_failure(spark, journal):
    journal.warehouse.table("O", "A").create("at timestamp_ntz")
    with pytest.raises(InvalidArgumentError):
        journal.cleanup("o", "a", "at", NOW, days=-1)
    assert rows(journal.run_log.read(), "load_owner", "load_object", "is_success") == [
        ("O", "A/CLEANUP", "N")
    ]


def test_trim_logs_continues_after_failure(journal):
    journal.warehouse.table("LOADER", "CONF_LOG").create("no_time int")
    journal.trim_logs(NOW)
    assert [(run.load_object, run.is_success) for run in journal.runs] == list(
        zip(CLEANUP_STEPS, "YNY", strict=True)
    )


def test_logs_are_compacted_periodically(journal, monkeypatch):
    monkeypatch.setattr(journal_module, "COMPACT_EVERY", 3)
    for n in range(5):
        journal.record("O", f"T{n}", RowCounts)
    assert len(journal.run_log.version().folders) <= 3
    assert journal.run_log.read().count() == 5


REMOTE_SCHEMA = "ID bigint, COST decimal(12,2), SEEN timestamp_ntz, NOTE string"
REMOTE_ROWS = [
    (1, Decimal("0.50"), NOW + timedelta(microseconds=1), "größe\n検査 🙂"),
    (1, Decimal("0.50"), NOW + timedelta(microseconds=1), "größe\n検査 🙂"),
    (900, None, None, ""),
    (None, Decimal("-1.00"), NOW, None),
]


@pytest.fixture(scope="module")
def database(spark) -> str:
    """Create an in-memory Derby database in this JVM with the table ``APP.PARTS`` and return its JDBC URL."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex}"
    create_local_df(spark, REMOTE_ROWS, REMOTE_SCHEMA).coalesce(1).write.jdbc(
        f"{url};create=true", "APP.PARTS"
    )
    return url


@pytest.mark.parametrize(
    ("link", "name", "error"),
    [
        ("nowhere", "PARTS", UnknownLinkError),
        ("broken", "PARTS", LinkConnectionError),
        ("far", "ABSENT", MissingSourceError),
        ("far", "PARTS WHERE 1=1", InvalidArgumentError),
    ],
)
def test_database_link_failures_raise_specific_errors(
    spark, tmp_path, database, link, name, error
):
    warehouse = Warehouse(
        spark,
        tmp_path,
        {"far": DatabaseLink(database), "broken": DatabaseLink("jdbc:unheard-of:x")},
    )
    with pytest.raises(error):
        warehouse.source("APP", name, link)


@pytest.mark.parametrize(
    "value",
    [
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(id)",
        "DATE '2024-01-01' + int(id)",
        "id * 0.01",
    ],
)
def test_jdbc_read_partitions_on_highest_cardinality_temporal_or_numeric_column(
    spark, database, value
):
    table_name = f"T{uuid.uuid4().hex}"
    source_df = spark.range(40, numPartitions=1).selectExpr(
        "1 AS FLAG", f"{value} AS V"
    )
    source_df.write.jdbc(database, f"APP.{table_name}")
    result_df = DatabaseLink(database, connections=4).read(spark, "APP", table_name)
    assert rows(result_df) == rows(source_df)
    assert all(
        9 <= size <= 11
        for size in values(result_df.groupBy(F.spark_partition_id()).count(), "count")
    )


def test_jdbc_read_without_partition_column_requires_single_connection(spark, database):
    create_local_df(spark, [("a",)], "NOTE string").write.jdbc(database, "APP.NOTES")
    with pytest.raises(InvalidArgumentError, match="to split on"):
        DatabaseLink(database).read(spark, "APP", "NOTES")
    assert rows(DatabaseLink(database, connections=1).read(spark, "APP", "NOTES")) == [
        ("a",)
    ]
