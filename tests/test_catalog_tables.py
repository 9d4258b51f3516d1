"""Tests for loads that target Spark catalog tables."""

import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from loadbay.errors import ValueConversionError
from loadbay.operators import loads
from loadbay.plans import NOW
from loadbay.sources.catalog import CatalogTable
from loadbay.sources.tables import create_local_df
from tests.support import entry, numbers, rows, values


@pytest.fixture
def create(spark):
    """Provide a factory that creates a populated table in the default database and returns its name."""

    def create_table(schema: str, values_sql: str, table_clauses: str = "") -> str:
        name = f"t{uuid.uuid4().hex[:20]}"
        spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet {table_clauses}")
        spark.sql(f"INSERT INTO {name} VALUES {values_sql}")
        return name

    return create_table


@pytest.mark.parametrize("load", [loads.refresh, loads.append])
def test_source_failure_during_load_leaves_target_unchanged(spark, create, load):
    target = CatalogTable(spark, "default", name := create("v bigint", "(1)"))
    failing_col = F.when(
        F.col("id") == 999, F.raise_error("the source broke")
    ).otherwise(F.col("id"))
    with pytest.raises(Exception, match="the source broke"):
        load(target, spark.range(1_000, numPartitions=4).select(failing_col.alias("v")))
    assert values(spark.table(name), "v") == [1]


def test_refresh_preserves_varchar_length_with_special_characters_in_path(
    spark, create, tmp_path
):
    name = create("v varchar(2)", "('a')", f"LOCATION '{tmp_path}/50% s\\'il'")
    target = CatalogTable(spark, "default", name)
    loads.refresh(target, create_local_df(spark, [("bc",), ("d",)], "v string"))
    loads.purge_append(target, None, F.col("v") == "d")
    with pytest.raises(ValueConversionError):
        loads.refresh(target, create_local_df(spark, [("abc",)], "v string"))
    assert (
        values(spark.table(name), "v") == ["bc"] and len(target.unused_folders()) == 2
    )


def get_table_ddl(spark, name: str) -> list[str]:
    ddl = spark.sql(f"SHOW CREATE TABLE {name}").first()[0]
    return [line for line in ddl.splitlines() if not line.startswith("LOCATION")]


def list_tables_with_prefix(spark, prefix: str) -> list[str]:
    return values(spark.sql(f"SHOW TABLES LIKE '{prefix}*'"), "tableName")


@pytest.mark.parametrize("managed", [True, False])
def test_purge_and_refresh_preserve_partitioned_table_ddl(
    spark, journal, create, tmp_path, managed
):
    table_clauses = (
        "PARTITIONED BY (part) COMMENT 'it\\'s mine' TBLPROPERTIES ('team' = 'yield')"
    )
    location_clause = "" if managed else f"LOCATION '{tmp_path}/moves'"
    values_sql = "(TIMESTAMP_NTZ '2000-01-01', 'a', 1), (NULL, 'b', NULL)"
    name = create(
        "at timestamp_ntz, v varchar(2), part int",
        values_sql,
        f"{table_clauses} {location_clause}",
    )
    target = journal.warehouse.target("default", name)
    original_ddl = get_table_ddl(spark, name)
    schema = "part int, v string, at timestamp_ntz"

    loads.append(target, create_local_df(spark, [(2, "c", NOW)], schema))
    assert journal.cleanup("default", name, "at", NOW).num_deleted == 1
    assert rows(spark.table(name)) == [(NOW, "c", 2), (None, "b", None)]
    assert loads.refresh(
        target, create_local_df(spark, [(3, "d", datetime(2001, 1, 1))], schema)
    ) == (1, 2)
    assert rows(spark.table(name)) == [(datetime(2001, 1, 1), "d", 3)]
    assert rows(spark.sql(f"SHOW PARTITIONS {name}")) == [("part=3",)]
    assert get_table_ddl(spark, name) == original_ddl
    assert (
        len(target.unused_folders()) == 2
        and len(list_tables_with_prefix(spark, name)) == 1 + managed
    )


def test_failed_swap_rolls_back_partitioned_table_rename(spark, create, monkeypatch):
    name = create("v bigint, part int", "(1, 1)", "PARTITIONED BY (part)")
    original_rename = CatalogTable._rename

    def fail_interim_rename(table: CatalogTable, old_name: str, new_name: str) -> None:
        if "_interim_" in old_name:
            raise OSError("the catalog is away")
        original_rename(table, old_name, new_name)

    monkeypatch.setattr(CatalogTable, "_rename", fail_interim_rename)
    with pytest.raises(OSError, match="away"):
        loads.refresh(
            CatalogTable(spark, "default", name),
            create_local_df(spark, [(2, 2)], "v bigint, part int"),
        )
    assert rows(spark.table(name)) == [(1, 1)] and list_tables_with_prefix(
        spark, name
    ) == [name]


def test_refresh_preserves_bucketing(spark, create):
    name = create("v bigint", "(1)", "CLUSTERED BY (v) INTO 4 BUCKETS")
    loads.refresh(CatalogTable(spark, "default", name), numbers(spark, 5, 6, 6, 7))
    assert rows(spark.table(name).groupBy("v").count()) == [(5, 1), (6, 2), (7, 1)]
