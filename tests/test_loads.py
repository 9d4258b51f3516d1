"""Tests for single-table loads and purge rules."""

import math
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.errors import (
    ValueConversionError,
    InvalidArgumentError,
    MissingColumnError,
    InvalidPurgeRuleError,
)
from loadbay.functions.conversions import MAX_BYTES
from loadbay.functions.purge_rules import PurgeRule
from loadbay.operators import loads, quarantine
from loadbay.operators.validation import ReferenceCheck
from loadbay.plans import NOW
from loadbay.sources.layouts import partition_by_key_range, partition_by_period
from loadbay.sources.store import StoredTable, folder_label
from loadbay.sources.tables import create_local_df
from tests.support import list_data_files, numbers, rows, values


def purge_small(target, source):
    return loads.purge_append(target, source, F.col("v") < 5)


@pytest.fixture
def target(spark, table):
    return table.save(numbers(spark, 1, 5, None))


@pytest.mark.parametrize(
    ("load", "after", "counts"),
    [
        (loads.refresh, [2, 9], (2, 3)),
        (loads.append, [1, 2, 5, 9, None], (2, 0)),
        (purge_small, [2, 5, 9, None], (2, 1)),
    ],
)
def test_load_writes_expected_rows_and_returns_counts(
    spark, target, load, after, counts
):
    assert load(target, numbers(spark, 2, 9)) == counts
    assert values(target.read(), "v") == after
    assert len(list_data_files(target)) == len(target.read().inputFiles())


@pytest.mark.parametrize("load", [loads.refresh, loads.append, purge_small])
def test_source_failure_leaves_target_unchanged(spark, target, load):
    failing_col = F.when(
        F.col("id") == 999, F.raise_error("the source broke")
    ).otherwise(F.col("id"))
    with pytest.raises(Exception, match="the source broke"):
        load(target, spark.range(1_000, numPartitions=4).select(failing_col.alias("v")))
    assert values(target.read(), "v") == [1, 5, None]


def test_refresh_with_empty_source_truncates_target(spark, target):
    assert loads.refresh(target, numbers(spark)) == (0, 3)
    assert target.read().isEmpty()


def test_aligns_columns_by_name_ignoring_case_and_order(spark):
    source_df = create_local_df(
        spark,
        [("x", Decimal("2.5"), "7", "")],
        "extra string, B decimal(2,1), a string, c string",
    )
    aligned_df = loads.align_to_target(source_df, "a bigint, b int, c varchar(3)")
    assert aligned_df.dtypes == [("a", "bigint"), ("b", "int"), ("c", "string")]
    assert rows(aligned_df) == [(7, 3, "")]
    with pytest.raises(MissingColumnError):
        loads.align_to_target(source_df, "d int")


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("declared", "value"),
    [
        ("v int", "seven"),
        ("v tinyint", "300"),
        ("v varchar(2)", "abc"),
        ("v float", "1e300"),
        ("v double", "-1e400"),
    ],
)
def test_load_fails_on_invalid_cast_or_overflow(
    spark, table, configure, ansi, declared, value
):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(ValueConversionError, match=">>v<<"):
        loads.append(
            table.create(declared), create_local_df(spark, [(value,)], "v string")
        )
    assert table.read().isEmpty()


def test_byte_length_limit_is_enforced_after_refresh(spark, table):
    table.create(StructType().add("v", "string", metadata={MAX_BYTES: 2}))
    loads.refresh(table, create_local_df(spark, [("ab",), (None,)], "v string"))
    with pytest.raises(ValueConversionError):
        loads.refresh(table, create_local_df(spark, [("äb",)], "v string"))


def test_purge_rewrites_only_affected_partitions(spark, table):
    folders_before = (
        table.save(numbers(spark, 1, 2, 11, 18, 25), partition_by="v div 10")
        .version()
        .folders
    )
    assert loads.purge_append(table, None, F.col("v") < 15) == (0, 3)
    assert set(folders_before) & set(table.version().folders) == {folders_before[2]}
    assert values(table.read(), "v") == [18, 25]


def test_purge_handles_special_characters_in_path(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "50% süß + [x]").save(numbers(spark, 1, 9))
    assert loads.purge_append(table, None, F.col("v") < 5) == (0, 1)


def test_high_watermark_is_computed_after_purge(spark, table):
    table.save(numbers(spark, 1, 3, 8, None))
    source = loads.filter_above_watermark(numbers(spark, 2, 3, 4, 8, None), "v")
    for _ in range(2):
        loads.purge_append(table, source, F.col("v") >= 5)
        assert values(table.read(), "v") == [1, 3, 4, 8, None]
    loads.purge_append(table, source, F.col("v") >= 0)
    assert values(table.read(), "v") == [2, 3, 4, 8, None]


def test_retention_rounds_days_up_and_uses_midnight_cutoff(spark, table):
    timestamps = [
        datetime(2024, 1, 28, 23, 59, 59, 999_999),
        datetime(2024, 1, 29),
        datetime(2030, 1, 1),
        None,
    ]
    table.save(create_local_df(spark, [(ts,) for ts in timestamps], "at timestamp_ntz"))
    assert loads.retention_purge(table, "AT", 1.2, NOW) == (0, 1)
    assert loads.retention_purge(table, "at", 1.2, NOW) == (0, 0)
    assert values(table.read(), "at") == timestamps[1:]
    with pytest.raises(InvalidArgumentError):
        loads.retention_purge(table, "at", 0, NOW)


def test_upsert_keeps_highest_revision_and_existing_row_on_tie(spark, table):
    schema = "k int, revision int, v string"
    table.save(
        create_local_df(
            spark,
            [(1, 1, "a"), (1, 2, "b"), (2, 5, "c"), (3, 1, "d"), (5, 1, "e")],
            schema,
        )
    )
    source_df = create_local_df(
        spark,
        [(1, 2, "tie"), (2, 4, "old"), (3, 2, None), (4, 1, "f"), (4, 1, "f")],
        schema,
    )
    assert loads.upsert(table, source_df, ["k"], "revision") == (2, 2)
    assert loads.upsert(table, source_df, ["k"], "revision") == (0, 0)
    assert rows(table.read()) == [
        (1, 2, "b"),
        (2, 5, "c"),
        (3, 2, None),
        (4, 1, "f"),
        (5, 1, "e"),
    ]


def test_load_with_quarantine_can_be_retried_after_failure(spark, table, tmp_path):
    quarantine_table = StoredTable(spark, tmp_path / "refused")
    reference_check = ReferenceCheck(numbers(spark, 1, -2), {"v": F.col("v")})
    feed_df = numbers(spark, 1, 1, -2, 3, None)
    validated_feed = quarantine.validate_feed(
        feed_df, {"negative": F.col("v") >= 0}, {"unknown": reference_check}
    )
    with pytest.raises(Exception, match="no table is stored"):
        quarantine.load_validated_rows(table, quarantine_table, validated_feed)
    assert quarantine.load_validated_rows(
        table.create("v bigint"), quarantine_table, validated_feed
    ) == (1, 0)
    assert values(table.read(), "v") == [1]
    assert rows(quarantine_table.read()) == [
        (-2, 1, "negative"),
        (3, 1, "unknown"),
        (None, 1, "unknown"),
    ]


RULE_SCHEMA = "n decimal(5,1), t string, at timestamp_ntz"


@pytest.mark.parametrize(
    ("rule", "deletes"),
    [
        (PurgeRule("N", ">", "120.5"), False),
        (PurgeRule("n", ">=", "120.5"), True),
        (PurgeRule("n", "<=", "-3"), False),
        (PurgeRule("t", "<>", "'it''s'"), False),
        (PurgeRule("at", "<", "DATE '2024-01-30'"), False),
        (PurgeRule("at", "<", "SYSDATE-1"), True),
        (PurgeRule("at", "<", "TRUNC(SYSDATE)-1"), False),
    ],
)
def test_purge_rule_evaluates_supported_expressions(spark, rule, deletes):
    df = create_local_df(
        spark, [(Decimal("120.5"), "it's", datetime(2024, 1, 30))], RULE_SCHEMA
    )
    assert df.select(rule.condition(df.schema, NOW)).first()[0] is deletes


@pytest.mark.parametrize(
    "rule",
    [
        PurgeRule("absent", "<", "1"),
        PurgeRule("n", "=", "1"),
        PurgeRule("n", "<", "'1'"),
        PurgeRule("n", "<", "1 OR true"),
        PurgeRule("t", "<", "SYSDATE-1"),
        PurgeRule("at", "<", "DATE '2024-02-30'"),
        PurgeRule("at", "<", "SYSDATE-99999999999"),
    ],
)
def test_rejects_invalid_purge_rules(spark, rule):
    with pytest.raises(InvalidPurgeRuleError):
        rule.condition(StructType.fromDDL(RULE_SCHEMA), NOW)


def test_purge_rule_accepts_column_expression(spark, target):
    rule = PurgeRule("v", "<", F.expr("2 + 2"))
    assert loads.purge_append(
        target, None, rule.condition(target.version().schema, NOW)
    ) == (0, 1)


@pytest.mark.parametrize(
    ("rule", "deletes"),
    [
        (PurgeRule("at", "<", "ADD_MONTHS(SYSDATE,-1)"), True),
        (PurgeRule("at", "<", "ADD_MONTHS(TRUNC(SYSDATE)-1,-1)"), False),
        (PurgeRule("t", "<>", "upper('SYSDATE')"), False),
    ],
)
def test_only_trusted_rules_are_run_as_sql(spark, rule, deletes):
    df = create_local_df(
        spark, [(None, "SYSDATE", datetime(2023, 12, 30))], RULE_SCHEMA
    )
    assert (
        df.select(rule.condition(df.schema, NOW, trust_sql=True)).first()[0] is deletes
    )
    with pytest.raises(InvalidPurgeRuleError):
        rule.condition(df.schema, NOW)


def test_float_cast_preserves_infinite_source_values(spark):
    source_df = create_local_df(spark, [(math.inf, "-Infinity")], "a double, b string")
    assert rows(loads.align_to_target(source_df, "a float, b double")) == [
        (math.inf, -math.inf)
    ]


def test_partition_change_does_not_duplicate_key(spark, table):
    schema = "k int, revision int, state string"
    table.save(
        create_local_df(
            spark, [(1, 1, "OPEN"), (2, 1, "OPEN"), (None, None, "HELD")], schema
        ),
        partition_by="state",
    )
    updates_df = create_local_df(spark, [(1, 2, "DONE"), (None, 0, "DONE")], schema)
    assert loads.upsert(table, updates_df, ["k"], "revision") == (2, 2)
    assert loads.overwrite_keys(
        table, create_local_df(spark, [(2, 0, "HELD")], schema), ["k"]
    ) == (1, 1)
    assert rows(table.read()) == [(1, 2, "DONE"), (2, 0, "HELD"), (None, 0, "DONE")]


def test_upsert_rewrites_only_partitions_with_stale_rows(spark, table):
    existing_df = spark.range(10_000).selectExpr("id AS k", "1 AS revision")
    files_before = set(
        table.save(existing_df, partition_by_key_range(existing_df, "k"))
        .read()
        .inputFiles()
    )
    batch_df = create_local_df(
        spark, [(5, 1), (5_000, 2), (9_000, 0), (10_000, 1)], "k bigint, revision int"
    )
    assert loads.upsert(table, batch_df, ["k"], "revision") == (2, 1)
    assert (
        len(files_before) > 5
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert loads.upsert(table, batch_df.limit(0), ["k"], "revision") == (0, 0)


def test_retention_scans_only_partition_containing_cutoff(spark, table, monkeypatch):
    days = [
        datetime(2023, 11, 30),
        datetime(2023, 12, 1),
        datetime(2023, 12, 31),
        datetime(2024, 1, 1),
    ]
    table.save(
        create_local_df(spark, [(day,) for day in days], "at timestamp_ntz"),
        partition_by_period("at", "month"),
    )
    january_folder = table.version().folders[-1]
    scanned_folders = []
    original_scan = loads._folders_holding
    monkeypatch.setattr(
        loads,
        "_folders_holding",
        lambda *args: scanned_folders.extend(args[2]) or original_scan(*args),
    )
    assert loads.retention_purge(table, "AT", 45, NOW) == (0, 2)
    assert list(map(folder_label, scanned_folders)) == ["2023-12-01"]
    assert (
        january_folder in table.version().folders
        and values(table.read(), "at") == days[2:]
    )
