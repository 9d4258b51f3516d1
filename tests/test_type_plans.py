"""Tests for applying a reviewed type fix plan, where each row succeeds or fails independently."""

import pytest

from loadbay.errors import ValueConversionError
from loadbay.operators import loads
from loadbay.operators.retyping import apply_fix_plan
from loadbay.sources.tables import create_local_df
from tests.support import list_data_files, numbers, rows

PLAN_SCHEMA = "owner string, table_name string, column_name string, to_type string, fix_action string"


def collect_fix_outcomes(spark, journal, plan: list[tuple]) -> list[str]:
    plan_df = create_local_df(
        spark,
        [(*row, index) for index, row in enumerate(plan)],
        f"{PLAN_SCHEMA}, place int",
    )
    return [
        outcome
        for _, outcome in rows(apply_fix_plan(journal, plan_df), "place", "outcome")
    ]


def test_failed_conversion_does_not_block_other_columns(spark, journal):
    source_df = create_local_df(
        spark,
        [(1, 12345, [1], 4, 5, 6)],
        "a int, b int, c array<int>, d int, e int, f int",
    )
    table = journal.warehouse.table("O", "T").save(source_df)
    expected = {
        ("o", "t", "A", "VARCHAR2(5)", "retype"): "retyped",
        ("O", "T", "a", "VARCHAR2(5)", "retype"): "retyped",
        ("O", "T", "A", None, "tie"): "tie",
        ("O", "T", "B", "NUMBER(4,0)", "retype"): "failed",
        ("O", "T", "C", "BIGINT", "retype"): "failed",
        ("O", "T", "D", "NO SUCH TYPE", "retype"): "failed",
        ("O", "T", "E", "BIGINT", "retype"): "failed",
        ("O", "T", "E", "STRING", "retype"): "failed",
        ("O", "T", "F", None, "retype"): "failed",
        ("O", "T", "ABSENT", "BIGINT", "retype"): "failed",
        ("O", "ABSENT", "A", "BIGINT", "retype"): "failed",
    }
    assert collect_fix_outcomes(spark, journal, list(expected)) == list(
        expected.values()
    )
    assert rows(table.read()) == [("1", 12345, [1], 4, 5, 6)]
    assert table.read().dtypes[1:] == source_df.dtypes[1:]
    assert journal.error_log.read().count() == 7


def test_table_with_nothing_to_convert_is_not_rewritten(spark, journal):
    table = journal.warehouse.table("O", "T").save(numbers(spark, 1))
    files_before = list_data_files(table)
    plan = [("O", "T", "V", "STRING", "custom"), ("O", "T", "W", "STRING", "retype")]
    assert (
        collect_fix_outcomes(spark, journal, plan) == ["custom", "failed"]
        and list_data_files(table) == files_before
    )


def test_length_limits_use_declared_byte_or_char_semantics(spark, journal):
    table = journal.warehouse.table("O", "T").save(
        create_local_df(spark, [("éé",) * 3], "a string, b string, c string")
    )
    target_types = {"A": "VARCHAR2(3)", "B": "VARCHAR2(4)", "C": "CHAR(2 CHAR)"}
    plan = [("O", "T", *change, "retype") for change in target_types.items()]
    assert collect_fix_outcomes(spark, journal, plan) == [
        "failed",
        "retyped",
        "retyped",
    ]
    with pytest.raises(ValueConversionError):
        loads.append(
            table,
            create_local_df(spark, [("", "ééé", "")], "a string, b string, c string"),
        )
