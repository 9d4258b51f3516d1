"""Tests for snapshot diffs, row validation, key constraints and reference checks."""

import pytest
from pyspark.sql import functions as F

from loadbay.operators import audit, constraints, validation
from loadbay.operators.validation import ReferenceCheck
from loadbay.plans import NOW, audits
from loadbay.sources.tables import create_local_df
from tests.support import data_dir, entry, make_plant_df, rows, make_run_record, values

ACTOR = audit.Actor("LOADER", host="h" * 200)


@pytest.fixture
def snapshot(spark):
    return lambda *records: create_local_df(spark, records, "k int, a string, b int")


def test_change_log_has_one_row_per_net_change(snapshot):
    before = snapshot((1, "x", None), (2, "x", None), (4, "x", 1), (None, "same", 0))
    after = snapshot((1, "y", 3), (3, "z", 4), (4, "x", 1), (None, "same", 0))
    changes = audit.build_change_log(before, after, ["k"], ACTOR, NOW)
    assert rows(changes, "k", "modification_type", "modifications") == [
        (1, "UPDATE", "A: x>y,B: NULL>3"),
        (2, "DELETE", "2,x,NULL"),
        (3, "INSERT", "3,z,4"),
    ]
    assert set(rows(changes, "modified_by", "modified_through")) == {
        ("LOADER: ", "h" * 100)
    }
    assert audit.build_change_log(before, before, ["k"], ACTOR, NOW).isEmpty()


def test_null_differs_from_empty_string_and_literal_null_string(snapshot):
    composed, decomposed = "\u00e9", "e\u0301"
    before = snapshot((1, None, 1), (2, None, 1), (3, composed, 1))
    after = snapshot((1, "", 1), (2, "NULL", 2), (3, decomposed, 1))
    assert rows(audit.get_field_changes(before, after, ["k"])) == [
        (1, "A", 1, None, ""),
        (2, "A", 1, None, "NULL"),
        (2, "B", 2, "1", "2"),
        (3, "A", 1, composed, decomposed),
    ]


def test_reconcile_counts_duplicate_rows(snapshot):
    source = snapshot(
        (1, None, 0),
        (1, None, 0),
        (1, None, 0),
        (2, "new", 0),
        (3, "x", 0),
        (3, "y", 0),
    )
    target = snapshot((1, None, 0), (1, None, 0), (2, "old", 0))
    actual = audit.reconcile(source, target, by=["b"], keys=["k"]).first().asDict()
    expected_counts = {
        "source_count": 6,
        "target_count": 3,
        "matched": 2,
        "only_source": 4,
        "only_target": 1,
    }
    assert actual == {"b": 0, **expected_counts, "keys_missing": 1}


def test_rule_is_violated_only_when_it_evaluates_to_false(snapshot):
    rules = {
        "short": validation.max_bytes(1, "a"),
        "positive": F.col("b") > 0,
        "filled": validation.not_null("a"),
    }
    violations_df = validation.check_rows(
        snapshot((1, "a", 1), (2, "ä", 0), (3, None, None)), rules
    )
    assert rows(violations_df, "k", "rule_name") == [
        (2, "positive"),
        (2, "short"),
        (3, "filled"),
    ]


def test_only_primary_keys_must_be_non_null(snapshot):
    df = snapshot((1, "a", 1), (1, "a", 2), (2, None, 1), (3, "a", 1))
    assert rows(validation.check_unique(df, ["k", "a"])) == [(1, "a", "repeated", 2)]
    assert values(validation.check_unique(df, ["k", "a"], primary=True), "problem") == [
        "null_in_key",
        "repeated",
    ]


def test_reference_checks_report_first_failure_and_match_prefixes_literally(snapshot):
    reference_df = snapshot((0, "SITE_1.X", 1), (0, "SITE_1.Y", 1))
    checks = {
        "prefix": ReferenceCheck(
            reference_df, {"a": F.col("a")}, when=F.col("a").isNotNull(), prefix="a"
        ),
        "exact": ReferenceCheck(reference_df, {"b": F.col("b")}),
    }
    df = snapshot(
        (1, "SITE_1", 1), (2, "S%", 9), (3, None, 1), (4, "", None), (5, "SITE_1.XY", 1)
    )
    violations_df = validation.check_references(df, checks)
    assert rows(violations_df, "k", "failed_check") == [
        (2, "prefix"),
        (4, "exact"),
        (5, "prefix"),
    ]


def test_violations_are_counted_per_table_and_constraint(spark):
    records_by_table = {
        "load_conf": [entry("A", 1), entry("B", 1), entry("C", 2, is_active="?")],
        "run_log": [
            make_run_record(1),
            make_run_record(1),
            make_run_record(1),
            make_run_record(2, num_deleted=-1),
            make_run_record(3, is_success=None),
        ],
        "conf_log": [{"modification_type": "MERGE"}],
        "error_log": [],
    }
    report = constraints.check_constraints(
        {
            name: make_plant_df(spark, name, records)
            for name, records in records_by_table.items()
        }
    )
    assert rows(report.filter("num_broken > 0")) == [
        ("conf_log", "required", 1),
        ("conf_log", "type", 1),
        ("load_conf", "active", 1),
        ("load_conf", "order", 2),
        ("run_log", "counts", 1),
        ("run_log", "key", 3),
        ("run_log", "required", 1),
    ]


def test_plant_tables_satisfy_constraints(spark):
    assert (
        values(audits.check_constraints(spark, data_dir("sf0.01")), "num_broken")
        == [0] * 20
    )


def test_log_column_length_limits_are_measured_in_bytes(spark):
    records_by_table = {
        "run_log": [{"load_object": "ä" * size} for size in (15, 16)],
        "conf_log": [{"modifications": "x" * size} for size in (4000, 4001)],
        "error_log": [{"message": "x" * size} for size in (500, 501)],
    }
    report = constraints.check_constraints(
        {
            name: make_plant_df(spark, name, records)
            for name, records in records_by_table.items()
        }
    )
    assert {
        name: count for name, rule, count in rows(report) if rule == "length"
    } == dict.fromkeys(records_by_table, 1)
