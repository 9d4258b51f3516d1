"""Tests for load configuration edits and change history."""

from datetime import timedelta

import pytest

from loadbay.operators import conf_checks, conf_edits, conf_history, loads, validation
from loadbay.plans import NOW
from tests.support import entry, make_plant_df, rows, make_run_record, values

PURGE_RULE = {
    "archive_col_name": "AT",
    "archive_col_oper": "<",
    "archive_col_value": "1",
}


def make_edit_record(
    edit_id: int, edit_type: str, target: str = "T", **columns
) -> dict:
    """Build an edit record for a dummy user. All edits share a timestamp, so they are ordered by ID."""
    row = (
        {"target_own": "O", "target_obj": target}
        if edit_type == "DELETE"
        else entry(target, **columns)
    )
    return {
        "edit_id": edit_id,
        "edited_at": NOW,
        "edit_type": edit_type,
        "db_user": "SOMEONE",
        **row,
    }


def change(
    days_ago: float,
    modifications: str | None,
    change_type: str = "UPDATE",
    target: str = "T",
) -> dict:
    audit = {
        "modified_on": NOW - timedelta(days=days_ago),
        "modified_by": "a",
        "modified_through": "b",
    }
    return {
        "target_own": "O",
        "target_obj": target,
        "modification_type": change_type,
        "modifications": modifications,
        **audit,
    }


@pytest.fixture
def objects(spark):
    names = ["T", "V_T", "U", "V_U"]
    return make_plant_df(
        spark,
        "dict_objects",
        [{"owner": "O", "object_name": n, "object_type": "TABLE"} for n in names],
    )


def test_row_validation_reports_violated_rules(spark):
    cases = [
        ({}, []),
        ({"load_method": "APD", **PURGE_RULE}, []),
        (PURGE_RULE, ["purge"]),
        ({"load_method": None, **PURGE_RULE}, ["required"]),
        (
            {"load_method": None, "archive_col_oper": "="},
            ["operator", "purge", "required"],
        ),
        ({"load_method": "ref"}, ["method", "purge"]),
        ({"is_active": "", "load_category": "MASTER "}, ["active", "category"]),
        ({"source_obj": "ä" * 16}, ["length"]),
    ]
    conf_df = make_plant_df(
        spark,
        "load_conf",
        [entry(order=n, **columns) for n, (columns, _) in enumerate(cases)],
    )
    violations_df = validation.check_rows(conf_df, conf_checks.build_conf_rules())
    assert rows(violations_df, "load_order", "rule_name") == [
        (n, rule) for n, case in enumerate(cases) for rule in case[1]
    ]


def test_replay_validates_each_edit_against_prior_state(spark, objects):
    cases = [
        (make_edit_record(1, "INSERT"), "exists"),
        (make_edit_record(2, "UPDATE", order=2), "applied"),
        (make_edit_record(3, "UPDATE", order=2), "applied"),
        (make_edit_record(4, "UPDATE", is_active="?"), "rule"),
        (make_edit_record(5, "DELETE"), "applied"),
        (make_edit_record(6, "DELETE"), "absent"),
        (make_edit_record(7, "INSERT", source_obj="UNKNOWN"), "source"),
        (make_edit_record(8, "UPDATE"), "absent"),
        (make_edit_record(9, "INSERT", order=5), "applied"),
    ]
    conf_df = make_plant_df(spark, "load_conf", [entry("T", 1), entry("U", 5)])
    replayed_df = conf_edits.replay_edits(
        conf_df, make_plant_df(spark, "conf_edits", [e for e, _ in cases] * 2), objects
    )
    assert rows(replayed_df, "edit_id", "verdict") == [
        (e["edit_id"], verdict) for e, verdict in cases
    ]
    assert rows(
        conf_edits.build_audit_trail(replayed_df), "edit_id", "modifications"
    ) == [
        (2, "LOAD_ORDER: 1>2"),
        (3, None),
        (5, "NULL,O,V_T,O,T,2,REF,MASTER,Y,NULL,NULL,NULL"),
        (9, "NULL,O,V_T,O,T,5,REF,MASTER,Y,NULL,NULL,NULL"),
    ]
    edited_df = conf_edits.build_edited_conf(conf_df, replayed_df)
    assert rows(edited_df, "target_obj", "last_edit_id", "order_clash") == [
        ("T", 9, True),
        ("U", None, True),
    ]


def test_edits_apply_exactly_once_after_crash_and_redelivery(
    spark, objects, table, journal, monkeypatch
):
    conf_table = table.save(make_plant_df(spark, "load_conf", [entry("T", 1)]))
    initial_edits = [
        make_edit_record(1, "UPDATE", order=2),
        make_edit_record(2, "DELETE", "U"),
    ]

    def failing_append(*args):
        raise OSError("the change log is out of reach")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(loads, "append", failing_append)
        conf_edits.apply_edits(
            conf_table,
            make_plant_df(spark, "conf_edits", initial_edits),
            objects,
            journal,
        )
    retry_df = make_plant_df(
        spark, "conf_edits", [*initial_edits, make_edit_record(3, "UPDATE", order=3)]
    )
    assert values(
        conf_edits.apply_edits(conf_table, retry_df, objects, journal), "edit_id"
    ) == [3]

    assert rows(conf_table.read(), "target_obj", "load_order") == [("T", 3)]
    assert values(journal.conf_log.read(), "modifications") == [
        "LOAD_ORDER: 1>2",
        "LOAD_ORDER: 2>3",
    ]
    ledger_df = conf_edits.get_edit_ledger(journal).read()
    assert rows(ledger_df, "edit_id", "verdict") == [
        (1, "applied"),
        (2, "absent"),
        (3, "applied"),
    ]


def test_parse_changed_fields_handles_delimiters_in_values(spark):
    text = "ARCHIVE_COL_OPER: <>>>=,ARCHIVE_COL_VALUE: F(a, b)>'x>y',\n,SOURCE_DB: NULL>,IS_ACTIVE: garbled"
    changes_df = make_plant_df(
        spark,
        "conf_log",
        [change(1, text), change(2, None), change(3, "IS_ACTIVE: Y>N", "INSERT")],
    )
    assert rows(
        conf_history.parse_changed_fields(changes_df),
        "item_no",
        "column_name",
        "old_value",
        "new_value",
    ) == [
        (1, "ARCHIVE_COL_OPER", "<>", ">="),
        (2, "ARCHIVE_COL_VALUE", "F(a, b)", "'x>y',\n"),
        (3, "SOURCE_DB", None, ""),
        (4, "IS_ACTIVE", None, None),
    ]


def test_parse_changed_fields_handles_all_operator_pairs(spark):
    operators = ["NULL", "<", ">", "<=", ">=", "<>"]
    pairs = [(old, new) for old in operators for new in operators]
    changes = [
        change(n, f"ARCHIVE_COL_OPER: {old}>{new}")
        for n, (old, new) in enumerate(pairs)
    ]
    fields_df = conf_history.parse_changed_fields(
        make_plant_df(spark, "conf_log", changes)
    )
    assert rows(fields_df.fillna("NULL"), "old_value", "new_value") == sorted(pairs)


def test_conf_as_of_reverts_only_later_changes(spark):
    conf_df = make_plant_df(
        spark, "load_conf", [entry("T", 4), entry("NEW", 5), entry("STEADY", 6)]
    )
    changes = [
        change(5, "LOAD_ORDER: 1>2"),
        change(4, "LOAD_ORDER: 2>3"),
        change(3, "LOAD_ORDER: 3>4,IS_ACTIVE: N>Y"),
        change(3, "NULL,O,V,O,NEW,5,REF,MASTER,Y,NULL,NULL,NULL", "INSERT", "NEW"),
        change(2, "NULL,O,V,O,GONE,x,APD,TRACE,N,NULL,NULL,NULL", "DELETE", "GONE"),
    ]
    as_of_df = conf_history.get_conf_as_of(
        conf_df, make_plant_df(spark, "conf_log", changes), NOW - timedelta(days=5)
    )
    assert rows(as_of_df.drop("target_own")) == [
        ("GONE", None, "APD", "TRACE", "N", False),
        ("STEADY", 6, "REF", "MASTER", "Y", True),
        ("T", 2, "REF", "MASTER", "N", True),
    ]


def test_change_is_effective_for_run_with_same_timestamp(spark):
    conf_df = make_plant_df(spark, "load_conf", [entry()])
    runs_df = make_plant_df(
        spark,
        "run_log",
        [
            make_run_record(3, 2),
            make_run_record(2, 3),
            make_run_record(1, 5),
            make_run_record(1, target="UNCONFIGURED"),
        ],
    )
    changes_df = make_plant_df(
        spark,
        "conf_log",
        [change(2, "LOAD_METHOD: APD>REF"), change(0, "IS_ACTIVE: N>Y")],
    )
    effective_rows = rows(
        conf_history.join_effective_conf(conf_df, runs_df, changes_df),
        "load_inst",
        "load_method",
        "is_active",
    )
    assert [row[1:] for row in effective_rows] == [
        ("APD", "N"),
        ("REF", "N"),
        ("REF", "N"),
    ]
    impact_df = conf_history.measure_method_change_impact(changes_df, runs_df)
    assert rows(impact_df, *impact_df.columns[5:]) == [("APD", "REF", 1, 2, 2, 4, 2)]
