"""Tests for schedule, audit and rollup reports against hand-calculated expected values."""

from datetime import timedelta

import pytest

from loadbay.operators import metrics, run_reports, run_sequences
from loadbay.plans import NOW
from tests.support import entry, make_plant_df, make_metrics_df, rows, make_run_record

DAY = 86_400


def make_conf_and_log_dfs(spark, entries, runs):
    return make_plant_df(spark, "load_conf", entries), make_plant_df(
        spark, "run_log", runs
    )


def test_schedule_accumulates_forecasts_in_batch_order(spark):
    entries = [
        entry("LAST", 1, load_category="TRACE"),
        entry("NEW", 3),
        entry("T", 2),
        entry("OFF", 0, is_active="N"),
    ]
    runs = [
        make_run_record(2, 10),
        make_run_record(1, 20),
        make_run_record(0.5, 999, ok=False),
        make_run_record(1, 1.005, target="LAST"),
    ]
    schedule_df = run_reports.batch_schedule_forecast(
        *make_conf_and_log_dfs(spark, entries, runs), NOW
    )
    assert rows(
        schedule_df,
        "step_no",
        "target_obj",
        "pred_sec",
        "start_offset_sec",
        "end_offset_sec",
    ) == [
        (1, "T", 30, 0, 30),
        (2, "NEW", None, 30, 30),
        (3, "LAST", 1.01, 30, 31.01),
    ]


def test_overdue_check_falls_back_to_category_interval_for_single_success(spark):
    run_ages_by_target = {
        "PUNCTUAL": [3, 4],
        "LATE": [10, 13],
        "ONCE_OLD": [7],
        "ONCE_NEW": [6],
        "NEVER": [],
    }
    entries = [
        *map(entry, run_ages_by_target),
        entry("ALONE", load_category="TRACE"),
        entry("OFF", is_active="N"),
    ]
    runs = [
        make_run_record(age, target=name)
        for name, ages in {**run_ages_by_target, "ALONE": [1]}.items()
        for age in ages
    ]
    overdue_df = run_reports.find_overdue_loads(
        *make_conf_and_log_dfs(
            spark, entries, [*runs, make_run_record(0, ok=False, target="NEVER")]
        ),
        NOW,
    )
    assert rows(
        overdue_df, "target_obj", "reason", "usual_interval_sec", "idle_sec"
    ) == [
        ("ALONE", "no_interval", None, DAY),
        ("LATE", "own_interval", 3 * DAY, 10 * DAY),
        ("NEVER", "never_loaded", 2 * DAY, None),
        ("ONCE_OLD", "category_interval", 2 * DAY, 7 * DAY),
    ]


def test_rollup_sums_volumes_and_counts_distinct_targets_per_grain(spark):
    runs = [
        make_run_record(1, 2),
        make_run_record(2, 3),
        make_run_record(2.1, None, ok=False, num_inserted=0),
        make_run_record(1, 5, target="STRAY", num_deleted=7),
    ]
    rollup_df = run_reports.run_volume_rollup(
        *make_conf_and_log_dfs(spark, [entry()], runs)
    )
    measure_columns = [
        "num_runs",
        "num_failed",
        "num_targets",
        "rows_inserted",
        "rows_deleted",
        "total_sec",
    ]
    assert rows(rollup_df, "grain", "load_category", *measure_columns) == [
        ("all", None, 4, 1, 2, 180, 7, 10),
        ("category", "MASTER", 3, 1, 1, 120, 0, 5),
        ("category", "UNCONFIGURED", 1, 0, 1, 60, 7, 5),
        ("day", "MASTER", 1, 0, 1, 60, 0, 2),
        ("day", "MASTER", 2, 1, 1, 60, 0, 3),
        ("day", "UNCONFIGURED", 1, 0, 1, 60, 7, 5),
        ("owner", "MASTER", 3, 1, 1, 120, 0, 5),
        ("owner", "UNCONFIGURED", 1, 0, 1, 60, 7, 5),
    ]


def test_backtest_forecasts_use_only_prior_runs(spark):
    runs = [
        make_run_record(10 - i, sec)
        for i, sec in enumerate([10, 20, 30, 40, 50, 60, 100])
    ] + [make_run_record(5.5, 999, ok=False)]
    backtest_df = run_sequences.backtest_forecasts(
        make_plant_df(spark, "run_log", [*runs, make_run_record(1, target="SHORT")])
    )
    expected_errors = [
        pytest.approx(mean) for mean in ((0 + 30) / 2, (30 + 65) / 2, (10 + 40) / 2)
    ]
    assert rows(backtest_df) == [("O", "T", 2, *expected_errors)]


def test_refresh_audit_flags_delete_count_differing_from_previous_insert_count(spark):
    counts = [(5, 1, 0), (4, 60, 9), (3, 70, 60), (1, 80, 65)]
    runs = [
        make_run_record(age, num_inserted=inserted, num_deleted=deleted, target=name)
        for age, inserted, deleted in counts
        for name in "TU"
    ]
    method_change = {
        "target_own": "O",
        "target_obj": "T",
        "modified_on": NOW - timedelta(days=5),
    }
    conf_log_df = make_plant_df(
        spark, "conf_log", [{**method_change, "modifications": "LOAD_METHOD: APD>REF"}]
    )
    conf_df, run_log_df = make_conf_and_log_dfs(
        spark,
        [entry("T"), entry("U", load_method="APD")],
        [*runs, make_run_record(2, ok=False)],
    )
    assert rows(
        run_sequences.audit_refresh_counts(conf_df, run_log_df, conf_log_df)
    ) == [(NOW - timedelta(days=1), "O", "T", NOW - timedelta(days=3), 70, 65, -5)]


def test_rate_requires_metric_and_transaction_rate_from_same_snapshot(spark):
    txn_rates = [
        (hour, "usr_txn_per_sec", value)
        for hour, value in [(0, 2.0), (1, 10.0), (2, None)]
    ]
    reads = [
        (hour, "reads_per_txn", value)
        for hour, value in [(0, 1.0), (0, 3.0), (1, 4.0), (2, 5.0), (3, 6.0)]
    ]
    rates_df = metrics.rates_per_second(make_metrics_df(spark, txn_rates + reads))
    assert rows(rates_df) == [(1, NOW.date(), "reads_per_txn", 2, 23, 40)]


def test_correlates_metrics_with_hourly_slowdown(spark):
    run_log_df = make_plant_df(
        spark,
        "run_log",
        [make_run_record(-hour / 24 - 0.01, sec) for hour, sec in enumerate([1, 2, 3])],
    )
    series = {
        "rising": [5, 7, 9],
        "mixed": [1, 3, 2],
        "flat": [4, 4, 4],
        "later": [None, None, None, 1],
    }
    metrics_df = make_metrics_df(
        spark,
        [
            (hour, name, value)
            for name, values in series.items()
            for hour, value in enumerate(values)
        ],
    )
    assert rows(metrics.run_metric_correlation(run_log_df, metrics_df)) == [
        ("flat", 3, None),
        ("later", 0, None),
        ("mixed", 3, pytest.approx(0.5)),
        ("rising", 3, pytest.approx(1)),
    ]
