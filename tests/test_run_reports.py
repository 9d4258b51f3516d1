"""Example-based tests for the run log and error log reports."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from loadbay.functions import times
from loadbay.functions.numbers import exact_sum
from loadbay.operators import error_reports, run_reports, run_sequences
from loadbay.plans import NOW
from loadbay.sources.tables import create_local_df
from tests.support import entry, numbers, make_plant_df, rows, make_run_record, values


@pytest.fixture
def log(spark):
    return lambda *runs: make_plant_df(spark, "run_log", list(runs))


@pytest.fixture
def errors(spark):
    """Return a factory for error log DataFrames. The users, messages and traces in these tests are synthetic."""
    defaults = {"created_on": NOW, "created_by": "user", "code": 1}
    return lambda *records: make_plant_df(
        spark, "error_log", [defaults | record for record in records]
    )


def later(seconds: float) -> datetime:
    return NOW + timedelta(seconds=seconds)


def test_statistics_trend_and_forecast(log):
    durations = {
        "slowing": [10, 20, 30],
        "plunging": [30, 10, 2],
        "zero": [0, 4],
        "once": [5],
        "untimed": [None],
    }
    daily_runs = (
        make_run_record(len(secs) - n, sec, target=name)
        for name, secs in durations.items()
        for n, sec in enumerate(secs)
    )
    runs_df = log(*daily_runs)
    stat_columns = [
        "avg_elapsed_time_sec",
        "std_elapsed_time_sec",
        "avg_rows_per_sec",
        "pred_exec_time_sec",
    ]
    assert rows(
        run_reports.run_forecast(runs_df, NOW), "load_object", *stat_columns
    ) == [
        ("once", 5, 0, 12, 5),
        ("plunging", 14, 14.42, 12.67, 14),
        ("slowing", 20, 10, 3.67, 40),
        ("untimed", None, None, None, None),
        ("zero", 2, 2.83, 15, 8),
    ]
    assert rows(
        run_reports.run_trend(runs_df, NOW),
        "load_object",
        "slope_sec_per_day",
        "intercept_sec",
        "r2",
    ) == [
        ("once", None, None, None),
        ("plunging", 14, -14, 0.94),
        ("slowing", -10, 40, 1),
        ("untimed", None, None, None),
        ("zero", -4, 8, 1),
    ]


def test_forecast_rounds_half_up_and_has_no_prediction_for_failures(log):
    runs_df = log(
        make_run_record(1, 0.285),
        make_run_record(2, 0.285),
        make_run_record(3, 16.86, ok=False),
        make_run_record(4, 16.87, ok=False, num_inserted=61),
    )
    stat_columns = [
        "is_success",
        "avg_num_rows_inserted",
        "avg_elapsed_time_sec",
        "pred_exec_time_sec",
    ]
    assert rows(run_reports.run_forecast(runs_df, NOW), *stat_columns) == [
        ("N", 61, 16.87, None),
        ("Y", 60, 0.29, 0.29),
    ]
    assert values(run_reports.run_trend(runs_df, NOW), "r2") == [1, 1]


def test_constant_durations_fit_perfectly_regardless_of_partitioning(log):
    runs_df = log(
        *(
            make_run_record(day, 1.000001 * n, target=f"T{n}")
            for n in range(1, 60)
            for day in range(150)
        )
    )
    trend_df = run_reports.run_trend(runs_df.repartition(3, F.rand(1)), NOW)
    assert set(rows(trend_df, "slope_sec_per_day", "r2")) == {(0, 1)}


def test_history_lists_every_entry_in_batch_order(spark, log):
    conf_df = make_plant_df(
        spark,
        "load_conf",
        [entry("T", 1, load_category="TRACE"), entry("NEVER", 5), entry("t", 2)],
    )
    changes = [
        {"target_own": "O", "target_obj": "T", "modified_on": later(-n)}
        for n in (1, 2, 3)
    ]
    runs_df = log(make_run_record(2, 4), make_run_record(1, 9, ok=False))
    history = run_reports.run_history(
        conf_df, runs_df, make_plant_df(spark, "conf_log", changes), NOW
    ).collect()
    actual = [
        (row.target_obj, row.avg_elapsed_time_sec, row.last_conf_modification)
        for row in history
    ]
    assert actual == [("t", None, None), ("NEVER", None, None), ("T", 4, later(-1))]


def test_recent_runs_preserve_position_of_null_duration(spark, log):
    conf_df = make_plant_df(spark, "load_conf", [entry("T"), entry("NEVER", 2)])
    recent_df = run_reports.recent_runs(
        conf_df,
        log(
            make_run_record(4, 1.234567),
            make_run_record(3, None),
            make_run_record(2, 3),
            make_run_record(1, ok=False),
        ),
        NOW,
    )
    assert rows(recent_df, *recent_df.columns[-5:]) == [(3, None, 1.234567, None, None)]


def test_failure_streaks_end_at_next_success(log):
    runs_df = log(
        *(
            make_run_record(6 - n, ok=outcome == "Y")
            for n, outcome in enumerate("NNYYNN")
        )
    )
    assert rows(
        run_sequences.find_failure_streaks(runs_df), "num_failures", "outage_sec"
    ) == [(2, 172_800), (2, None)]


def test_outlier_must_strictly_exceed_three_times_median(log):
    durations = [99, 1, 1, 1, 1, 3, 3.000001]
    outliers_df = run_sequences.find_duration_outliers(
        log(*(make_run_record(9 - n, sec) for n, sec in enumerate(durations)))
    )
    assert rows(outliers_df, "elapsed_sec", "median_sec") == [(3.000001, 1)]


def test_concurrency_counts_overlaps_across_midnight_but_not_adjacent_runs(log):
    intervals = [
        (datetime(2024, 1, 2, 1), 2),
        (datetime(2024, 1, 2, 2), 1),
        (datetime(2024, 1, 2), 0.5),
        (NOW, 0),
    ]
    runs_df = log(
        *(make_run_record(0, hours * 3_600, load_inst=end) for end, hours in intervals)
    )
    assert rows(run_sequences.run_concurrency(runs_df)) == [
        (date(2024, 1, 1), 2, 2, datetime(2024, 1, 1, 23, 30), 5_400),
        (date(2024, 1, 2), 2, 1, datetime(2024, 1, 2), 7_200),
    ]


def test_recent_rows_include_lower_bound_and_future_rows_newest_first(errors):
    errors_df = errors(
        *({"created_on": later(offset)} for offset in (-3_600, 60, -3_601, 60))
    )
    recent_rows = error_reports.get_recent_rows(errors_df, "created_on", NOW).collect()
    assert [row.created_on for row in recent_rows] == [
        later(60),
        later(60),
        later(-3_600),
    ]


def test_signatures_ignore_names_numbers_ascii_case_and_whitespace(errors):
    messages = [
        "Lock 12 on >>A\n1<< and >>B<<",
        " LOCK\t7 on >><< and  >>C<< ",
        "Ä",
        None,
        "",
    ]
    signatures_df = error_reports.group_errors_by_signature(
        errors(*({"message": message} for message in messages))
    )
    assert rows(signatures_df, "signature", "num_errors") == [
        ("", 2),
        ("lock # on ? and ?", 2),
        ("Ä", 1),
    ]


def test_stack_frames_must_match_whole_line(errors):
    trace = "noise at X line 1\nat A line 007\nat B line 2\r\nat A line 7\nat C line 1234567890\nat D line 0"
    origins_df = error_reports.summarize_error_origins(
        errors({"error_trace": trace}, {"error_trace": ""}, {})
    )
    assert rows(origins_df.drop("last_seen")) == [("A", 7, 1, 1, 2), ("D", 0, 0, 1, 1)]


def test_sessionization_splits_incidents_only_when_gap_is_exceeded(errors):
    errors_df = errors(
        *(
            {"created_on": later(offset), "code": code}
            for offset, code in [(0, 5), (0, 4), (300, 1), (601, 1)]
        )
    )
    incidents_df = error_reports.sessionize_errors(errors_df)
    assert rows(incidents_df.drop("created_by")) == [
        (None, NOW, later(300), 3, 3, 4),
        (None, later(601), later(601), 1, 1, 1),
    ]


def test_errors_match_run_by_exact_name_within_inclusive_bounds(log, errors):
    runs_df = log(
        *(make_run_record(0, ok=False, target=name) for name in ("T", "T X", "T2"))
    )
    error_log = [
        (-2, "T failed"),
        (-1, "T failed"),
        (5, "T X failed"),
        (6, "T failed"),
        (0, "T2"),
        (0, "t2 failed"),
    ]
    error_log = errors(
        *(
            {"created_on": later(offset), "description": f"Load of O.{text}"}
            for offset, text in error_log
        )
    )
    run_errors_df = error_reports.get_failed_run_errors(runs_df, error_log)
    assert rows(run_errors_df, "load_object", "num_errors", "first_error_on") == [
        ("T", 2, later(-1)),
        ("T X", 1, later(5)),
        ("T2", 0, None),
    ]


def test_time_arithmetic_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 58, 1),
        datetime(2023, 3, 26, 2, 30, 0, 999_999),
    ]
    df = create_local_df(spark, [(ts,) for ts in timestamps], "at timestamp_ntz")
    micros = times.epoch_micros(F.col("at"))
    result_df = df.select(
        times.from_epoch_micros(micros), micros, times.to_epoch_hour(F.col("at"))
    )
    epoch_offsets = [(ts, ts - times.EPOCH) for ts in timestamps]
    assert rows(result_df) == [
        (ts, offset // timedelta(microseconds=1), offset // timedelta(hours=1))
        for ts, offset in epoch_offsets
    ]


def test_interval_seconds_supports_day_and_day_to_second_intervals(spark):
    intervals = ["INTERVAL '2' DAY", "INTERVAL '-1 02:03:04.5' DAY TO SECOND"]
    seconds = [times.interval_seconds(F.expr(text)) for text in intervals]
    assert rows(spark.range(1).select(seconds)) == [(172_800, -93_784.5)]


def test_exact_sum_does_not_overflow(spark):
    items = [2**63 - 1, 2**63 - 1, -5, None]
    assert numbers(spark, *items).agg(exact_sum(F.col("v"))).first()[0] == 2**64 - 7
