"""Example-based tests for the metric reports."""

import itertools
import random
import re
from datetime import timedelta

import numpy as np
import pytest

from loadbay.operators import metric_pairs, metrics
from loadbay.plans import NOW
from tests.support import get_physical_plan, make_metrics_df, rows


def test_pivot_takes_max_pads_with_nulls_and_excludes_lower_bound(spark):
    long_df = make_metrics_df(
        spark,
        [
            (0, "A b", 1),
            (0, "A b", 3),
            (0, "c", 4),
            (1, "c", 5),
            (1, "other", 6),
            (-48, "c", 7),
        ],
    )
    wide_df = metrics.pivot_metrics(
        long_df, {"A b": "a", "c": "c"}, NOW, {"c": "10 * c", "both": "a + c"}, days=2
    )
    assert wide_df.columns == ["begin_time", "a", "c", "both"]
    assert rows(wide_df) == [
        (NOW, 3, 40, 7),
        (NOW + timedelta(hours=1), None, 50, None),
    ]


def test_pivot_aggregates_only_by_row_key_after_shuffle(spark):
    long_df = make_metrics_df(
        spark,
        [
            (0, "a", 1),
            (1, "a", None),
            (0, "b", 2),
            (0, "b", 2),
            (1, "b", 3),
            (2, "other", 4),
        ],
    )
    wide_df = metrics.pivot_metrics(long_df, ["a", "b"], NOW)
    plan = get_physical_plan(wide_df)
    assert set(re.findall(r"Aggregate\(keys=\[(.*?)#\d+\]", plan)) == {"begin_time"}
    assert "Aggregate" not in plan.partition("Exchange ")[2]
    assert rows(wide_df, "a", "b") == [(1, 2), (None, 3), (None, None)]


def test_pivot_supports_coarse_keys_no_keys_and_no_metrics(spark):
    long_df = make_metrics_df(spark, [(0, "a", 1), (1, "a", 5), (2, "b", 3)])
    assert rows(metrics.pivot_metrics(long_df, ["a", "b"], NOW, by=["db_id"])) == [
        (1, 5, 3)
    ]
    assert rows(metrics.pivot_metrics(long_df, ["a", "b"], NOW, by=[])) == [(5, 3)]
    assert rows(metrics.pivot_metrics(long_df, [], NOW, by=["db_id"])) == [(1,)]


def test_spike_baseline_is_independent_of_position_in_series(spark):
    series = [
        (hour, f"m{spike_hour}", 9 if hour == spike_hour else 1)
        for spike_hour in range(30, 130, 7)
        for hour in range(130)
    ]
    spikes_df = metrics.detect_metric_spikes(make_metrics_df(spark, series))
    assert (
        rows(
            spikes_df, "metric_value", "baseline_count", "baseline_mean", "spike_limit"
        )
        == [(9, 24, 1, 2)] * 15
    )


def test_spike_requires_two_prior_values_positive_mean_and_value_above_limit(spark):
    series = {"short": [1, 9], "zero": [0, 0, 9], "on_limit": [0.1, 0.1, 0.1, 0.2]}
    long_df = make_metrics_df(
        spark,
        [
            (hour, name, value)
            for name, readings in series.items()
            for hour, value in enumerate(readings)
        ],
    )
    assert metrics.detect_metric_spikes(long_df).isEmpty()


def test_short_gaps_are_interpolated_and_long_gaps_stay_null(spark):
    long_df = make_metrics_df(
        spark, [(0, "m", 0), (0.5, "m", 1), (1, "m", None), (3, "m", 7), (11, "m", 0)]
    )
    assert (
        rows(metrics.fill_hourly_gaps(long_df), "gap_hours", "filled_value")
        == [(2, 3), (2, 5)] + [(7, None)] * 7
    )


@pytest.mark.parametrize("tile_metrics", [2, 250])
def test_correlations_use_pairwise_complete_snapshots(
    spark, configure, monkeypatch, tile_metrics
):
    monkeypatch.setattr(metric_pairs, "TILE_METRICS", tile_metrics)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(2)
    series = {
        "dense": {hour: rng.random() for hour in range(60)},
        "far_from_zero": {hour: 1e9 + rng.random() for hour in range(0, 60, 2)},
        "flat_at_first": {
            hour: 0.1 if hour < 20 else rng.random() for hour in range(60)
        },
        "only_at_first": {hour: rng.random() for hour in range(20)},
        "single": {59: 1.0},
    }
    long_df = make_metrics_df(
        spark,
        [
            (hour, name, value)
            for name, readings in series.items()
            for hour, value in readings.items()
        ]
        * 2,
    )

    expected = []
    for a, b in itertools.combinations(sorted(series), 2):
        if shared_hours := series[a].keys() & series[b].keys():
            x, y = ([series[name][hour] for hour in shared_hours] for name in (a, b))
            has_variance = len(set(x)) > 1 and len(set(y)) > 1
            expected.append(
                (
                    a,
                    b,
                    len(shared_hours),
                    pytest.approx(np.corrcoef(x, y)[0, 1]) if has_variance else None,
                )
            )
    assert rows(metric_pairs.metric_correlations(long_df)) == expected
