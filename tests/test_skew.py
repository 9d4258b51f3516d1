"""Tests for the operators that mitigate data skew by spreading hot keys across tasks."""

import random

import pytest
from pyspark.sql import functions as F

from loadbay.operators.joins import blocked_join, lookup
from loadbay.operators.timeline import (
    SLICE_ROWS_SETTING,
    Timeline,
    max_aggregate,
    min_aggregate,
    total,
)
from loadbay.sources.tables import create_local_df
from tests.support import get_physical_plan, rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def events():
    """Return (key, time, value) rows skewed towards the ``hot`` and null keys."""
    rng = random.Random(1)
    keys = ["hot"] * 200 + [None] * 60 + [f"k{n % 10}" for n in range(40)] + ["single"]
    rng.shuffle(keys)
    return [
        (key, time, rng.choice([None, rng.randint(-9, 9)]))
        for time, key in enumerate(keys)
    ]


@pytest.mark.parametrize(
    ("keys", "slice_rows"), [(["k"], 1_000), (["k"], 25), (["k"], 2), ([], 1_000)]
)
def test_timeline_scans_match_python_reference(
    spark, configure, events, keys, slice_rows
):
    configure({SLICE_ROWS_SETTING: str(slice_rows)})
    timeline = Timeline.of(
        create_local_df(spark, events, "k string, t int, v int"), keys, ["t"]
    )
    timeline = timeline.before(
        sum=total(F.col("v")), max=max_aggregate(F.col("v"))
    ).after(min=min_aggregate(F.col("v")))
    result_df = timeline.preceding("times", "t", 6).to_frame()

    expected = []
    for key, time, _ in events:
        group_events = [(t, v) for k, t, v in events if k == key or not keys]
        preceding_values = [v for t, v in group_events if t < time and v is not None]
        following_values = [v for t, v in group_events if t > time and v is not None]
        preceding_times = [t for t, _ in reversed(group_events) if t < time][:6]
        running_sum = sum(preceding_values) if preceding_values else None
        expected.append(
            (
                time,
                running_sum,
                max(preceding_values, default=None),
                min(following_values, default=None),
                preceding_times,
            )
        )
    assert rows(result_df, "t", "sum", "max", "min", "times") == expected


def test_slice_size_is_bounded_for_hot_key_with_identical_timestamps(spark, configure):
    configure({SLICE_ROWS_SETTING: "500"})
    edits_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "0 AS t", "id"
    )
    slice_counts_df = (
        Timeline.of(edits_df, ["k"], ["t", "id"]).rows.groupBy("k", "_slice").count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 1_000


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, configure):
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    configure(NO_BROADCAST | skew_conf)
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS k", "md5(string(id)) v"
    )
    joined_df = (
        lookup(facts_df, facts_df.groupBy("k").count(), ["k"])
        .groupBy("k")
        .agg(F.max("v"), F.max("count").alias("n"))
    )
    assert sum(row.n for row in joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_blocked_join_matches_inner_join_and_spreads_rows_across_partitions(
    spark, configure
):
    configure(NO_BROADCAST)
    left_df = spark.range(300).selectExpr("if(id < 290, 0, id) AS k", "id AS a")
    right_df = spark.range(40).selectExpr("if(id < 30, 0, id + 265) AS k", "id AS b")
    joined_df = blocked_join(left_df, right_df, ["k"], block_rows=10)
    assert rows(joined_df) == rows(left_df.join(right_df, "k"))
    partition_sizes = [
        count for _, count in rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
