"""Tests that sketch estimates stay within their stated error bounds of the exact values."""

from bisect import bisect_left, bisect_right

import pytest

from loadbay.operators import sketches
from loadbay.plans import estimates
from loadbay.sources.tables import create_local_df
from tests.support import data_dir, connect_duckdb, rows


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.1")


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    sql = """SELECT load_owner, list(elapsed_us ORDER BY elapsed_us) FROM run_log
             WHERE is_success = 'Y' AND elapsed_us NOTNULL GROUP BY 1 ORDER BY 1"""
    estimated = rows(estimates.approx_duration_quantiles(spark, folder))
    for (owner, durations), row in zip(
        connect_duckdb(folder).sql(sql).fetchall(), estimated, strict=True
    ):
        run_count = len(durations)
        assert row[:3] == (owner, run_count, durations[-1])
        for quantile, value in zip((0.5, 0.95, 0.99), row[3:], strict=True):
            min_rank = bisect_left(durations, value) + 1
            max_rank = bisect_right(durations, value)
            tolerance = 0.002 * run_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * run_count <= max_rank + tolerance
            )


def test_error_reach_counts_distinct_sessions_per_rolling_week(spark, folder):
    sql = """WITH errors AS (SELECT code, created_on::DATE AS d, session_id FROM error_log)
             SELECT code, days.d, count(*) FILTER (e.d = days.d),
                    count(DISTINCT session_id) FILTER (e.d = days.d), count(DISTINCT session_id)
             FROM (SELECT DISTINCT code, d FROM errors) days JOIN errors e USING (code)
             WHERE e.d BETWEEN days.d - 6 AND days.d GROUP BY 1, 2 ORDER BY 1, 2"""
    expected = [
        (*exact_fields, approx_count(daily_sessions), approx_count(weekly_sessions))
        for *exact_fields, daily_sessions, weekly_sessions in connect_duckdb(folder)
        .sql(sql)
        .fetchall()
    ]
    assert rows(estimates.approx_error_reach(spark, folder)) == expected


def test_profile_matches_duckdb_for_every_column(spark, folder):
    connection, expected = connect_duckdb(folder), []
    for table in ("source_rows", "target_rows"):
        for name, dtype, *_ in sorted(connection.sql(f"DESCRIBE {table}").fetchall()):
            max_length_expr = f"max(strlen({name}))" if dtype == "VARCHAR" else "NULL"
            sql = f"SELECT count(*), count(*) - count({name}), {max_length_expr}, count(DISTINCT {name}) FROM {table}"
            [(*exact_fields, distinct_count)] = connection.sql(sql).fetchall()
            expected.append((table, name, *exact_fields, approx_count(distinct_count)))
    assert rows(estimates.approx_column_profile(spark, folder)) == expected


def test_profile_handles_empty_strings_null_columns_and_empty_tables(spark):
    edge_cases_df = create_local_df(
        spark,
        [("", None), ("", None), (" ", None), ("Ä", None)],
        "Text string, nothing string",
    )
    assert rows(
        sketches.profile_columns(
            {"Odd": edge_cases_df, "none": edge_cases_df.select("text").limit(0)}
        )
    ) == [
        ("none", "text", 0, 0, None, 0),
        ("odd", "nothing", 4, 4, None, 0),
        ("odd", "text", 4, 0, 2, 3),
    ]


def test_hot_keys_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 300 IN (1, 2, 4) THEN -1 WHEN id % 300 = 5 THEN -2 ELSE id END"
    df = spark.range(300_000, numPartitions=8).selectExpr(
        f"{key_expr} AS Mixed", "id AS unique", "bigint(NULL) AS blank"
    )
    hot_keys_df = sketches.find_hot_keys(df, ["Mixed", "unique", "blank"])
    assert rows(hot_keys_df) == [
        ("mixed", -1, pytest.approx(3_000, abs=1_500), 300_000)
    ]


def test_hot_keys_of_target_rows_are_within_error_bounds(spark, folder):
    sql = """SELECT name, key, count(*) FROM (UNPIVOT target_rows ON lot_id, step_id INTO NAME name VALUE key)
             GROUP BY ALL"""
    exact_counts = {
        (name, key): count
        for name, key, count in connect_duckdb(folder).sql(sql).fetchall()
    }
    [(row_count,)] = (
        connect_duckdb(folder).sql("SELECT count(*) FROM target_rows").fetchall()
    )
    hot_keys = rows(estimates.approx_hot_keys(spark, folder))
    assert {key for key, count in exact_counts.items() if count >= row_count / 100} <= {
        row[:2] for row in hot_keys
    }
    for name, key, estimate, total in hot_keys:
        assert total == row_count and exact_counts[name, key] >= row_count / 200 >= abs(
            estimate - exact_counts[name, key]
        )
