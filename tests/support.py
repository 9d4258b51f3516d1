"""Helpers for building small tables and for comparing results with DuckDB."""

import importlib.util
import math
import os
from collections import Counter
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadbay.plans import NOW
from loadbay.sources.store import StoredTable
from loadbay.sources.tables import SCHEMAS, create_local_df


def data_dir(scale: str) -> str:
    """Return the directory containing the plant tables for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(data_path: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_path``."""
    connection = duckdb.connect()
    for path in Path(data_path).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def get_reference_sql(job: Callable) -> str | None:
    """Return the SQL constant named after the job from its sibling ``_sql`` module, or None if absent."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def numbers(spark: SparkSession, *items: int | None) -> DataFrame:
    """Create a DataFrame with a single bigint column ``v``."""
    return create_local_df(spark, [(item,) for item in items], "v bigint")


def list_data_files(table: StoredTable) -> set[str]:
    """Return the URIs of all Parquet files under the table's path, including unreferenced files."""
    return {
        path.as_uri()
        for path in Path(table.path.removeprefix("file:")).rglob("*.parquet")
    }


def make_plant_df(
    spark: SparkSession, table_name: str, records: list[dict]
) -> DataFrame:
    """Create a DataFrame with the named plant table's schema, filling omitted columns with null."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    assert all(record.keys() <= set(schema.names) for record in records)
    return create_local_df(
        spark,
        [[record.get(column) for column in schema.names] for record in records],
        schema,
    )


def make_run_record(
    days_ago: float,
    sec: float | None = 1,
    ok: bool = True,
    target: str = "T",
    **columns,
) -> dict:
    """Build a run-log record."""
    return {
        "load_inst": NOW - timedelta(days=days_ago),
        "load_owner": "O",
        "load_object": target,
        "num_inserted": 60,
        "num_deleted": 0,
        "is_success": "Y" if ok else "N",
        "elapsed_us": None if sec is None else round(sec * 1_000_000),
        **columns,
    }


def make_metrics_df(
    spark: SparkSession, records: list[tuple[float, str, float | None]]
) -> DataFrame:
    """Create a metrics DataFrame for one instance from (hours after ``NOW``, name, value) records."""
    metric_rows = [
        (1, 1, NOW + timedelta(hours=hours), name, value)
        for hours, name, value in records
    ]
    return create_local_df(spark, metric_rows, SCHEMAS["sys_metrics"])


def entry(target: str = "T", order: int = 1, **columns) -> dict:
    """Build a valid configuration record that refreshes ``O.<target>`` from ``O.V_<target>``."""
    return {
        "source_own": "O",
        "source_obj": f"V_{target}",
        "target_own": "O",
        "target_obj": target,
        "load_order": order,
        "load_method": "REF",
        "load_category": "MASTER",
        "is_active": "Y",
        **columns,
    }


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _nulls_last(row: tuple) -> list:
    return [(value is None, value) for value in row]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    return sorted(_to_tuples(df.select(*columns or "*").toArrow()), key=_nulls_last)


def values(df: DataFrame, column: str) -> list:
    """Collect one column's values, sorted with nulls last."""
    return [value for (value,) in rows(df, column)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text; after an action on ``df``, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_matches_sql(df: DataFrame, sql: str, data_path: str) -> int:
    """Assert that the schema and rows match DuckDB (floats to nine digits) and return the row count."""
    actual = df.toArrow()
    expected = connect_duckdb(data_path).sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual_rows, expected_rows = (
        sorted(_to_tuples(t.select(exact_cols + float_cols)), key=_nulls_last)
        for t in (actual, expected)
    )
    actual_keys, expected_keys = (
        Counter(row[: len(exact_cols)] for row in records)
        for records in (actual_rows, expected_rows)
    )
    unexpected = list(actual_keys - expected_keys)[:3]
    missing = list(expected_keys - actual_keys)[:3]
    assert not unexpected and not missing, f"surplus {unexpected}, missing {missing}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        for a, b in zip(
            actual_row[len(exact_cols) :], expected_row[len(exact_cols) :], strict=True
        ):
            is_close = (
                a == b
                or None not in (a, b)
                and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            )
            assert is_close, f"{actual_row} is not {expected_row}"
    return len(actual_rows)
