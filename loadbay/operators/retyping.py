"""Lossless column type conversion for stored tables."""

import dataclasses
from collections import defaultdict
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import Self

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField, StructType

from loadbay.errors import (
    ValueConversionError,
    ConcurrentModificationError,
    InvalidArgumentError,
    LoadbayError,
)
from loadbay.functions.conversions import (
    MAX_BYTES,
    MAX_CHARS,
    classify_conversion,
    convert_lossless,
    build_field_from_sql_type,
)
from loadbay.functions.names import column, find_field
from loadbay.functions.type_specs import spark_type
from loadbay.operators.journal import RunLogger
from loadbay.operators.type_consistency import type_fix_plan
from loadbay.sources.scratch import materialize
from loadbay.sources.store import StoredTable, TableVersion
from loadbay.sources.tables import create_local_df
from loadbay.sources.warehouse import Warehouse

OUTCOMES = ("null", "failed", "rounded", "exact")
MAX_CONCURRENT_TABLES = 4

_COLUMN_KEY_SCHEMA = "owner string, table_name string, column_name string"


def check_cast_loss(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Count the null, failed, rounded and exact results of casting each column to its target type."""
    outcomes, summaries = [], []
    for i, (name, sql_type) in enumerate(target_types.items()):
        field = find_field(df.schema, name)
        outcome = classify_conversion(
            column(field.name),
            field.dataType,
            build_field_from_sql_type(name, sql_type),
        )
        outcomes.append(outcome.alias(f"outcome_{i}"))
        counts = (
            F.count_if(F.col(f"outcome_{i}") == kind).alias(f"num_{kind}")
            for kind in OUTCOMES
        )
        summaries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(sql_type).alias("to_type"),
                *counts,
            )
        )
    return (
        df.select(outcomes)
        .agg(F.array(summaries).alias("trials"))
        .select(F.inline("trials"))
    )


class Conversion:
    """An online column type migration that allows concurrent reads and appends.

    Use it as a context manager. ``catch_up`` converts pending rows into a staged copy, and ``finish``
    converts any remaining rows and publishes that copy. A value that would fail to cast or be rounded
    raises ``ValueConversionError``. Exiting the block without finishing discards the staged copy.
    """

    def __init__(self, table: StoredTable, target_types: Mapping[str, str]):
        self._table = table
        self._old = table.version()
        field_types = {
            find_field(self._old.schema, name).name: sql_type
            for name, sql_type in target_types.items()
        }
        self._fields = {
            name: build_field_from_sql_type(name, sql_type)
            for name, sql_type in field_types.items()
        }
        schema = StructType(
            [self._fields.get(field.name, field) for field in self._old.schema]
        )
        self._new = dataclasses.replace(self._old, schema=schema)
        self._converted: set[str] = set()
        self._interim: tuple[str, ...] = ()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        # Publishing can fail after it has committed, so keep any folders the current version references.
        self._table.discard(
            sorted(set(self._interim) - set(self._table.version().folders))
        )

    def catch_up(self) -> None:
        """Convert rows appended since the last call. The first call converts the whole table."""
        self._converted_version(self._table.version())

    def finish(self) -> None:
        """Convert any remaining rows and publish the table with the new types."""
        self._table.publish(self._converted_version)

    def _converted_version(self, current: TableVersion) -> TableVersion:
        if current.schema != self._old.schema or not self._converted <= set(
            current.folders
        ):
            raise ConcurrentModificationError(
                f">>{self._table.path}<< was rewritten during its conversion"
            )
        if pending_folders := [
            folder for folder in current.folders if folder not in self._converted
        ]:
            cast_exprs = {
                name: convert_lossless(
                    column(name), current.schema[name].dataType, field
                )
                for name, field in self._fields.items()
            }
            converted_df = self._table.read(current, pending_folders).withColumns(
                cast_exprs
            )
            self._interim += self._table.stage(self._new, converted_df).folders
            self._converted.update(pending_folders)
        return dataclasses.replace(
            current, schema=self._new.schema, folders=self._interim
        )


def retype_columns(table: StoredTable, target_types: Mapping[str, str]) -> None:
    """Cast columns to new SQL types in one rewrite, preserving rows, column order and partitioning."""
    if not target_types:
        return
    with Conversion(table, target_types) as conversion:
        conversion.catch_up()
        conversion.finish()


def _format_type(field: StructField) -> str:
    if MAX_BYTES in field.metadata:
        return f"varchar({field.metadata[MAX_BYTES]} byte)"
    max_chars = field.metadata.get(MAX_CHARS)
    return (
        field.dataType.simpleString() if max_chars is None else f"varchar({max_chars})"
    )


def build_stored_catalog(warehouse: Warehouse, owners: Iterable[str]) -> DataFrame:
    """Build a column catalog of the owners' stored tables. Arrays, maps and structs count as custom types."""
    catalog_rows = [
        (
            owner.upper(),
            name,
            field.name.lower(),
            _format_type(field),
            not isinstance(field.dataType, AtomicType),
        )
        for owner in owners
        for name, table in warehouse.tables(owner).items()
        for field in table.version().schema
    ]
    return create_local_df(
        warehouse.spark,
        catalog_rows,
        f"{_COLUMN_KEY_SCHEMA}, full_data_type string, is_custom boolean",
    )


def _resolve_target_type(
    df: DataFrame, name: str, planned_types: set[str | None]
) -> str:
    """Return a column's planned Spark SQL type. Raises unless the column exists and has one valid target type."""
    if len(planned_types) > 1 or None in planned_types:
        raise InvalidArgumentError(
            f"the plan does not give >>{name}<< exactly one type"
        )
    (sql_type,), field = map(spark_type, planned_types), find_field(df.schema, name)
    # The select reads no data, but Spark's analyzer rejects unsupported casts.
    df.select(
        convert_lossless(
            column(field.name),
            field.dataType,
            build_field_from_sql_type(name, sql_type),
        )
    )
    return sql_type


def _repair_table(
    logger: RunLogger, owner: str, name: str, changes: Iterable[tuple[str, str | None]]
) -> set[str]:
    """Convert the columns that cast losslessly and return their names. Log an error for each of the others.

    The table is rescanned only if the initial attempt to convert all columns hits a value that does not fit.
    """
    error_message = f"Conversion of {owner}.{name} was refused"
    types_by_column = defaultdict(set)
    target_types = {}
    for column_name, sql_type in changes:
        types_by_column[column_name].add(sql_type)
    try:
        table = logger.warehouse.table(owner, name)
        empty_df = table.read(folders=())
        for column_name, planned_types in sorted(types_by_column.items()):
            try:
                target_types[column_name] = _resolve_target_type(
                    empty_df, column_name, planned_types
                )
            except (LoadbayError, PySparkException) as error:
                logger.record_error(error, error_message)
        with suppress(ValueConversionError):
            retype_columns(table, target_types)
            return set(target_types)
        for row in check_cast_loss(table.read(), target_types).collect():
            if num_lossy := row.num_failed + row.num_rounded:
                cast_error = ValueConversionError(
                    f"{num_lossy} values of >>{row.column_name}<< do not fit {row.to_type}"
                )
                logger.record_error(cast_error, error_message)
                del target_types[row.column_name]
        retype_columns(table, target_types)
    except Exception as error:
        logger.record_error(error, error_message)
        return set()
    return set(target_types)


def build_stored_fix_plan(warehouse: Warehouse, owners: Iterable[str]) -> DataFrame:
    """Build the ``type_fix_plan`` for the owners' stored tables."""
    return type_fix_plan(build_stored_catalog(warehouse, owners))


def apply_fix_plan(
    logger: RunLogger, plan_df: DataFrame, max_workers: int = MAX_CONCURRENT_TABLES
) -> DataFrame:
    """Apply the ``retype`` rows of a ``type_fix_plan``, which may have been manually reviewed or filtered.

    The plan may come from stored tables, an inventory or a data dictionary. Tables are rewritten concurrently,
    each at most once, and all names are case-insensitive. A column fails if it is missing, does not have exactly
    one target type, or contains a value that cannot be cast losslessly. Failures are logged, and the table's other
    columns are still converted. Returns the plan with ``fix_action`` replaced by ``outcome``: ``retyped``,
    ``failed``, ``custom`` or ``tie``.
    """
    plan_df = materialize(plan_df)
    is_retype = F.col("fix_action") == "retype"
    join_keys = {
        "_owner": F.upper("owner"),
        "_table": F.upper("table_name"),
        "_column": F.lower("column_name"),
    }
    changes_df = (
        plan_df.filter(is_retype).withColumns(join_keys).dropna(subset=list(join_keys))
    )
    tasks = (
        changes_df.groupBy("_owner", "_table")
        .agg(F.collect_set(F.struct("_column", "to_type")))
        .collect()
    )
    with ThreadPoolExecutor(max_workers) as pool:
        results = zip(
            tasks,
            pool.map(lambda task: _repair_table(logger, *task), tasks),
            strict=True,
        )
        rows = [
            (owner, name, column_name, True)
            for (owner, name, _), columns in results
            for column_name in columns
        ]
    retyped_df = create_local_df(
        plan_df.sparkSession,
        rows,
        "_owner string, _table string, _column string, _done boolean",
    )
    outcome = (
        F.when(is_retype & F.col("_done"), "retyped")
        .when(is_retype, "failed")
        .otherwise(F.col("fix_action"))
    )
    report_df = (
        plan_df.withColumns(join_keys)
        .join(retyped_df, list(join_keys), "left")
        .withColumn("outcome", outcome)
    )
    return report_df.drop("fix_action", *retyped_df.columns)


def repair_types(logger: RunLogger, owners: Iterable[str]) -> DataFrame:
    """Convert each column in the owners' stored tables to the most common type for that column name."""
    return apply_fix_plan(logger, build_stored_fix_plan(logger.warehouse, owners))
