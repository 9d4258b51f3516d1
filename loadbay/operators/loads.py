"""Load strategies for a single table. Each is atomic: it commits fully or leaves the table unchanged.

Purges and merges first find the folders containing rows to delete, scanning as little as the layout allows,
and rewrite only those. They are correct on any layout; a suitable one from ``sources.layouts`` makes them cheap.
"""

import operator
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType, TimestampNTZType

from loadbay.functions.conversions import (
    convert,
    reporting_bad_values,
    with_length_metadata,
)
from loadbay.functions.names import column, find_field
from loadbay.functions.purge_rules import get_retention_cutoff
from loadbay.functions.times import timestamp_ntz_literal
from loadbay.operators.joins import lookup
from loadbay.sources.files import HadoopFileSystem
from loadbay.sources.layouts import get_period_bounds
from loadbay.sources.scratch import materialize_with_metrics, scratch_scope
from loadbay.sources.store import (
    CARRIED_OVER_COLUMN,
    MicroBatch,
    RowCounts,
    StoredTable,
    TableVersion,
    folder_label,
)
from loadbay.sources.tables import create_local_df
from loadbay.sources.warehouse import Target

# Each commit adds a folder to every partition it writes to; small folders are compacted after this many commits.
COMPACT_EVERY = 32

# Rows to load, or a function that derives them from the target rows retained after the purge.
Source = DataFrame | Callable[[DataFrame], DataFrame]


def align_to_target(source: DataFrame, schema: StructType | str) -> DataFrame:
    """Select source columns by name and convert them to the target schema's order and types.

    Extra columns are dropped. A missing column raises ``MissingColumnError``. A value that does not fit
    its type or declared length fails the job that reads it; it is never truncated or set to null.
    """
    field_pairs = [
        (find_field(source.schema, field.name), field)
        for field in with_length_metadata(schema)
    ]
    return source.select(
        *(
            convert(column(src.name), src.dataType, dst).alias(dst.name)
            for src, dst in field_pairs
        )
    )


def _union_with_carried_flag(carried_over: DataFrame, incoming: DataFrame) -> DataFrame:
    return carried_over.withColumn(CARRIED_OVER_COLUMN, F.lit(True)).unionByName(
        incoming.withColumn(CARRIED_OVER_COLUMN, F.lit(False))
    )


def refresh(
    target: Target, source: DataFrame, delivery: MicroBatch | None = None
) -> RowCounts:
    """Overwrite the entire target with the source rows."""
    base = target.version()
    return target.exchange(
        base, base.folders, align_to_target(source, base.schema), delivery
    )


def append(
    target: Target, source: DataFrame, delivery: MicroBatch | None = None
) -> RowCounts:
    """Append all source rows, including duplicates, without reading the target."""
    base = target.version()
    return target.exchange(base, (), align_to_target(source, base.schema), delivery)


def _folders_holding(
    target: Target,
    base: TableVersion,
    folders: Sequence[str],
    wanted: Callable[[DataFrame], DataFrame],
) -> list[str]:
    """Return the ``folders`` containing a row that passes the ``wanted`` filter, reading only the columns it needs."""
    if not folders:
        return []
    if len(folders) == 1:
        return [] if wanted(target.read(base, folders)).isEmpty() else list(folders)
    rows = wanted(
        target.read(base, folders).withColumn("_file", F.col("_metadata.file_path"))
    )
    directories = (
        rows.select(F.regexp_replace("_file", "/[^/]*$", "")).distinct().collect()
    )
    fs = HadoopFileSystem(target.spark)
    known_folders = set(folders)
    matched_folders = set()
    for (uri,) in directories:
        folder = fs.qualified(unquote(uri))
        # A pre-existing folder registered with the table may have subfolders.
        while folder not in known_folders:
            folder = folder[: folder.rindex("/")]
        matched_folders.add(folder)
    return sorted(matched_folders)


def _get_partition_staleness(
    target: Target, base: TableVersion, purge_condition: Column, time_column: str | None
) -> dict[str, bool]:
    """Map folders to whether they are stale, for those whose period lies entirely on one side of the cutoff."""
    if time_column is None or not isinstance(
        find_field(base.schema, time_column).dataType, TimestampNTZType
    ):
        return {}
    period_bounds = {
        folder: get_period_bounds(base.partition_by, time_column, folder_label(folder))
        for folder in base.folders
    }
    bound_rows = [
        (folder, bound)
        for folder, bounds in period_bounds.items()
        for bound in bounds or ()
    ]
    schema = StructType().add("_folder", "string").add(time_column, TimestampNTZType())
    staleness = {
        tuple(row)
        for row in create_local_df(target.spark, bound_rows, schema)
        .select("_folder", purge_condition)
        .collect()
    }
    return {
        folder: is_stale
        for folder, is_stale in staleness
        if (folder, not is_stale) not in staleness
    }


def purge_append(
    target: Target,
    source: Source | None,
    purge_condition: Column,
    cutoff_column: str | None = None,
) -> RowCounts:
    """Delete the target rows matching ``purge_condition`` and append the source in a single commit.

    Incoming rows are not filtered, and folders without stale rows are not rewritten. If the condition is a
    cutoff on one column, pass that as ``cutoff_column`` to enable partition pruning: when the table is
    partitioned by periods of that column, only the period containing the cutoff is read.
    """
    base = target.version()
    is_stale = F.coalesce(purge_condition, F.lit(False))
    if callable(source):
        source = source(target.read(base).filter(~is_stale))
    incoming = (
        target.read(base, ())
        if source is None
        else align_to_target(source, base.schema)
    )
    staleness = _get_partition_staleness(target, base, is_stale, cutoff_column)
    folders_to_scan = [folder for folder in base.folders if folder not in staleness]
    folders_to_rewrite = _folders_holding(
        target, base, folders_to_scan, lambda rows: rows.filter(purge_condition)
    )
    affected_folders = folders_to_rewrite + [
        folder for folder, expired in staleness.items() if expired
    ]
    if source is None and not affected_folders:
        return RowCounts()
    return target.exchange(
        base,
        affected_folders,
        _union_with_carried_flag(
            target.read(base, folders_to_rewrite).filter(~is_stale), incoming
        ),
    )


def retention_purge(
    target: Target, time_column: str, days: float, as_of: datetime
) -> RowCounts:
    """Delete rows older than the retention cutoff (midnight ``days`` ago, rounded up), keeping null timestamps."""
    cutoff = get_retention_cutoff(days, as_of)
    time_column = find_field(target.version().schema, time_column).name
    return purge_append(
        target, None, column(time_column) < timestamp_ntz_literal(cutoff), time_column
    )


def filter_above_watermark(source: DataFrame, column_name: str) -> Source:
    """Return a source limited to rows above the high watermark, the column's maximum in the retained target rows."""

    def filter_new_rows(retained: DataFrame) -> DataFrame:
        # Use a literal watermark so the filter can be pushed down to Parquet or a remote database.
        watermark = retained.agg(F.max(column(column_name)).cast("string")).first()[0]
        if watermark is None:
            return source.filter(column(column_name).isNotNull())
        return source.filter(
            column(column_name)
            > F.lit(watermark).cast(find_field(retained.schema, column_name).dataType)
        )

    return filter_new_rows


def get_latest_revisions(
    rows: DataFrame, keys: Sequence[str], revision: str
) -> DataFrame:
    """Return the row with the highest revision per key. Unlike a window, this aggregates before the shuffle."""
    value_columns = [column(name) for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(revision)).alias("_row")
    )
    return latest.select(*keys, "_row.*").select(*map(column, rows.columns))


def _materialize_with_key_range(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Materialize the rows and return them with a key range predicate for Parquet data skipping."""
    range_keys = [
        key
        for key in keys
        if isinstance(find_field(rows.schema, key).dataType, IntegralType | StringType)
    ]
    stat_exprs = {
        f"key_{i}": F.struct(
            F.min(column(key)), F.max(column(key)), F.count_if(column(key).isNull())
        )
        for i, key in enumerate(range_keys)
    }
    with reporting_bad_values():
        rows, observed = materialize_with_metrics(
            rows, count=F.count("*"), **stat_exprs
        )
    key_stats = zip(range_keys, map(observed.get, stat_exprs), strict=True)
    predicates = [
        column(key).between(low, high)
        for key, (low, high, null_count) in key_stats
        if not null_count
    ]
    return rows, reduce(operator.and_, predicates, F.lit(True))


def _replace_partitions_and_clean_up(
    target: StoredTable,
    base: TableVersion,
    folders: Sequence[str],
    rows: DataFrame,
    delivery: MicroBatch | None,
) -> RowCounts:
    counts = target.exchange(base, folders, rows, delivery)
    if (base.number + 1) % COMPACT_EVERY == 0:
        target.compact()
    return counts


def _replace_outdated_rows(
    target: StoredTable,
    base: TableVersion,
    in_range: Column,
    flag_outdated: Callable[[DataFrame], DataFrame],
    incoming: DataFrame,
    delivery: MicroBatch | None,
) -> RowCounts:
    """Insert ``incoming`` and delete the existing rows that ``flag_outdated`` marks as ``_outdated``."""
    folders = _folders_holding(
        target,
        base,
        base.folders,
        lambda rows: flag_outdated(rows.filter(in_range)).filter("_outdated"),
    )
    carried_over = flag_outdated(target.read(base, folders)).filter(
        ~F.col("_outdated").eqNullSafe(True)
    )
    columns = list(map(column, base.schema.names))
    return _replace_partitions_and_clean_up(
        target,
        base,
        folders,
        _union_with_carried_flag(
            carried_over.select(columns), incoming.select(columns)
        ),
        delivery,
    )


def upsert(
    target: StoredTable,
    source: DataFrame,
    keys: Sequence[str],
    revision: str,
    delivery: MicroBatch | None = None,
) -> RowCounts:
    """Merge new and updated rows, keeping only the highest revision of each source key.

    On a tie, the existing row is kept. Only folders containing an outdated row are rewritten, and an update may
    move a row to another partition. If the target has a ``merge_action`` column, it records whether each row was
    last ``inserted`` or ``updated`` by a merge.
    """
    base = target.version()
    if committed_counts := base.taken(delivery):
        return committed_counts
    incoming = align_to_target(
        source, StructType([f for f in base.schema if f.name != "merge_action"])
    )
    # Wrap the revision in a struct so that null compares as the lowest value.
    revision_order = F.struct(column(revision).alias("revision"))
    key_columns = list(map(column, keys))
    with scratch_scope(target.spark):
        latest, in_range = _materialize_with_key_range(
            get_latest_revisions(incoming, keys, revision), keys
        )
        source_revisions = latest.select(*key_columns, revision_order.alias("_offered"))

        def flag_outdated(rows: DataFrame) -> DataFrame:
            return lookup(rows, source_revisions, keys, null_matches=keys).withColumn(
                "_outdated", F.col("_offered") > revision_order
            )

        matched = flag_outdated(target.read(base).filter(in_range)).filter(
            F.col("_offered").isNotNull()
        )
        matched = matched.groupBy(key_columns).agg(
            F.bool_and("_outdated").alias("_beaten")
        )
        action = F.when(F.col("_beaten").isNull(), "inserted").when(
            F.col("_beaten"), "updated"
        )
        changes = lookup(latest, matched, keys, null_matches=keys).withColumn(
            "merge_action", action
        )
        return _replace_outdated_rows(
            target,
            base,
            in_range,
            flag_outdated,
            changes.filter(action.isNotNull()),
            delivery,
        )


def append_new(
    target: StoredTable,
    source: DataFrame,
    keys: Sequence[str],
    delivery: MicroBatch | None = None,
) -> RowCounts:
    """Insert one row for each key not already in the target. Rows sharing a key must be exact duplicates.

    Only existing keys within the source's partitions and key range are read.
    """
    base = target.version()
    if committed_counts := base.taken(delivery):
        return committed_counts
    with scratch_scope(target.spark):
        incoming, in_range = _materialize_with_key_range(
            align_to_target(source, base.schema).dropDuplicates(list(keys)), keys
        )
        existing_keys = (
            target.read(base, base.folders_for(incoming))
            .filter(in_range)
            .select(*map(column, keys))
        )
        rows = lookup(incoming, existing_keys, keys, "left_anti", null_matches=keys)
        return _replace_partitions_and_clean_up(target, base, (), rows, delivery)


def overwrite_keys(
    target: StoredTable,
    source: DataFrame,
    keys: Sequence[str],
    delivery: MicroBatch | None = None,
) -> RowCounts:
    """Delete target rows matching a source key and insert the source, rewriting only the affected folders."""
    base = target.version()
    if committed_counts := base.taken(delivery):
        return committed_counts
    with scratch_scope(target.spark):
        incoming, in_range = _materialize_with_key_range(
            align_to_target(source, base.schema), keys
        )
        source_keys = (
            incoming.select(*map(column, keys))
            .distinct()
            .withColumn("_outdated", F.lit(True))
        )

        def flag_outdated(rows: DataFrame) -> DataFrame:
            return lookup(rows, source_keys, keys, null_matches=keys)

        return _replace_outdated_rows(
            target, base, in_range, flag_outdated, incoming, delivery
        )
