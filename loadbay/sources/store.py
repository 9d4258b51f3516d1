"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses data if the job fails midway. Instead, rows are always written
to a new folder, and a small versioned manifest then lists the folders that make up the table.
A change rewrites only the affected folders; an append rewrites none.
"""

import dataclasses
import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.errors import (
    ConcurrentModificationError,
    InvalidArgumentError,
    MissingTableError,
)
from loadbay.functions.conversions import reporting_bad_values, with_length_metadata
from loadbay.functions.names import column
from loadbay.sources.files import HadoopFileSystem, literal_path
from loadbay.sources.scratch import write_parquet

# Boolean column that marks rows passed to ``exchange`` as existing rows carried over unchanged.
CARRIED_OVER_COLUMN = "_carried"
PARTITION = "_partition"
SMALL_FOLDER_BYTES = 64 * 2**20

# Keyed by table path: the latest version seen by this process, and superseded folders that readers may still use.
_last_seen_versions: dict[str, int] = {}
_pending_cleanup: dict[str, list[str]] = {}


class RowCounts(NamedTuple):
    """The number of rows a change inserted and deleted. A replaced row counts as both."""

    inserted: int = 0
    deleted: int = 0


class MicroBatch(NamedTuple):
    """A feed name and batch ID, used to commit each micro-batch to a table only once."""

    feed: str
    number: int


class StagedWrite(NamedTuple):
    """Data that has been written but not yet committed to the table."""

    folders: tuple[str, ...]
    num_rows: int
    num_carried: int


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``feeds`` maps each feed to its last committed batch ID and row counts."""

    number: int
    schema: StructType
    partition_by: str | None
    folders: tuple[str, ...]
    feeds: Mapping[str, Sequence[int]]

    def taken(self, micro_batch: MicroBatch | None) -> RowCounts | None:
        """Return the row counts of the feed's latest batch if ``micro_batch`` is already committed, else None."""
        if micro_batch is None or micro_batch.feed not in self.feeds:
            return None
        last_batch_id, *counts = self.feeds[micro_batch.feed]
        return RowCounts(*counts) if micro_batch.number <= last_batch_id else None

    def partition_label(self) -> Column:
        """Return an expression for each row's partition value."""
        return F.coalesce(
            F.nullif(F.expr(self.partition_by).cast("string"), F.lit("")), F.lit("none")
        )

    def folders_for(self, rows: DataFrame) -> list[str]:
        """Return the folders of the partitions that ``rows`` map to."""
        if not self.partition_by or not self.folders:
            return list(self.folders)
        partition_values = {
            value
            for (value,) in rows.select(self.partition_label()).distinct().collect()
        }
        return [
            folder
            for folder in self.folders
            if folder_label(folder) in partition_values
        ]


def folder_label(folder: str) -> str:
    """Parse the partition value from a folder path. Return an empty string for an unpartitioned table."""
    return unquote(folder.rpartition("/")[2].partition(f"{PARTITION}=")[2])


def observe_row_counts(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Observe the total and carried-over row counts in the write stage, where they stay exact under retries."""
    observation = Observation()
    carried = (
        F.col(CARRIED_OVER_COLUMN)
        if CARRIED_OVER_COLUMN in rows.columns
        else F.lit(False)
    )
    return (
        rows.observe(
            observation,
            F.count("*").alias("rows"),
            F.count_if(carried).alias("carried"),
        ),
        observation,
    )


class StoredTable:
    """A path-based table. Appends can run concurrently with other writes, but two rewrites cannot."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark)
        self.path = self._files.qualified(str(path))

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._latest_number() is not None

    def create(
        self,
        schema: StructType | str,
        partition_by: str | None = None,
        folders: Sequence[str] = (),
    ) -> Self:
        """Create the table, either empty or backed by existing Parquet ``folders``.

        ``partition_by`` is a SQL expression with at most a few thousand distinct values, such as a
        month. It only controls the directory layout and does not change the declared schema.
        """
        if folders and partition_by:
            raise InvalidArgumentError(
                "existing folders can only be taken over by an unpartitioned table"
            )
        if not self._try_create(schema, partition_by, folders):
            raise InvalidArgumentError(f"a table already exists at >>{self.path}<<")
        return self

    def ensure(self, schema: StructType | str, partition_by: str | None = None) -> Self:
        """Create an empty table if it does not exist."""
        self._try_create(schema, partition_by, ())
        return self

    def save(self, rows: DataFrame, partition_by: str | None = None) -> Self:
        """Overwrite the table with ``rows``, creating it if necessary."""
        self.ensure(rows.schema, partition_by).replace(rows)
        return self

    def version(self) -> TableVersion:
        """Return the current table version."""
        number = self._latest_number()
        if number is None:
            raise MissingTableError(f"no table is stored at >>{self.path}<<")
        manifest = json.loads(self._files.read_text(self._version_path(number)))
        folders = tuple(
            self.path + name[1:] if name.startswith("./") else name
            for name in manifest["folders"]
        )
        schema = StructType.fromJson(manifest["schema"])
        return TableVersion(
            number, schema, manifest["partition_by"], folders, manifest["feeds"]
        )

    def read(
        self, version: TableVersion | None = None, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a version (the current one by default), optionally restricted to ``folders``."""
        version = version or self.version()
        paths = version.folders if folders is None else folders
        if not paths:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in version.schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        return self.spark.read.schema(version.schema).parquet(
            *map(literal_path, paths), recursiveFileLookup=True
        )

    def append(
        self, rows: DataFrame, micro_batch: MicroBatch | None = None
    ) -> RowCounts:
        """Append rows that already match the table schema."""
        return self.exchange(self.version(), (), rows, micro_batch)

    def replace(self, rows: DataFrame) -> RowCounts:
        """Overwrite the table. ``rows`` may be derived from the table itself."""
        base = self.version()
        return self.exchange(base, base.folders, rows)

    def compact(self, below_bytes: int = SMALL_FOLDER_BYTES) -> None:
        """Compact the small folders that appends leave in each partition. No other folders are rewritten."""
        base = self.version()
        small_folders = [
            folder for folder in base.folders if self._files.size(folder) < below_bytes
        ]
        counts_by_partition = Counter(map(folder_label, small_folders))
        if small_folders := [
            folder
            for folder in small_folders
            if counts_by_partition[folder_label(folder)] > 1
        ]:
            self.exchange(base, small_folders, self.read(base, small_folders))

    def exchange(
        self,
        base: TableVersion,
        folders: Sequence[str],
        rows: DataFrame,
        micro_batch: MicroBatch | None = None,
        num_old: int | None = None,
    ) -> RowCounts:
        """Atomically replace ``folders`` of ``base`` with ``rows``. ``num_old`` is the row count of those folders."""
        if committed_counts := base.taken(micro_batch):
            return committed_counts
        if num_old is None:
            num_old = self.read(base, folders).count() if folders else 0
        staged = self.stage(base, rows)
        counts = RowCounts(
            staged.num_rows - staged.num_carried, num_old - staged.num_carried
        )
        replaced = set(folders)

        def swap_folders(current: TableVersion) -> TableVersion:
            if current.schema != base.schema or not replaced <= set(current.folders):
                self.discard(staged.folders)
                raise ConcurrentModificationError(
                    f">>{self.path}<< was rewritten by another job; nothing was changed"
                )
            retained = tuple(
                folder for folder in current.folders if folder not in replaced
            )
            feed_update = (
                {micro_batch.feed: [micro_batch.number, *counts]} if micro_batch else {}
            )
            return dataclasses.replace(
                current,
                folders=retained + staged.folders,
                feeds=current.feeds | feed_update,
            )

        self.publish(swap_folders)
        return counts

    def stage(self, version: TableVersion, rows: DataFrame) -> StagedWrite:
        """Write rows with the schema and partitioning of ``version`` without making them visible to readers."""
        columns = [column(name).alias(name) for name in version.schema.names]
        if rows.select(columns).schema.simpleString() != version.schema.simpleString():
            raise InvalidArgumentError(
                f"the rows do not have the column types of >>{self.path}<<"
            )
        partition_cols = [PARTITION] if version.partition_by else []
        if partition_cols:
            # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
            labelled_df = rows.withColumn(PARTITION, version.partition_label())
            rows = (
                labelled_df
                if rows.isLocal()
                else labelled_df.hint("rebalance", PARTITION)
            )
        rows, observation = observe_row_counts(rows)
        staging_path = self._files.new_path(f"{self.path}/data")
        try:
            with reporting_bad_values():
                write_parquet(
                    rows.select(*columns, *partition_cols),
                    staging_path,
                    *partition_cols,
                )
        except BaseException:
            self._files.discard(staging_path)
            raise
        metrics = observation.get
        if not metrics["rows"]:
            self._files.discard(staging_path)
            return StagedWrite((), 0, 0)
        folders = (
            self._files.written_subfolders(staging_path)
            if partition_cols
            else [staging_path]
        )
        return StagedWrite(tuple(folders), metrics["rows"], metrics["carried"])

    def publish(self, update_fn: Callable[[TableVersion], TableVersion]) -> None:
        """Commit ``update_fn(current)`` as the next version, retrying if another writer commits first.

        For tables with streaming writers, the previous version stays readable until the next commit.
        """
        while True:
            current = self.version()
            next_version = dataclasses.replace(
                update_fn(current), number=current.number + 1
            )
            if self._write_version(next_version):
                break
        self.discard(_pending_cleanup.pop(self.path, ()))
        _pending_cleanup[self.path] = sorted(
            set(current.folders) - set(next_version.folders)
        )
        if not next_version.feeds:
            self.discard(_pending_cleanup.pop(self.path, ()))

    def discard(self, folders: Sequence[str]) -> None:
        """Delete the given unreferenced folders, skipping any that this process did not write."""
        for folder in folders:
            self._files.discard(folder)
        for parent in {
            folder.rpartition("/")[0]
            for folder in folders
            if f"/{PARTITION}=" in folder
        }:
            if not self._files.names(parent):
                self._files.discard(parent)

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned folders from earlier runs. The table owner is responsible for deleting them.

        Call this only when no job is writing to the table, because uncommitted writes also appear unused.
        """
        active_folders = set(self.version().folders)
        write_paths = (
            f"{self.path}/data/{name}"
            for name in self._files.names(f"{self.path}/data")
        )
        folders = (
            folder
            for path in write_paths
            for folder in self._files.written_subfolders(path) or [path]
        )
        return [folder for folder in folders if folder not in active_folders]

    def _try_create(
        self, schema: StructType | str, partition_by: str | None, folders: Sequence[str]
    ) -> bool:
        if self.exists():
            return False
        qualified_folders = tuple(map(self._files.qualified, folders))
        return self._write_version(
            TableVersion(
                0, with_length_metadata(schema), partition_by, qualified_folders, {}
            )
        )

    def _version_path(self, number: int) -> str:
        return f"{self.path}/versions/{number:012d}.json"

    def _latest_number(self) -> int | None:
        """Return the latest version number, listing versions once per process and probing forward afterwards."""
        number = _last_seen_versions.get(self.path)
        if number is None or not self._files.exists(self._version_path(number)):
            if (
                latest_file := self._files.last_name(f"{self.path}/versions", "*.json")
            ) is None:
                return None
            number = int(latest_file.removesuffix(".json"))
        while self._files.exists(self._version_path(number + 1)):
            number += 1
        _last_seen_versions[self.path] = number
        return number

    def _write_version(self, version: TableVersion) -> bool:
        table_prefix = self.path + "/"
        manifest = {
            "schema": version.schema.jsonValue(),
            "partition_by": version.partition_by,
            "folders": [
                (
                    "./" + name.removeprefix(table_prefix)
                    if name.startswith(table_prefix)
                    else name
                )
                for name in version.folders
            ],
            "feeds": version.feeds,
        }
        return self._files.create_text(
            self._version_path(version.number), json.dumps(manifest)
        )
