"""Build a data lake inventory from Parquet footers.

File listing and footer reads run on executors, so the number of tables and files is not limited
by a single process. No data pages are read. The task functions are closures, which Spark
serializes by value, so executors need PyArrow but not this package.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as arrow_fs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from loadbay.errors import InvalidArgumentError
from loadbay.sources.files import HadoopFileSystem
from loadbay.sources.store import StoredTable
from loadbay.sources.tables import create_local_df

# Spark reads unsigned Parquet integers as the next wider type.
_UNSIGNED_TYPE_MAP = {
    "uint8": "smallint",
    "uint16": "int",
    "uint32": "bigint",
    "uint64": "decimal(20,0)",
}
# Hadoop URI schemes mapped to their PyArrow equivalents.
_ARROW_SCHEME_MAP = {"file:": "", "s3a:": "s3:"}
_CUSTOM_TYPES = ("ARRAY", "MAP", "STRUCT")
# Like Spark, skip names that start with a dot or an underscore, except for partition directories.
_HIDDEN_PATH_PATTERN = r"/(\.|_[^/=]*(/|\Z))"
_FOOTER_SCHEMA = "table_name string, column_name string, column_id bigint, type string, file_rows bigint"


def _expand_directories(entries_df: DataFrame, to_the_bottom: bool) -> DataFrame:
    """Replace each directory with its contents, recursively if ``to_the_bottom`` is set.

    A null ``path`` refers to the root location.
    """

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["is_file"])
            for entry in batch.filter(pc.invert(batch["is_file"])).to_pylist():
                fs, root = arrow_fs.FileSystem.from_uri(entry["location"])
                infos = [fs.get_file_info(entry["path"] or root)]
                if not infos[0].is_file:
                    infos = fs.get_file_info(
                        arrow_fs.FileSelector(infos[0].path, recursive=to_the_bottom)
                    )
                visible = (
                    info
                    for info in infos
                    if not re.search(_HIDDEN_PATH_PATTERN, info.path.removeprefix(root))
                )
                rows = [
                    entry | {"path": info.path, "is_file": info.is_file}
                    for info in visible
                ]
                yield pa.RecordBatch.from_pylist(rows, batch.schema)

    num_partitions = entries_df.sparkSession.sparkContext.defaultParallelism
    return entries_df.mapInArrow(list_directories, entries_df.schema).repartition(
        num_partitions, "path"
    )


def _list_files(
    spark: SparkSession, table_locations: list[tuple[str, str]]
) -> DataFrame:
    """List the files for each (table name, location) pair, distributing subdirectories across tasks."""
    roots = [(name, location, None, False) for name, location in table_locations]
    entries_df = create_local_df(
        spark, roots, "table_name string, location string, path string, is_file boolean"
    )
    return _expand_directories(
        _expand_directories(entries_df, to_the_bottom=False), to_the_bottom=True
    )


def _read_footers(files_df: DataFrame) -> DataFrame:
    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = {}
        for file in (row for batch in batches for row in batch.to_pylist()):
            if file["location"] not in fs_cache:
                fs_cache[file["location"]] = arrow_fs.FileSystem.from_uri(
                    file["location"]
                )[0]
            footer = pq.read_metadata(
                file["path"], filesystem=fs_cache[file["location"]]
            )
            columns = [
                {
                    "table_name": file["table_name"],
                    "column_name": field.name,
                    "column_id": ordinal,
                    "type": _UNSIGNED_TYPE_MAP.get(str(field.type))
                    or from_arrow_type(field.type).simpleString(),
                    "file_rows": footer.num_rows if ordinal == 1 else 0,
                }
                for ordinal, field in enumerate(
                    footer.schema.to_arrow_schema(), start=1
                )
            ]
            yield pa.RecordBatch.from_pylist(columns)

    return files_df.mapInArrow(read_footers, _FOOTER_SCHEMA)


def _to_arrow_path(fs: HadoopFileSystem, path: str) -> str:
    scheme, colon, rest = fs.qualified(path).partition(":")
    return _ARROW_SCHEME_MAP.get(scheme + colon, scheme + colon) + rest


def _derive_unique_names(paths: Iterable[str]) -> dict[str, str]:
    """Derive a table name for each path from the fewest trailing segments that make it unique."""

    def build_name(path: str, depth: int) -> str:
        return ".".join(path.removesuffix(".parquet").split("/")[-depth:]).upper()

    paths_by_name, pending = {}, set(paths)
    for depth in range(1, max((path.count("/") for path in pending), default=0) + 2):
        name_counts = Counter(
            [*paths_by_name, *(build_name(path, depth) for path in pending)]
        )
        paths_by_name |= {
            build_name(path, depth): path
            for path in pending
            if name_counts[build_name(path, depth)] == 1
        }
        pending -= set(paths_by_name.values())
    if pending:
        raise InvalidArgumentError(
            f"these locations would get the same name: >>{', '.join(sorted(pending))}<<"
        )
    return paths_by_name


def build_column_catalog(
    spark: SparkSession, locations: Iterable[str] | Mapping[str, str]
) -> DataFrame:
    """Return one row per top-level column of each Parquet table, with its type and the table's row count.

    A location can be a file, a directory or a stored table, for which only the current version is scanned. Unless
    ``locations`` maps names to paths, each table is named after its last path segment, without ``.parquet``;
    colliding paths such as ``a/orders`` and ``b/orders`` become ``A.ORDERS`` and ``B.ORDERS``. If a column differs
    between a table's files, the definition with the lowest ordinal position is reported.
    """
    fs = HadoopFileSystem(spark)
    paths_by_name = (
        locations
        if isinstance(locations, Mapping)
        else _derive_unique_names(map(fs.qualified, locations))
    )
    if len({name.upper() for name in paths_by_name}) < len(paths_by_name):
        raise InvalidArgumentError("table names must differ in more than their case")
    folders, declared_cols = [], []
    for name, path in paths_by_name.items():
        version = (
            table.version() if (table := StoredTable(spark, path)).exists() else None
        )
        folders += [
            (name, _to_arrow_path(fs, folder))
            for folder in (version.folders if version else [path])
        ]
        fields = enumerate(version.schema if version else (), start=1)
        declared_cols += [
            (name, field.name, ordinal, field.dataType.simpleString(), 0)
            for ordinal, field in fields
        ]
    footers_df = _read_footers(_list_files(spark, folders)).union(
        create_local_df(spark, declared_cols, _FOOTER_SCHEMA)
    )

    columns_df = footers_df.groupBy(
        *(F.upper(name).alias(name) for name in ("table_name", "column_name"))
    ).agg(
        F.min(F.struct("column_id", "type")).alias("first"),
        F.sum("file_rows").alias("file_rows"),
    )
    data_type = F.upper(F.regexp_extract("first.type", "^[a-z]+", 0))

    def extract_decimal_param(group: int) -> Column:
        return F.regexp_extract(
            "first.type", r"^decimal\((\d+),(\d+)\)", group
        ).try_cast("int")

    return columns_df.select(
        "table_name",
        "column_name",
        F.col("first.column_id").cast("int").alias("column_id"),
        data_type.alias("data_type"),
        extract_decimal_param(1).alias("data_precision"),
        extract_decimal_param(2).alias("data_scale"),
        data_type.isin(*_CUSTOM_TYPES).alias("is_custom"),
        F.sum("file_rows").over(Window.partitionBy("table_name")).alias("num_rows"),
    )
