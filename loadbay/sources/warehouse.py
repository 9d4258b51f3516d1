"""Resolve warehouse tables, views and database links by owner and object name."""

import copy
import re
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import Self
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.errors import InvalidArgumentError, MissingSourceError, UnknownLinkError
from loadbay.sources.catalog import CatalogTable
from loadbay.sources.files import HadoopFileSystem
from loadbay.sources.links import DatabaseLink
from loadbay.sources.scratch import write_parquet
from loadbay.sources.store import StoredTable

# A table that can be refreshed, appended to and purged.
Target = StoredTable | CatalogTable
# Reads a source by owner and object name.
Reader = Callable[[str, str], DataFrame]
# Builds a view's DataFrame from other sources.
View = Callable[[Reader], DataFrame]


def _build_sql_view(spark: SparkSession, query: str) -> View:
    parts = re.split(r"\{([\w$#]+\.[\w$#]+)\}", query)
    sources = {
        f"source{index}": name.split(".") for index, name in enumerate(parts[1::2])
    }
    if sources:
        parts[::2] = [part.replace("{", "{{").replace("}", "}}") for part in parts[::2]]
        parts[1::2] = ["{" + alias + "}" for alias in sources]
    return lambda reader: spark.sql(
        "".join(parts), **{alias: reader(*name) for alias, name in sources.items()}
    )


def _escape_path_segment(name: str) -> str:
    """Escape a name as a single path segment to prevent path traversal outside the root."""
    if not name:
        raise InvalidArgumentError("an owner or object name is empty")
    return quote(name.upper(), safe="").replace(".", "%2E")


class Warehouse:
    """A collection of tables stored under ``<root>/<OWNER>/<OBJECT>``. All names are case-insensitive."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        links: Mapping[str, DatabaseLink] | None = None,
    ):
        self.spark = spark
        self.root = HadoopFileSystem(spark).qualified(str(root))
        self._links = {
            name.upper(): partial(link.read, spark)
            for name, link in (links or {}).items()
        }
        self._views: dict[tuple[str, str], View | DataFrame] = {}

    def table(self, owner: str, name: str) -> StoredTable:
        """Return a handle to the named stored table, which may not exist yet."""
        return StoredTable(
            self.spark,
            f"{self.root}/{_escape_path_segment(owner)}/{_escape_path_segment(name)}",
        )

    def target(self, owner: str, name: str) -> Target:
        """Return the named stored table, or the Spark catalog table if only that one exists."""
        stored_table = self.table(owner, name)
        catalog_table = CatalogTable(self.spark, owner, name)
        return (
            catalog_table
            if not stored_table.exists() and catalog_table.exists()
            else stored_table
        )

    def tables(self, owner: str) -> dict[str, StoredTable]:
        """Return an owner's stored tables, keyed by uppercase name."""
        names = map(
            unquote,
            HadoopFileSystem(self.spark).names(
                f"{self.root}/{_escape_path_segment(owner)}"
            ),
        )
        return {
            name: table for name in names if (table := self.table(owner, name)).exists()
        }

    def define_view(self, owner: str, name: str, view: View | DataFrame | str) -> None:
        """Register a view backed by a fixed DataFrame, a ``View`` function or a SQL query.

        SQL references other warehouse sources as ``{OWNER.OBJECT}``. Functions and SQL are evaluated
        on every load, so they see tables loaded earlier in the batch.
        """
        if isinstance(view, str):
            view = _build_sql_view(self.spark, view)
        self._views[owner.upper(), name.upper()] = view

    def define_link(self, name: str, reader: Reader) -> None:
        """Register a non-JDBC link backed by any ``Reader``, such as another warehouse's ``source``."""
        self._links[name.upper()] = reader

    def showing(self, owner: str, name: str, df: DataFrame) -> Self:
        """Return a copy of this warehouse in which views resolve the named table to ``df``."""
        overlay = copy.copy(self)
        overlay._views = self._views | {(owner.upper(), name.upper()): df}
        return overlay

    def source(self, owner: str, name: str, link: str | None = None) -> DataFrame:
        """Read a source through ``link`` if given; otherwise try views, stored tables, then the Spark catalog."""
        if link is not None:
            if link.upper() not in self._links:
                raise UnknownLinkError(f"there is no link named >>{link}<<")
            return self._links[link.upper()](owner, name)
        if (view := self._views.get((owner.upper(), name.upper()))) is not None:
            return view(self.source) if callable(view) else view
        if (table := self.table(owner, name)).exists():
            return table.read()
        try:
            return CatalogTable(self.spark, owner, name).read()
        except AnalysisException as error:
            raise MissingSourceError(
                f"the source >>{owner}.{name}<< cannot be read"
            ) from error

    def import_tables(
        self,
        extract_df: DataFrame,
        owner_column: str,
        name_column: str,
        table_names: Iterable[tuple[str, str]],
    ) -> None:
        """Create the given tables in one pass by partitioning an extract on its owner and name columns."""
        targets = sorted({(owner.upper(), name.upper()) for owner, name in table_names})
        if not targets:
            return
        table_keys = F.array(
            *(F.array(F.lit(owner), F.lit(name)) for owner, name in targets)
        )
        table_index = F.array_position(
            table_keys, F.array(F.upper(owner_column), F.upper(name_column))
        )
        indexed_df = (
            extract_df.withColumn("_table", table_index)
            .filter(F.col("_table") > 0)
            .drop(owner_column, name_column)
        )
        fs = HadoopFileSystem(self.spark)
        import_dir = fs.new_path(f"{self.root}/imports")
        write_parquet(indexed_df.hint("rebalance", "_table"), import_dir, "_table")
        partition_dirs = {
            int(path.rpartition("=")[2]): [path]
            for path in fs.written_subfolders(import_dir)
        }
        schema = indexed_df.drop("_table").schema
        for index, (owner, name) in enumerate(targets, start=1):
            self.table(owner, name).create(
                schema, folders=partition_dirs.get(index, ())
            )
