"""Spark catalog tables as load targets.

``INSERT OVERWRITE`` truncates a file-based table before writing, so a failed load would lose its data. Instead, an
overwrite populates a staging table with the same definition in a new directory, then switches readers over with
``ALTER TABLE ... SET LOCATION``. Partitions have their own locations, which cannot be updated atomically, so a
partitioned table is swapped with its staging table by renaming. Appends use Spark's native insert. Use a single
writer per table.
"""

import logging
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StringType, StructField, StructType

from loadbay.errors import ConcurrentModificationError, InvalidArgumentError
from loadbay.functions.conversions import reporting_bad_values, with_length_metadata
from loadbay.functions.names import column, quote_identifier
from loadbay.sources.files import HadoopFileSystem
from loadbay.sources.store import (
    MicroBatch,
    RowCounts,
    TableVersion,
    observe_row_counts,
)

# Formats that can be read back without reader options.
_FORMATS = ("parquet", "orc")
_SUPPORTED_FORMATS = ".load-"
_RETIRED_MARKER = "_retired_"
# Spark reports ``varchar(n)`` and ``char(n)`` as strings and stores the declared type under this field metadata key.
_DECLARED_TYPE_KEY = "__CHAR_VARCHAR_TYPE_STRING"

logger = logging.getLogger(__name__)


def _quote_literal(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


def _restore_declared_type(field: StructField) -> StructField:
    declared_type = (
        field.metadata.get(_DECLARED_TYPE_KEY)
        if isinstance(field.dataType, StringType)
        else None
    )
    return StructField(
        field.name, DataType.fromDDL(declared_type) if declared_type else field.dataType
    )


class CatalogTable:
    """A Parquet or ORC catalog table that implements the subset of ``StoredTable`` used by loads.

    Overwrites preserve the name, columns, partitioning, bucketing, comment and properties. A partitioned table is
    briefly unavailable between two renames and becomes external afterwards. Dropping a managed table would delete
    its files, so the original stays in the catalog as ``<name>_retired_<id>`` for its owner to drop.
    """

    def __init__(self, spark: SparkSession, database: str, name: str):
        self.spark = spark
        self._database, self._table = database, name
        self.name = self._sibling("")
        self._files = HadoopFileSystem(spark)

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def version(self) -> TableVersion:
        """Return a version with the table's declared schema and its location as the only folder."""
        details = self._details()
        if details.get("Provider", "").lower() not in _FORMATS:
            raise InvalidArgumentError(f">>{self.name}<< is not a Parquet or ORC table")
        schema = StructType(
            [_restore_declared_type(field) for field in self.read().schema]
        )
        return TableVersion(
            0,
            with_length_metadata(schema),
            None,
            (self._files.qualified(details["Location"]),),
            {},
        )

    def read(
        self, version: TableVersion | None = None, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if ``folders`` is empty."""
        df = self.spark.table(self.name)
        return df if folders is None or folders else df.limit(0)

    def exchange(
        self,
        base: TableVersion,
        folders: Sequence[str],
        rows: DataFrame,
        micro_batch: MicroBatch | None = None,
    ) -> RowCounts:
        """Overwrite the table with ``rows``, or append them if ``folders`` is empty."""
        if micro_batch is not None:
            raise InvalidArgumentError(
                "a catalog table cannot tell whether it has taken a stream's batch before"
            )
        observed_df, observation = observe_row_counts(rows)
        observed_df = observed_df.select(*map(column, base.schema.names))
        num_old = self.read().count() if folders else 0
        with reporting_bad_values():
            if folders:
                self._switch_to(base, observed_df)
            else:
                observed_df.write.insertInto(self.name)
        metrics = observation.get
        return RowCounts(
            metrics["rows"] - metrics["carried"], num_old - metrics["carried"]
        )

    def unused_folders(self) -> list[str]:
        """List table locations superseded by earlier loads. The table owner is responsible for deleting them."""
        (location,) = self.version().folders
        parent, stem = self._home(location)
        pattern = re.compile(
            rf"{re.escape(stem)}(({re.escape(_SUPPORTED_FORMATS)}|{_RETIRED_MARKER})[0-9a-f]{{32}})?"
        )
        names = filter(pattern.fullmatch, self._files.names(parent))
        return [folder for name in names if (folder := f"{parent}/{name}") != location]

    def _sibling(self, suffix: str) -> str:
        return f"{quote_identifier(self._database)}.{quote_identifier(self._table + suffix)}"

    def _switch_to(self, base: TableVersion, df: DataFrame) -> None:
        parent, stem = self._home(base.folders[0])
        staging_path = self._files.new_path(parent, prefix=stem + _SUPPORTED_FORMATS)
        staging_table = self._sibling(f"_interim_{uuid.uuid4().hex}")
        # An explicit location makes the staging table external, so dropping it does not delete its files.
        self.spark.sql(
            f"CREATE TABLE {staging_table} LIKE {self.name} LOCATION {_quote_literal(staging_path)}"
        )
        try:
            self._fill(staging_table, staging_path, base, df)
            details = self._details()
            if "# Partition Information" in details:
                self._hand_name_to(staging_table, details)
            else:
                self.spark.sql(
                    f"ALTER TABLE {self.name} SET LOCATION {_quote_literal(staging_path)}"
                )
        finally:
            self._forget(staging_table)

    def _fill(
        self, staging_table: str, staging_path: str, base: TableVersion, df: DataFrame
    ) -> None:
        try:
            df.write.insertInto(staging_table)
            if self.version() != base:
                raise ConcurrentModificationError(
                    f">>{self.name}<< was rewritten by another job; nothing was changed"
                )
        except BaseException:
            self._files.discard(staging_path)
            raise

    def _hand_name_to(self, staging_table: str, details: dict[str, str]) -> None:
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if "Comment" in details:
            properties["comment"] = details["Comment"]
        if properties:
            settings = ", ".join(
                f"{_quote_literal(key)} = {_quote_literal(value)}"
                for key, value in properties.items()
            )
            self.spark.sql(
                f"ALTER TABLE {staging_table} SET TBLPROPERTIES ({settings})"
            )
        retired_table = self._sibling(_RETIRED_MARKER + uuid.uuid4().hex)
        self._rename(self.name, retired_table)
        try:
            self._rename(staging_table, self.name)
        except BaseException:
            self._rename(retired_table, self.name)
            raise
        if details["Type"] == "EXTERNAL":
            self._forget(retired_table)

    def _rename(self, old_name: str, new_name: str) -> None:
        self.spark.sql(f"ALTER TABLE {old_name} RENAME TO {new_name}")

    def _forget(self, external_table: str) -> None:
        """Drop an unused external table. Failures are only logged so they do not mask the outcome of the load."""
        try:
            self.spark.sql(f"DROP TABLE IF EXISTS {external_table}")
        except Exception:
            logger.exception("%s was left in the catalog", external_table)

    def _details(self) -> dict[str, str]:
        """Return the metadata that follows the column list in ``DESCRIBE TABLE EXTENDED``."""
        describe_rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return {
            key: value for key, value, _ in describe_rows[len(self.read().columns) :]
        }

    @staticmethod
    def _home(location: str) -> tuple[str, str]:
        parent, _, name = location.rpartition("/")
        return parent, name.partition(_SUPPORTED_FORMATS)[0]
