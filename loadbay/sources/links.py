"""Database links: named JDBC connections that loads use to read remote tables."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal, localcontext
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from loadbay.errors import InvalidArgumentError, MissingSourceError, LinkConnectionError
from loadbay.functions.names import find_field

_UNQUOTED_IDENTIFIER_PATTERN = re.compile(r"[^\W\d][\w$#]*")
# SQLSTATE classes for "connection exception" and "invalid authorization".
_CONNECTION_SQLSTATE_CLASSES = ("08", "28")
_MAX_DECIMAL_PRECISION = 38
_SPLITTABLE_TYPES = (
    IntegralType | DecimalType | DateType | TimestampType | TimestampNTZType
)


def _to_jdbc_literal(value: Decimal | date) -> str:
    """Format a bound as a SQL literal, using portable JDBC escape syntax for dates and timestamps."""
    if isinstance(value, datetime):
        return f"{{ts '{value.isoformat(' ')}'}}"
    return f"{{d '{value}'}}" if isinstance(value, date) else f"{value:f}"


def _build_range_predicates(
    column: str, low: Decimal | date, high: Decimal | date, num_ranges: int
) -> list[str]:
    """Build predicates that split a column into up to ``num_ranges`` ranges. Every row matches exactly one."""
    if not isinstance(low, date):
        low, high = Decimal(low), Decimal(high)
    with localcontext(prec=2 * _MAX_DECIMAL_PRECISION):
        points = [low + (high - low) * i / num_ranges for i in range(1, num_ranges)]
        bounds = [
            _to_jdbc_literal(
                point.quantize(low) if isinstance(point, Decimal) else point
            )
            for point in points
        ]
    inner = [
        f"{column} >= {lower} AND {column} < {upper}"
        for lower, upper in pairwise(bounds)
        if lower != upper
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner,
        f"{column} >= {bounds[-1]}",
    ]


def _is_connection_failure(error: Exception) -> bool:
    cause = getattr(error, "java_exception", None)
    has_sqlstate = cause is not None and "getSQLState" in dir(cause)
    return has_sqlstate and (cause.getSQLState() or "").startswith(
        _CONNECTION_SQLSTATE_CLASSES
    )


@dataclass(frozen=True)
class DatabaseLink:
    """Connection settings for read-only access to a remote database.

    A table is read with ``connections`` parallel range queries on the column given in ``split_columns``, which is
    keyed by ``OWNER.OBJECT``. The column must be an integer, decimal, date or timestamp. If none is configured, the
    database is queried for the eligible column with the highest cardinality. A table with no eligible column requires
    a single connection. ``options`` are passed to Spark's JDBC source and should hold the username and password.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_columns: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    quote: str = '"'

    def _query(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.options,
        }
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def read(self, spark: SparkSession, owner: str, name: str) -> DataFrame:
        """Read a remote table or view, with predicate pushdown and column pruning."""
        if not (
            _UNQUOTED_IDENTIFIER_PATTERN.fullmatch(owner)
            and _UNQUOTED_IDENTIFIER_PATTERN.fullmatch(name)
        ):
            raise InvalidArgumentError(f">>{owner}.{name}<< is not a plain table name")
        table = f"{owner}.{name}".upper()
        try:
            df = self._query(spark, table)
        except (Py4JJavaError, PySparkException) as error:
            if _is_connection_failure(error):
                raise LinkConnectionError(
                    f"the database that holds >>{table}<< cannot be reached"
                ) from error
            raise MissingSourceError(
                f"the remote source >>{table}<< cannot be read"
            ) from error

        if self.connections == 1:
            return df

        fields = (
            [find_field(df.schema, self.split_columns[table])]
            if table in self.split_columns
            else df.schema
        )
        candidates = [
            self._quoted(column.name)
            for column in fields
            if isinstance(column.dataType, _SPLITTABLE_TYPES)
        ]
        if not candidates:
            raise InvalidArgumentError(
                f">>{table}<< has no number or time to split on; use a link with one connection"
            )
        stats_query = "(SELECT COUNT(DISTINCT {0}) AS different, MIN({0}) AS low, MAX({0}) AS high FROM {1}) profile"
        column_stats = {
            column: self._query(spark, stats_query.format(column, table)).first()
            for column in candidates
        }
        split_col, (num_distinct, low, high) = max(
            column_stats.items(), key=lambda candidate: candidate[1][0]
        )
        return (
            self._query(
                spark,
                table,
                _build_range_predicates(split_col, low, high, self.connections),
            )
            if num_distinct
            else df
        )

    def _quoted(self, name: str) -> str:
        return self.quote + name.replace(self.quote, self.quote * 2) + self.quote
