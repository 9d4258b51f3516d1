"""Predicates that select the rows to delete during loads and cleanups."""

import math
import operator
import re
from dataclasses import dataclass
from datetime import datetime, time, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from loadbay.errors import (
    InvalidArgumentError,
    MissingColumnError,
    InvalidPurgeRuleError,
)
from loadbay.functions.names import column, find_field
from loadbay.functions.times import timestamp_ntz_literal

COMPARISON_OPERATORS = {
    "<": operator.lt,
    ">": operator.gt,
    "<=": operator.le,
    ">=": operator.ge,
    "<>": operator.ne,
}

_SYSDATE_PATTERN = r"SYSDATE|TRUNC\(SYSDATE\)"
_DAYS_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def _truncate_to_day(timestamp: datetime) -> datetime:
    return datetime.combine(timestamp.date(), time.min)


def _parse_literal(text: str, data_type: DataType, as_of: datetime) -> Column:
    """Parse a configured value as a literal; raise ValueError if its format is unsupported for the data type."""
    if isinstance(data_type, NumericType) and re.fullmatch(
        r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)", text
    ):
        number = Decimal(text)
        # An integer literal keeps comparisons with integer columns eligible for Parquet predicate pushdown.
        return F.lit(
            int(number) if number == int(number) and abs(number) < 2**63 else number
        )
    if isinstance(data_type, StringType) and (
        string_match := re.fullmatch(r"'((?:[^']|'')*)'", text)
    ):
        return F.lit(string_match[1].replace("''", "'"))
    if isinstance(data_type, _TIME_TYPES):
        if date_match := re.fullmatch(r"DATE '([0-9]{4}-[0-9]{2}-[0-9]{2})'", text):
            return timestamp_ntz_literal(datetime.fromisoformat(date_match[1]))
        if offset_match := re.fullmatch(
            f"({_SYSDATE_PATTERN})-({_DAYS_PATTERN})", text
        ):
            base_time = (
                as_of if offset_match[1] == "SYSDATE" else _truncate_to_day(as_of)
            )
            return timestamp_ntz_literal(
                base_time - timedelta(days=float(offset_match[2]))
            )
    raise ValueError(f"the value has no form that suits {data_type.simpleString()}")


def _parse_expression(text: str, as_of: datetime) -> Column:
    """Parse trusted text as Spark SQL, resolving unquoted ``SYSDATE`` and ``TRUNC(SYSDATE)`` against ``as_of``."""
    base_times = {"SYSDATE": as_of, "TRUNC(SYSDATE)": _truncate_to_day(as_of)}

    def replace_sysdate(match: re.Match) -> str:
        if match["moment"] is None:
            return match[0]
        return f"TIMESTAMP_NTZ '{base_times[match['moment']] + timedelta(days=float(match['days'] or 0))}'"

    return F.expr(
        re.sub(
            rf"'[^']*'|\b(?P<moment>{_SYSDATE_PATTERN})(?P<days>-{_DAYS_PATTERN})?(?!\w)",
            replace_sysdate,
            text,
        )
    )


@dataclass(frozen=True)
class PurgeRule:
    """A rule that deletes rows where ``column operator value`` is true. Rows where the column is null are kept.

    A configured string must be a number, ``'quoted text'``, ``DATE 'yyyy-mm-dd'``, ``SYSDATE-n`` or
    ``TRUNC(SYSDATE)-n``, and must match the column's type. It is evaluated as SQL only if the caller sets
    ``trust_sql``, which allows expressions like ``ADD_MONTHS(SYSDATE,-6)``. Callers may also pass a ``Column``.
    """

    column: str
    operator: str
    value: str | Column

    @property
    def threshold_on(self) -> str | None:
        """The column name if the rule deletes all rows before or after a fixed cutoff time, otherwise None."""
        is_time_literal = isinstance(self.value, str) and re.fullmatch(
            f"DATE '[^']*'|({_SYSDATE_PATTERN})-{_DAYS_PATTERN}", self.value
        )
        return self.column if is_time_literal and self.operator != "<>" else None

    def condition(
        self, schema: StructType, as_of: datetime, trust_sql: bool = False
    ) -> Column:
        """Build the delete predicate for the given schema, using ``as_of`` as the current time."""
        try:
            if self.operator not in COMPARISON_OPERATORS:
                raise ValueError(
                    f"the operator is none of {' '.join(COMPARISON_OPERATORS)}"
                )
            field, value = find_field(schema, self.column), self.value
            if isinstance(value, str):
                value = (
                    _parse_expression(value, as_of)
                    if trust_sql
                    else _parse_literal(value, field.dataType, as_of)
                )
        except (MissingColumnError, ValueError, OverflowError) as error:
            rule = f"{self.column} {self.operator} {self.value}"
            raise InvalidPurgeRuleError(
                f"the purge rule >>{rule}<< is unusable: {error}"
            ) from error
        return COMPARISON_OPERATORS[self.operator](column(field.name), value)


def get_retention_cutoff(retention_days: float, as_of: datetime) -> datetime:
    """Return the midnight cutoff before which rows expire, rounding ``retention_days`` up to whole days."""
    if not retention_days > 0:
        raise InvalidArgumentError(
            f"the days to keep must be above zero, not >>{retention_days}<<"
        )
    return _truncate_to_day(as_of - timedelta(days=math.ceil(retention_days)))
