"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

Spark's ``date_trunc``, ``unix_micros`` and ``date_format`` convert through the session time zone,
which shifts times that fall into a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the logs."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a datetime."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def interval_seconds(interval: Column) -> Column:
    """Convert a day-time interval to exact seconds, regardless of its declared fields."""
    return interval.cast("interval day to second").cast("decimal(18,6)")


def interval_micros(interval: Column) -> Column:
    """Convert a day-time interval, the type used for run log durations, to microseconds."""
    # Casting to long drops fractional seconds. Converting them separately is much faster than decimal arithmetic.
    interval = interval.cast("interval day to second")
    whole_seconds = interval.cast("long")
    remainder = interval - whole_seconds.cast("interval second")
    return whole_seconds * MICROS_PER_SECOND + (remainder * MICROS_PER_SECOND).cast(
        "long"
    )


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return interval_micros(timestamp - timestamp_ntz_literal(EPOCH))


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz``."""
    return timestamp_ntz_literal(EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * micros


def to_period_index(micros: Column, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing an instant, counted from the Unix epoch."""
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(period_micros)), F.lit(period_micros)
    )


def to_epoch_hour(timestamp: Column) -> Column:
    """Return the index of the hour containing a timestamp, counted from the Unix epoch."""
    return to_period_index(epoch_micros(timestamp), MICROS_PER_HOUR)


def micros_to_seconds(micros: Column) -> Column:
    """Convert microseconds to fractional seconds."""
    return micros.cast("double") / MICROS_PER_SECOND
