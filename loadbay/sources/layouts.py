"""Partitioning strategies for stored tables, as SQL expressions to pass to ``StoredTable.create``."""

import calendar
import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.errors import InvalidArgumentError

PERIODS = ("day", "week", "month")
MAX_KEY_RANGES = 4096


def partition_by_period(time_column: str, period: str) -> str:
    """Partition by ``day``, ``week`` or ``month`` of a time column, so purges can drop or skip whole partitions."""
    if period not in PERIODS:
        raise InvalidArgumentError(
            f"the period is day, week or month, not >>{period}<<"
        )
    date_expr = f"CAST({time_column} AS DATE)"
    return date_expr if period == "day" else f"trunc({date_expr}, '{period}')"


def get_period_bounds(
    partition_by: str | None, time_column: str, label: str
) -> tuple[datetime, datetime] | None:
    """Return the inclusive start and end timestamps of a partition.

    Return None unless it is a date partition defined by ``partition_by_period`` on ``time_column``.
    """
    periods_by_expr = {
        partition_by_period(time_column, period).lower(): period for period in PERIODS
    }
    try:
        period = periods_by_expr[(partition_by or "").lower()]
        start = datetime.fromisoformat(label)
        days = {
            "day": 1,
            "week": 7,
            "month": calendar.monthrange(start.year, start.month)[1],
        }[period]
        return start, start + timedelta(days=days, microseconds=-1)
    except (KeyError, ValueError, OverflowError):
        return None


def partition_by_hash(keys: Sequence[str], num_buckets: int) -> str:
    """Partition by a hash of ``keys``, so changing a few keys affects only a few buckets."""
    return f"pmod(xxhash64({', '.join(keys)}), {num_buckets})"


def partition_by_key_range(df: DataFrame, key: str) -> str:
    """Partition by ranges of an integer key that increases over time, so recent changes affect few partitions.

    Both the number and size of the ranges grow with the square root of the row count. Later keys wrap around.
    """
    count, quartiles = df.agg(
        F.count(key), F.percentile_approx(key, [0.25, 0.75])
    ).first()
    num_ranges = min(math.isqrt(count) // 16 + 1, MAX_KEY_RANGES)
    range_width = 2 * (quartiles[1] - quartiles[0]) // num_ranges if count else 0
    return f"pmod({key} div {max(range_width, 1)}, {MAX_KEY_RANGES})"
