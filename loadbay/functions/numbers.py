"""Rounding and aggregate functions that are robust to ties, constant input and very large groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative differences below this threshold are treated as accumulated floating-point error.
RELATIVE_TOLERANCE = 1e-12


def round_half_away(value: Column, scale: int = 2, tolerance: float = 1e-10) -> Column:
    """Round a double half away from zero, treating values within ``tolerance`` of a midpoint as ties."""
    return F.round(value + F.signum(value) * tolerance, scale)


def exact_sum(value: Column) -> Column:
    """Sum a bigint column as a decimal, supporting totals up to a million times the bigint range.

    High and low bits are summed separately to avoid per-row decimal arithmetic.
    """
    high_bits = F.shiftright(value, 20)
    low_bits = value.bitwiseAND(2**20 - 1)
    return F.sum(high_bits).cast("decimal(19,0)") * 2**20 + F.sum(low_bits)


def ceil_mean(counts: Column) -> Column:
    """Return the ceiling of the mean of non-negative integers, without converting to double."""
    num_values = F.nullif(F.count(counts), F.lit(0))
    return F.call_function("div", exact_sum(counts) + num_values - 1, num_values)


def sample_stddev(value: Column) -> Column:
    """Return the sample standard deviation, with 0 instead of null for a single value."""
    return F.when(F.count(value) == 1, 0.0).otherwise(F.stddev_samp(value))


def varies(value: Column) -> Column:
    """Return whether a group's values differ by more than floating-point noise."""
    return F.max(value) - F.min(value) > RELATIVE_TOLERANCE * F.max(F.abs(value))


def correlation(left: Column, right: Column) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    stddev_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(
        varies(left) & varies(right),
        F.try_divide(F.covar_pop(left, right), stddev_product),
    )
