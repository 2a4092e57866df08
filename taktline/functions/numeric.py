"""Shared null handling, rounding and number formatting, so that all reports are consistent."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    format_number,
    lit,
    nanvl,
    replace,
    rint,
    stddev_pop,
    try_divide,
    when,
)

BASIS_POINTS = 10_000.0

# Relative tolerance for computed limits, needed because floating-point sums depend on row order.
ROUNDING_TOLERANCE = 1e-13


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise treat NaN as greater than every number."""
    return nanvl(value, lit(None).cast("double"))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_half_away(value: Column, decimals: int) -> Column:
    """Scale, round half away from zero and scale back, which any SQL engine reproduces bit for bit."""
    scale = 10.0**decimals
    return F.round(value * scale) / scale


def to_basis_points(ratio_col: str) -> Column:
    """Convert a four-decimal ratio to whole basis points, so that its sum is independent of row order."""
    return rint(col(ratio_col) * BASIS_POINTS)


def mean_ratio(ratio_col: str) -> Column:
    """Aggregate function: return the unweighted mean of a four-decimal ratio."""
    return avg(to_basis_points(ratio_col)) / BASIS_POINTS


def mean_per_mille(ratio_col: str) -> Column:
    """Aggregate function: return the mean of a four-decimal ratio in whole thousandths, rounding half to even."""
    return rint(try_divide(F.sum(to_basis_points(ratio_col)), count(ratio_col) * 10))


def varies(value: Column | str) -> Column:
    """Aggregate function: return whether a group has more than one distinct value."""
    return F.min(value) < F.max(value)


def stable_mean(value: Column | str) -> Column:
    """Aggregate function: return the mean, without floating-point error for a constant signal."""
    return when(varies(value), avg(value)).otherwise(F.min(value))


def stable_stddev(value: Column | str) -> Column:
    """Aggregate function: return the population standard deviation, exactly 0 for a constant signal."""
    return when(varies(value), stddev_pop(value)).when(count(value) > 0, 0.0)


def format_decimal(value: Column, decimals: int) -> Column:
    """Format a number with fixed decimal places and no thousands separator, regardless of locale."""
    return replace(format_number(value, decimals), lit(","))
