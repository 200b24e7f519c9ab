"""Numeric column expression helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOLERANCE = 1e-9

# Adding and then subtracting this offset rounds a value to a multiple of 2**-22.
_ROUNDING_OFFSET = 1.5 * 2**30


def reproducible_sum(value: Column) -> Column:
    """Compute a floating-point sum that is independent of row order (Demmel and Nguyen, 2013).

    Required for results used as shuffle keys, where a task retry could otherwise send a row to a different partition.
    Each term is split into high- and low-order parts, which sum exactly for tens of thousands of typical-sized values.
    """
    high_part = value + _ROUNDING_OFFSET - _ROUNDING_OFFSET
    return F.sum(high_part) + F.sum(value - high_part)


def snap_to_zero(value: Column, tolerance: float = TOLERANCE) -> Column:
    """Replace values within ``tolerance`` of zero with zero, to remove floating-point cancellation error."""
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def equal_width_bin(value: Column, low: float, high: float, bins: int) -> Column:
    """Return the zero-based index of ``value`` in equal-width bins from ``low`` to ``high`` (inclusive)."""
    if high == low:
        return F.lit(0)
    return F.least(
        F.floor(bins * (value - low) / (high - low) + TOLERANCE), F.lit(bins - 1)
    ).cast("int")


def bin_edge(index: Column, low: float, high: float, bins: int) -> Column:
    """Return the lower edge of a bin from :func:`equal_width_bin`."""
    return low + index * (high - low) / bins


def pearson(x: Column, y: Column, tolerance: float = TOLERANCE) -> Column:
    """Compute Pearson correlation, or null if either column is constant. Magnitudes below ``tolerance`` count as 0."""
    min_range = F.least(F.max(x) - F.min(x), F.max(y) - F.min(y))
    both_vary = (min_range > 0) & (min_range >= tolerance)
    correlation = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return F.when(
        both_vary,
        snap_to_zero(
            F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)), tolerance
        ),
    )
