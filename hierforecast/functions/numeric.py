"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant 2^27 + 1: splits a double into two halves whose
# products are exact, so x * 10^d can be carried as an exact sum of two doubles.
_SPLIT = 134217729.0


def _two_product_error(x: Column, c: float, p: Column) -> Column:
    """Exact rounding error of p = x * c (Dekker's algorithm, no fused multiply-add)."""
    t = x * F.lit(_SPLIT)
    x_hi = t - (t - x)
    x_lo = x - x_hi
    tc = c * _SPLIT
    c_hi = tc - (tc - c)
    c_lo = c - c_hi
    return ((x_hi * F.lit(c_hi) - p) + x_hi * F.lit(c_lo) + x_lo * F.lit(c_hi)) + x_lo * F.lit(c_lo)


def round_half_even(col: Column | str, decimals: int = 0) -> Column:
    """Round a double half to even on its exact decimal value.

    The decimal value of the double decides: 1.015 is stored just below
    1.015, so it rounds to 1.01, and 2.5 rounds to 2. Scaling by 10^d in
    floating point can land exactly on a half where the true product is not,
    so the product's exact error term breaks such ties.
    """
    x = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** decimals)
    p = x * F.lit(scale)
    nearest = F.rint(p)
    on_half = F.abs(p - nearest) == F.lit(0.5)
    err = _two_product_error(x, scale, p)
    tie_broken = (F.when(err > 0, F.ceil(p).cast("double"))
                  .when(err < 0, F.floor(p).cast("double"))
                  .otherwise(nearest))
    scaled = F.when(on_half, tie_broken).otherwise(nearest)
    return F.when(x.isNull() | F.isnan(x), x).otherwise(scaled / F.lit(scale))


def floor_at(col: Column | str, lower: float = 0.0) -> Column:
    """Values below `lower` become `lower`; NULL stays NULL (unlike greatest)."""
    x = F.col(col) if isinstance(col, str) else col
    return F.when(x < F.lit(lower), F.lit(lower)).otherwise(x)


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; every other value is unchanged."""
    x = F.col(col) if isinstance(col, str) else col
    return F.nanvl(x, F.lit(None).cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den, or 0 when the denominator is 0 (NULL stays NULL)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(F.try_divide(num, den))
