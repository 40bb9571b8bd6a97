"""Column expressions used by the operators, all evaluated in the JVM."""

from hierforecast.functions.numeric import (
    floor_at,
    nan_to_null,
    ratio_or_zero,
    round_half_even,
)

__all__ = ["floor_at", "nan_to_null", "ratio_or_zero", "round_half_even"]
