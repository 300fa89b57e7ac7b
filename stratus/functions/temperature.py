"""Temperature conversion with two-decimal rounding on the exact binary value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KELVIN_OFFSET = 273.15


def round_2dp(x: Column) -> Column:
    """Round a double to 2 decimals from its exact binary value, ties to even.

    ``format_number`` formats the exact value of the double with HALF_EVEN, so
    273.275 - 273.15 (stored just below 0.125) becomes 0.12 where ``round``
    would give 0.13. The thousands separators are dropped before the cast back,
    and a negative zero becomes 0.0.
    """
    rounded = F.translate(F.format_number(x, 2), ",", "").cast("double")
    return F.when(rounded == 0.0, F.lit(0.0)).otherwise(rounded)


def kelvin_to_celsius(kelvin: Column) -> Column:
    """``K - 273.15`` rounded to 2 decimals."""
    return round_2dp(kelvin - F.lit(KELVIN_OFFSET))


def kelvin_to_fahrenheit(kelvin: Column) -> Column:
    """``(K - 273.15) * 9 / 5 + 32`` from the unrounded difference, then rounded."""
    return round_2dp((kelvin - F.lit(KELVIN_OFFSET)) * F.lit(9) / F.lit(5) + F.lit(32))
