"""Formatting and rounding of doubles: fixed-point strings, percentages and significant digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_string, lit, rint, signum, when

_VELTKAMP_SPLITTER = float((1 << 27) + 1)
_LARGEST_EXACT_POWER_OF_TEN = 22


def format_fixed_point(number: Column, decimals: int) -> Column:
    """Format a number to ``decimals`` (at most 11) decimal places, matching Python and C. Nulls are preserved.

    Spark's formatter rounds the shortest decimal representation half up, so it prints 2.675 as 2.68 although
    that double is below the midpoint. The exact rounding error of the scaling (Dekker, 1971) breaks such ties.
    """
    scale = 10.0**decimals
    scaled = number * scale
    split_product = number * _VELTKAMP_SPLITTER
    high = split_product - (split_product - number)
    error = (high * scale - scaled) + (number - high) * scale
    is_tie = F.abs(scaled - rint(scaled)) == 0.5
    rounded = rint(when(is_tie, scaled + signum(error) / 4).otherwise(scaled))
    return when(number.isNotNull(), format_string(f"%.{decimals}f", rounded / scale))


def format_percentage(fraction: Column, decimals: int = 2) -> Column:
    """Format a fraction as a percentage string such as ``41.50%``."""
    return concat(format_fixed_point(fraction * 100, decimals), lit("%"))


def round_significant_sql(number: str, digits: int) -> str:
    """Build SQL that rounds ``number`` to ``digits`` significant digits, returning the nearest double.

    Powers of ten are exact up to 1e22. The slower string conversion is only used for larger scale factors.
    """
    powers = ", ".join(
        f"1e{power}D" for power in range(_LARGEST_EXACT_POWER_OF_TEN + 1)
    )
    shift = f"if(abs({number}) < double('Infinity'), {digits - 1} - int(floor(log10(abs({number})))), NULL)"
    scale = f"array({powers})[abs(_shift)]"
    rounded = f"""CASE
        WHEN _shift IS NULL THEN {number}
        WHEN abs(_shift) > {_LARGEST_EXACT_POWER_OF_TEN} THEN double(format_string('%.{digits - 1}e', {number}))
        WHEN _shift >= 0 THEN rint({number} * {scale}) / {scale}
        ELSE rint({number} / {scale}) * {scale}
    END"""
    return f"transform(array({shift}), _shift -> {rounded})[0]"
