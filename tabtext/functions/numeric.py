"""Column expressions for numbers that arrive as text and for durations between epochs.

All functions return native Spark expressions, so they stay inside whole-stage code
generation and never call into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as typed: optional sign, digits, optionally a dot and more digits.
# Group 1 is the integer part, which is what the lenient parse keeps. The pattern ends with \z
# because $ would also match before a final line break.
LENIENT_INTEGER_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?\z"

SECONDS_PER_DAY = 86400.0
SECONDS_PER_HOUR = 3600.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: str | Column) -> Column:
    """Parse text to a 32-bit integer the forgiving way.

    Surrounding spaces are trimmed, a fractional part is truncated toward zero
    ('1000.99' -> 1000, '-1.9' -> -1, '5.' -> 5), and anything else -- words, exponent
    forms, '.5', empty strings, values outside the int range -- becomes NULL.
    """
    digits = F.regexp_extract(F.trim(_col(c)), LENIENT_INTEGER_PATTERN, 1)
    return digits.try_cast("int")


def days_between(start: str | Column, end: str | Column, missing: float = -1.0) -> Column:
    """(end - start) / 86400 as an unrounded double; `missing` when either side is NULL.

    The subtraction is done in 64 bits so that two 32-bit epochs never wrap.
    """
    diff = _col(end).cast("bigint") - _col(start).cast("bigint")
    return F.coalesce(diff.cast("double") / F.lit(SECONDS_PER_DAY), F.lit(float(missing)))


def hours_between_rounded(
    start: str | Column, end: str | Column, decimals: int = 3, missing: float = -1.0
) -> Column:
    """(end - start) / 3600 rounded to `decimals` places with halves going up.

    Rounding is floor(h * 10^d + 0.5) / 10^d, so -0.0025 becomes -0.002 (not -0.003 as
    the half-away-from-zero rule of ``F.round`` would give). `missing` when either
    side is NULL; negative durations are kept.
    """
    scale = float(10**decimals)
    diff = _col(end).cast("bigint") - _col(start).cast("bigint")
    hours = diff.cast("double") / F.lit(SECONDS_PER_HOUR)
    rounded = F.floor(hours * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)
    return F.coalesce(rounded, F.lit(float(missing)))


def fill_double(c: str | Column, value: float = -1.0) -> Column:
    """NULL becomes `value`; NaN is left alone (unlike ``DataFrame.fillna``)."""
    return F.coalesce(_col(c), F.lit(float(value)))


def epoch_date(c: str | Column) -> Column:
    """UTC calendar date of epoch seconds, by arithmetic (independent of the session zone)."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(_col(c) / 86400).cast("int"))
