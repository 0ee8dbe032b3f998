"""Column expressions that repair category codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_from(value: str | Column, fallback: str | Column, stray: str = "False") -> Column:
    """Take `fallback` where `value` holds exactly the stray marker, else keep `value`.

    The match is case-sensitive and untrimmed: 'false' and ' False' stay as they are.
    NULL stays NULL. Used to recover a country that an export shifted into the
    currency column, leaving the string 'False' behind.
    """
    v = _col(value)
    return F.when(v == F.lit(stray), _col(fallback)).otherwise(v)


def code_of_length(c: str | Column, length: int = 3) -> Column:
    """Keep a code only when it has exactly `length` characters (spaces count), else NULL."""
    v = _col(c)
    return F.when(F.length(v) == length, v)
