"""Generic cleaning steps over any table: parse, repair, filter, fill.

Every step is a narrow projection or filter, so a chain of them compiles to one
whole-stage-codegen span with no shuffle between the scan and the write.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabtext.functions import lenient_int


def parse_integers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace each text column in `columns` by its lenient 32-bit integer parse."""
    return df.withColumns({c: lenient_int(c) for c in columns})


def keep_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Keep rows whose `column` is one of `values`; NULL never matches."""
    return df.where(F.col(column).isin(list(values)))


def fill_missing(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Replace NULLs column by column; only NULL is replaced, NaN stays NaN."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in fills.items()})


def null_count_columns(df: DataFrame) -> list[Column]:
    """One aggregate per column of `df`: the number of rows where it is NULL.

    Summing a 0/1 flag (rather than counting) makes an empty table give NULLs,
    not zeros, which tells "no rows" apart from "no NULLs".
    """
    return [F.sum(F.col(c).isNull().cast("long")).alias(c) for c in df.columns]
