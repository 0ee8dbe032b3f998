"""Helpers shared by the operators: renamed inputs, packed rows, scratch tables, word arrays."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tabtext.sources.tables import work_folder

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table of that name under a folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def packed(df: DataFrame) -> DataFrame:
    """All columns inside one struct `row`, so that columns added beside it can never clash."""
    return df.select(F.struct(*[df[f"`{name}`"].alias(name) for name in df.columns]).alias("row"))


def unpacked(df: DataFrame, **replaced: Column) -> DataFrame:
    """The original columns again, in their order, with some of them replaced."""
    names = df.schema["row"].dataType.names
    return df.select(*[replaced[n].alias(n) if n in replaced else F.col("row").getField(n).alias(n) for n in names])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new shared folder and read it back: later steps don't repeat its work,
    and a lost executor costs none of it."""
    spark = df.sparkSession
    path = f"{work_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(value: Column) -> Column:
    """A value for filters to use as it is.

    The optimizer moves a filter below the columns it refers to, by putting their definitions into it.
    Arrays that a lambda refers to would then be computed again for each element. A value that isn't
    deterministic, as its condition here, stays in its place.
    """
    return F.when(F.monotonically_increasing_id() >= 0, value)


def white_space_words(text: Column) -> Column:
    """The maximal runs without ASCII white space; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def count_of(text: Column, chars: str) -> Column:
    """How many characters of a text a regular expression for one character matches."""
    return F.regexp_count(text, F.lit(chars)).cast("long")


def shifted_pairs(ordered: Column, step: int, join: Callable[[Column, Column], Column]) -> Column:
    """`join` of every element with the one `step` places after it."""
    size = F.greatest(F.size(ordered) - step, F.lit(0))
    return F.zip_with(F.slice(ordered, 1, size), F.slice(ordered, step + 1, size), join)


def with_window_hashes(df: DataFrame, hashes: str, width: int, name: str) -> DataFrame:
    """Add an array with one hash for each run of `width` consecutive word hashes, by position.

    Hashes of runs are built from those of two shorter runs, so the work for each word grows with
    the logarithm of the width. A text of fewer words has no run.

    Every step is a column of its own: a lambda then refers to a computed array. Inside one
    expression the array would be computed again for each element.
    """
    df, length = df.withColumn(name, F.col(hashes)), 1
    while length < width:
        step = min(length, width - length)
        df = df.withColumn(name, shifted_pairs(F.col(name), step, lambda a, b: F.xxhash64(a, b)))
        length += step
    return df
