"""Table profiles as DataFrames: NULL counts, value frequencies, top-k, numeric summaries.

Frequencies are computed with partial (map-side) aggregation, so a value that holds a
large share of the rows is pre-counted inside each task before anything is shuffled.
Top-k selections use a ``row_number() <= k`` filter, which Spark turns into a
per-partition group limit ahead of the shuffle, so no task ever sees more than k rows
per group from each input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabtext.operators.cleaning import null_count_columns


def null_profile(df: DataFrame) -> DataFrame:
    """One row with the NULL count of every column, same names and order, in one pass.

    An empty table gives one row of NULLs rather than zeros.
    """
    return df.agg(*null_count_columns(df))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: n_rows (repeats included) and n_columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "n_columns", F.lit(len(df.columns)).cast("int")
    )


def value_counts(df: DataFrame, columns: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Rows per distinct value of the given columns; NULL is a value of its own."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_col))


def top_k(
    counts: DataFrame,
    k: int,
    count_col: str = "row_count",
    tie_break: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the k rows with the highest `count_col` (per `partition_by` group) and rank them.

    Ties at the cut are broken by `tie_break`, ascending, NULLs last, so the choice is
    repeatable. `rank_col` is 1 + the number of rows of the group with a strictly higher
    count, which is the same whether computed over the kept rows or over all of them.
    """
    order = [F.col(count_col).desc()] + [F.col(c).asc_nulls_last() for c in tie_break]
    part = [F.col(c) for c in partition_by]
    if part:
        pick = Window.partitionBy(*part).orderBy(*order)
        kept = counts.withColumn("_pick", F.row_number().over(pick)).where(F.col("_pick") <= k)
        kept = kept.drop("_pick")
    else:
        # Each task keeps its own top k; the final merge streams through a bounded queue.
        kept = counts.orderBy(*order).limit(k)
    rank_window = Window.partitionBy(*part).orderBy(F.col(count_col).desc())
    return kept.withColumn(rank_col, F.rank().over(rank_window).cast("int"))


def long_value_counts(
    df: DataFrame, columns: Sequence[str], k: int, name_col: str = "column_name"
) -> DataFrame:
    """Top-k most frequent values of several columns at once, in one scan and one shuffle.

    Columns are unpivoted to (column_name, value) pairs, counted together and ranked per
    column. Output: column_name, value, row_count, rank.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("string").alias("value")) for c in columns])
    )
    longform = df.select(pairs.alias("_p")).select(f"_p.{name_col}", "_p.value")
    counts = value_counts(longform, [name_col, "value"])
    return top_k(counts, k, tie_break=["value"], partition_by=[name_col]).select(
        name_col, "value", "row_count", "rank"
    )


def numeric_summary(df: DataFrame, columns: Sequence[str], name_col: str = "column_name") -> DataFrame:
    """Per column: n, mean, sample stddev, min and max over non-NULL values, in one pass.

    With fewer than two values the deviation is NULL; with none, every statistic but n.
    """
    aggs: list[Column] = []
    for i, c in enumerate(columns):
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(F.col(c).cast("double")).alias(f"mean{i}"),
            F.stddev_samp(F.col(c).cast("double")).alias(f"sd{i}"),
            F.min(c).alias(f"min{i}"),
            F.max(c).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias(name_col),
                F.col(f"n{i}").alias("n"),
                F.col(f"mean{i}").alias("mean"),
                # stddev_samp of a single value is NaN in Spark; report it as missing.
                F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")).alias("stddev"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.inline(rows))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of `columns`; NULL forms one value."""
    return df.select(*columns).distinct()


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any n rows of `df`."""
    return df.limit(n)
