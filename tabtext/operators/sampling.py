"""Seeded sampling and splits that repeat exactly whatever the partitioning.

Each row draws its own uniform number from a hash of the seed and a stable row key
(see :func:`tabtext.sources.tables.read_table_with_row_key`), instead of from a
per-partition random generator. A sample is then a narrow filter: no shuffle, no
dependence on task order, and copies of a row are drawn independently because their
keys differ.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stable_uniform(seed: int, *cols: str | Column, salt: str = "") -> Column:
    """A uniform double in [0, 1) that depends only on the seed, salt and given columns."""
    parts = [F.lit(int(seed)), F.lit(salt)] + [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def class_fraction(label: str, fractions: Mapping) -> Column:
    """The keep probability of each row's class; classes not listed get 0."""
    expr = None
    for value, fraction in fractions.items():
        cond = F.col(label) == F.lit(value)
        expr = F.when(cond, F.lit(float(fraction))) if expr is None else expr.when(cond, F.lit(float(fraction)))
    return expr.otherwise(F.lit(0.0)) if expr is not None else F.lit(0.0)


def stratified_sample(df: DataFrame, label: str, fractions: Mapping, seed: int, key: str, salt: str = "sample") -> DataFrame:
    """Keep each row with its class's probability, drawn from (seed, salt, key)."""
    return df.where(stable_uniform(seed, key, salt=salt) < class_fraction(label, fractions))


def mark_sample(df: DataFrame, label: str | None, fractions: Mapping | float, seed: int, key: str, salt: str, flag: str) -> DataFrame:
    """Add boolean `flag`: whether the row is drawn (per class when `label` is given)."""
    if label is None:
        fraction = F.lit(float(fractions))
    else:
        fraction = class_fraction(label, fractions)
    return df.withColumn(flag, stable_uniform(seed, key, salt=salt) < fraction)


def row_fingerprint(columns: Sequence[str]) -> list[Column]:
    """Two independent 64-bit hashes of the whole row over `columns` (a 128-bit fingerprint).

    The NULL pattern is hashed too, since Spark's row hashes skip NULL values (so that
    (NULL, 'a') and ('a', NULL) would otherwise hash alike). Two different rows share a
    fingerprint with probability about 2^-128 per pair.
    """
    nulls = F.array(*[F.col(c).isNull() for c in columns])
    cols = [F.col(c) for c in columns]
    return [F.xxhash64(F.lit(salt), nulls, *cols).alias(f"_fp{salt}") for salt in (1, 2)]


def distinct_except(candidates: DataFrame, exclude: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows of `candidates` (over `columns`) that equal no row of `exclude`.

    Set difference (``EXCEPT DISTINCT``: NULLs compare equal, repeats collapse) as an
    anti join on row fingerprints: only the candidates travel with their contents; the
    excluded side sends 16 bytes per distinct row. Both sides are deduplicated with
    partial aggregation first, so copies of a very common row never pile up in one task.
    """
    fp = ["_fp1", "_fp2"]
    left = candidates.select(*columns, *row_fingerprint(columns))
    left = left.groupBy(*fp).agg(*[F.first(c, ignorenulls=False).alias(c) for c in columns])
    right = exclude.select(*row_fingerprint(columns)).distinct()
    return left.join(right, fp, "left_anti").select(*columns)


def rows_not_in(marked: DataFrame, columns: Sequence[str], flag: str) -> DataFrame:
    """Distinct rows over `columns` that equal no row whose `flag` is true."""
    return distinct_except(marked.where(~F.col(flag)), marked.where(F.col(flag)), columns)


def train_test_split(
    df: DataFrame, label: str, fractions: Mapping, seed: int, key: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Stratified train sample and its complement as distinct rows.

    Train keeps each row with its class's probability (repeats as drawn). Test holds
    each distinct row over `columns` that equals no train row, once. Every distinct row
    therefore lands in exactly one of the two.
    """
    marked = mark_sample(df, label, fractions, seed, key, "sample", "_train")
    train = marked.where(F.col("_train")).drop("_train")
    test = rows_not_in(marked, columns, "_train")
    return train, test


def holdout_split(df: DataFrame, ratio: float, seed: int, key: str) -> tuple[DataFrame, DataFrame]:
    """One unstratified split: a share `ratio` of rows for fitting, the rest for scoring."""
    marked = mark_sample(df, None, ratio, seed, key, "holdout", "_fit")
    return marked.where(F.col("_fit")).drop("_fit"), marked.where(~F.col("_fit")).drop("_fit")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin `df` over the cluster when it has fewer partitions than cores.

    Small inputs stored as one row group arrive as one partition; iterative model
    fitting over them would then use a single core. Large inputs already have enough
    partitions and pass through untouched, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
