"""Cutting a corpus into shards of equal row counts that each hold the whole corpus's mixture.

Rows are put in a seeded random order within their source. A row's fraction of the way through its
source is its place in the whole, so sources interleave in proportion, and any even cut of that
sequence has every source in its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tabtext.llm.rows import read

#: Ranges into which each ranking is split, so that no task sorts more than a small part of a source.
RANGES = 4096


def ranked(df: DataFrame, group: str | None, place: str, ties: str, name: str) -> DataFrame:
    """Add each row's position from 0 in its group, ordered by `place`, a number spread over [0, 1).

    Each range of places is sorted by itself; the counts of the ranges before it give its offset.
    """
    keys = [group, "range"] if group else ["range"]
    df = df.withColumn("range", F.floor(F.col(place) * RANGES))
    before = Window.partitionBy(*keys[:-1]).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(*keys).count().select(*keys, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy(*keys).orderBy(place, ties)
    rows = df.withColumn("in_range", F.row_number().over(within) - 1)
    return rows.join(offsets, keys).withColumn(name, F.col("offset") + F.col("in_range")).drop(
        "range", "in_range", "offset")


def spread(*columns: Column | str) -> Column:
    """A number in [0, 1) drawn from a hash."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / float(1 << 52)


def shard(documents: DataFrame, n_shards: int = 16, seed: int = 0, id_column: str = "doc_id",
          source_column: str = "source", carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: `doc_id`, the carried columns, `shard` and `slot`, its place in the shard, from 0
    without gaps.

    Shards' row counts differ by one at most, and so do, nearly, those of each source. Null sources
    are one source. Null and repeated ids each get a place; carried columns, which must be sortable,
    tell the copies apart.
    """
    row = F.struct(F.col(id_column).alias("doc_id"), *carried).alias("row")
    rows = documents.select(row, F.xxhash64(source_column).alias("source"))
    rows = rows.withColumn("draw", spread(F.lit(seed), "row.doc_id"))
    placed = ranked(rows, "source", "draw", "row", "rank")
    sizes = rows.groupBy("source").agg(F.count("*").alias("size"))
    # A source's rows start at a random phase: small sources would else all meet at the same places.
    mixed = placed.join(sizes, "source").select(
        "row", ((F.col("rank") + spread(F.lit(seed), "source")) / F.col("size")).alias("fraction"))
    ordered = ranked(mixed, None, "fraction", "row", "position")
    total = F.lit(documents.count())
    number = F.floor(F.col("position") * n_shards / total)
    first = F.ceil(number * total / n_shards)
    return ordered.select("row.*", number.cast("int").alias("shard"), (F.col("position") - first).alias("slot"))


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of 16 shards, with its size and checksum for the shard writers."""
    documents = read(spark, folder, "documents")
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    facts = documents.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text).alias("text_crc32"))
    return shard(facts, carried=("size", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
