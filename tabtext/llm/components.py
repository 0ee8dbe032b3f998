"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tabtext.llm.rows import stored


def to_least(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link each node's neighbours, and itself, to the least of them.

    With `only_smaller` a node sees its smaller neighbours only; else it sees all, and only its
    larger neighbours are linked anew. Doing both in turn keeps components together, never adds
    links, and ends with each node linked to its component's least node alone.
    """
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    seen = links if only_smaller else links.unionByName(turned)
    least = seen.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = seen.join(least, "a")
    if only_smaller:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); a component is named by its least node.

    Each round is written to the shared folder, so a lost executor doesn't repeat earlier rounds.
    Self-links and repeated links don't matter; no links give an empty table.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, state(links)
    while now != before:
        links = stored(to_least(to_least(links, False), True), "links")
        before, now = now, state(links)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
