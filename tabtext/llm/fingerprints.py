"""Fingerprints that tell how much two versions of a text have in common.

A text becomes the set of its passages' digests, and its fingerprint is an invertible Bloom lookup sketch
of them. Each digest is added, by exclusive or, to one cell in each of three rows. Adding it again removes
it: the sketches of two versions, cell by cell, leave a sketch of the passages that only one of them has.
A cell with one digest gives it away; taken out of its other cells, it uncovers further ones. If that ends
before the sketch is empty, too much differs for its size, and it is tried again with larger ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tabtext.llm.rows import read, stored

#: Cells in a row of a fingerprint's sketch.
CELLS = 8
#: A larger sketch is cut into parts of so many passages, on average; cells in a row of a part, and those
#: with which a part is tried again.
PART, PART_CELLS = 4, (4, 16, 256)
ROUNDS = 10
OPENING_LINES = 2


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def checked(upper: Column) -> Column:
    """A digest with these upper 48 bits: the lower 16 follow from them, and the last one is always set."""
    check = F.xxhash64(upper).bitwiseAND(0xFFFF).bitwiseOR(1)
    return F.shiftleft(upper, 16).bitwiseOR(check)


def digests(text: Column) -> Column:
    """The sorted digests of a text's passages: its lines, of which the first two are cut after full stops, so
    that short texts have several passages too. Blank ones don't count."""
    stops = lambda line: F.replace(F.replace(line, F.lit(". "), F.lit(".\n")), F.lit("。"), F.lit("。\n"))
    opening = F.substring_index(text, "\n", OPENING_LINES)
    passages = F.concat(F.split(stops(opening), "\n"), F.split(F.substring(text, F.length(opening) + 1, F.length(text)), "\n"))
    passages = F.filter(F.transform(passages, lambda p: F.trim(p)), lambda p: p != "")
    return F.sort_array(F.array_distinct(F.transform(passages, lambda p: checked(F.shiftright(F.xxhash64(p), 16)))))


def with_digests(rows: list[Column], found: Column, size: int) -> list[Column]:
    """The rows of a sketch after some digests are added, or taken out. Each row goes by other bits of them."""
    return [F.transform(row, lambda cell, column: F.aggregate(found, cell, lambda value, d: F.when(
        F.shiftright(d, 16 + 8 * number).bitwiseAND(size - 1) == column, value.bitwiseXOR(d)).otherwise(value)))
        for number, row in enumerate(rows)]


def sketch(found: Column, size: int = CELLS) -> Column:
    """A sketch of a set of digests: three rows of `size` cells."""
    empty = F.array_repeat(F.lit(0).cast("long"), size)
    return F.array(*with_digests([empty] * 3, found, size))


def peeled(cells: Column, size: int = CELLS) -> Column:
    """How many digests a sketch holds; null if they can't all be told apart.

    Several digests in a cell can look like one. That one turns up again later: what is found twice is nothing.
    """
    def step(state: Column, _: Column) -> Column:
        single = F.array_distinct(F.filter(F.flatten(state["rows"]), lambda cell: (
            cell != 0) & (checked(F.shiftright(cell, 16)) == cell)))
        taken = let(single, lambda found: F.struct(
            F.array(*with_digests([F.get(state["rows"], F.lit(i)) for i in range(3)], found, size)).alias("rows"),
            F.concat(F.array_except(state["found"], found), F.array_except(found, state["found"])).alias("found"),
            (F.size(found) == 0).alias("ended")))
        return F.when(state["ended"], state).otherwise(taken)

    start = F.struct(cells.alias("rows"), F.array().cast("array<long>").alias("found"), F.lit(False).alias("ended"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda state: F.when(
        F.forall(F.flatten(state["rows"]), lambda cell: cell == 0), F.size(state["found"])))


def differing_in_part(both: Column) -> Column:
    """How many digests occur once in a short array that holds those of two versions."""
    # Digests that share all their cells in every size are counted as they are; none occurs more than twice.
    return F.coalesce(*[peeled(sketch(both, size), size) for size in PART_CELLS],
                      2 * F.size(F.array_distinct(both)) - F.size(both))


def differing(one: Column, other: Column) -> Column:
    """How many digests only one of two sets holds, by a sketch in parts, each for a range of digests.

    The starts of the ranges are sorted in among the digests. They are even, and digests are odd.
    """
    bits = F.greatest(F.lit(1), F.ceil(F.log2((F.size(one) + F.size(other) + 1) / PART)).cast("int"))

    def in_parts(bits: Column) -> Column:
        half = F.call_function("shiftleft", F.lit(1).cast("long"), bits - 1)
        starts = F.transform(F.sequence(-half, half - 1), lambda i: F.call_function("shiftleft", i, F.lit(64) - bits))
        return let(F.sort_array(F.concat(one, other, starts)), lambda ordered: let(
            F.filter(F.transform(ordered, lambda d, i: F.when(d.bitwiseAND(1) == 0, i)), lambda i: i.isNotNull()),
            lambda places: F.aggregate(F.transform(F.transform(places, lambda place, i: F.slice(
                ordered, place + 2, F.coalesce(F.get(places, i + 1), F.size(ordered)) - place - 1)), differing_in_part),
                F.lit(0), lambda total, n: total + n)))

    return let(bits, in_parts)


def likeness(one: Column, other: Column, one_sketch: Column, other_sketch: Column) -> Column:
    """The share of passages, of all that two versions have, that both have; 1 if neither has any."""
    total = F.size(one) + F.size(other)
    between = F.zip_with(one_sketch, other_sketch, lambda a, b: F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)))
    apart = F.coalesce(peeled(between), differing(one, other))
    return F.when(total == 0, 1.0).otherwise(let(apart, lambda n: (total - n) / (total + n)))


def written(found: Column, cells: Column) -> Column:
    """A fingerprint as text: the number of passages, and the cells."""
    return F.concat_ws(":", F.size(found), F.array_join(F.transform(F.flatten(cells), lambda c: F.hex(c)), "."))


def predecessors(keys: DataFrame) -> DataFrame:
    """(key, before, n_before): for each row of (key, n_chars) the one before it, and for the first the last.

    Keys are sorted across all tasks. Only each task's last row is looked up from another task.
    """
    placed = stored(keys.repartitionByRange("key").sortWithinPartitions("key").select(
        "key", "n_chars", F.monotonically_increasing_id().alias("place")), "document-order")
    placed = placed.withColumn("task", F.shiftright("place", 33)).withColumn("own", F.struct("key", "n_chars"))
    ends = placed.groupBy("task").agg(F.max_by("own", "place").alias("end"))
    # One row for each task, so a single window can hold them.
    tasks = Window.orderBy("task")
    ends = ends.select(F.col("task").alias("in_task"), F.coalesce(F.lag("end").over(tasks), F.last("end").over(
        tasks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("end"))
    before = F.coalesce(F.lag("own").over(Window.partitionBy("task").orderBy("place")), "end")
    return placed.join(F.broadcast(ends), F.col("task") == F.col("in_task")).select("key", before.alias("before")).select(
        "key", F.col("before.key").alias("before"), F.col("before.n_chars").alias("n_before"))


def compare_versions(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every document and an edited version of it, whose last quarter is the next document's start.

    One row per document: `doc_id`, `n_chars`, `edited_sha256`, `fingerprint`, `edited_fingerprint`, and the
    likeness of its fingerprint to the edited version's, `near_edited`, and to the next document's,
    `near_next`. The next document is that of the next id; after the last comes the first. Null texts are
    empty. Null ids come first, documents of one id follow each other in a fixed order, and rows that repeat
    both id and text are one document, listed as often as it occurs.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("hash")).alias("key"), text.alias("text"))
    order = predecessors(rows.select("key", F.length("text").alias("n_chars")).distinct())
    rows = rows.withColumn("passages", digests(F.col("text"))).withColumn("cells", sketch(F.col("passages")))
    quarter = lambda n: F.floor(n / 4).cast("int")
    following = rows.join(order, "key").select(F.col("before").alias("key"), F.struct(
        F.left("text", quarter(F.col("n_before"))).alias("start"), "passages", "cells").alias("next"))
    pairs = rows.join(following.groupBy("key").agg(F.first("next").alias("next")), "key")
    length = F.length("text")
    edited = pairs.withColumn("edited", F.concat(F.left("text", length - quarter(length)), F.col("next.start")))
    edited = edited.withColumn("edited_passages", digests(F.col("edited"))).withColumn("edited_cells", sketch(F.col("edited_passages")))
    return edited.select(
        F.col("key.id").alias("doc_id"), length.cast("long").alias("n_chars"),
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        written(F.col("passages"), F.col("cells")).alias("fingerprint"),
        written(F.col("edited_passages"), F.col("edited_cells")).alias("edited_fingerprint"),
        likeness(F.col("passages"), F.col("edited_passages"), F.col("cells"), F.col("edited_cells")).alias("near_edited"),
        likeness(F.col("passages"), F.col("next.passages"), F.col("cells"), F.col("next.cells")).alias("near_next"))


def fingerprint_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Show for every document how well its fingerprint tells a later version from another document."""
    return compare_versions(read(spark, folder, "documents"))
