"""Joining documents whose sets of word n-grams are similar, exactly, by their Jaccard index.

1. Each document becomes its set of hashed n-grams. Equal sets go on as one.
2. Two similar sets differ in few n-grams, by a bound that follows from their sizes. The n-grams are
   dealt into more parts than that, so similar sets agree on several whole parts. Sets that share the
   hashes of enough parts belong to one family; documents that only quote the same passage share fewer.
3. In each block of a family, which has a bounded size, the document by n-gram incidence matrix is
   multiplied by its transpose. The products are the overlaps; pairs below the bound that their
   sizes set are dropped, and the others are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tabtext.llm.components import connected
from tabtext.llm.rows import packed, read, stored, unpacked

#: Lower-cases A to Z and makes all ASCII white space a blank.
NORMAL = bytes.maketrans(bytes(range(65, 91)) + b"\t\n\x0b\x0c\r", bytes(range(97, 123)) + b"     ")
BASE = 0x9E3779B97F4A7C15
PIECE = 1 << 20
#: A block of a family holds about so many n-grams and documents.
BLOCK_NGRAMS, BLOCK_DOCUMENTS = 2_000_000, 2_000
#: About so many sets of a family are compared with all its others.
SHARED_SETS = 20
COLUMNS = 4096
#: Tables of up to so many rows, of 40 bytes at most, are broadcast.
BROADCAST_ROWS = 1_000_000


def powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


POWERS, INVERSES = powers(BASE, PIECE), powers(pow(BASE, -1, 1 << 64), PIECE)
LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word, from sums over the bytes; long texts are taken in pieces that end at a blank."""
    data, found, at = (text or "").encode("utf-8", "replace").translate(NORMAL), [], 0
    begun, length = np.zeros(1, np.uint64), 0  # the sum and length so far of a word that goes on in the next piece
    while at < len(data):
        end = len(data) if len(data) - at <= PIECE else data.rfind(b" ", at, at + PIECE)
        if end <= at:  # a word longer than a piece
            end = at + PIECE
        piece = np.frombuffer(data, np.uint8, end - at, at)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], piece != 32, [False]])))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTERS[piece] * POWERS[:len(piece)], dtype=np.uint64)])
        words = (sums[edges[1::2]] - sums[edges[::2]]) * INVERSES[edges[::2]]
        if length:
            words[:1] = words[:1] * np.uint64(pow(BASE, length, 1 << 64)) + begun
        if end < len(data) and data[end] != 32 and data[end - 1] != 32:
            begun, length, words = words[-1:], length * int(edges[-2] == 0) + int(edges[-1] - edges[-2]), words[:-1]
        else:
            length = 0
        found.append(mixed(words))
        at = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def ngram_set(text: str | None, width: int) -> np.ndarray:
    """The sorted hashes of a text's distinct n-grams; a shorter text is one n-gram, one without words has none."""
    words = word_hashes(text)
    size = min(width, len(words))
    if not size:
        return words
    runs = words[:len(words) - size + 1]
    for i in range(1, size):
        runs = mixed(runs * np.uint64(BASE) + words[i:len(words) - size + 1 + i])
    return np.unique(runs)


def size_classes(least_percent: int, size: int) -> Iterator[int]:
    """The largest size of each class in which a set of `size` may meet a similar one at least as large."""
    top, largest = 1, size * 100 // least_percent
    while True:
        if top >= size:
            yield top
        if top >= largest:
            return
        top = max(top + 1, top * 13 // 10)


def part_keys(ngrams: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Hashes of parts of a set, and how many of them any set with a Jaccard index of `percent` or more shares.

    For each size class the n-grams are dealt into half as many parts again as two similar sets can
    differ in. Only the fullest parts give keys: parts of one or two n-grams are shared by chance, or
    with any document that quotes the same passage. Both sets rank parts by size and hash alike, so the
    fullest of those they agree on are among the keys of both.
    """
    def differing(total: int) -> int:
        return (100 - percent) * total // (100 + percent)

    size, keys, shared = len(ngrams), [], []
    least = differing(2 * -(-percent * size // 100)) // 8 + 1
    for top in size_classes(percent, size):
        parts = differing(2 * top) * 3 // 2 + 1
        bound = differing(size + min(top, size * 100 // percent))
        salt = mixed(np.array([top], np.uint64))
        part = ((ngrams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        found = mixed(np.add.reduceat(mixed(ngrams ^ salt), first) + part[first] * np.uint64(BASE))
        kept = bound + 1 + bound // 8
        if len(first) > kept:
            fullness = np.minimum(np.diff(first, append=size), 255).astype(np.uint64)
            rank = (fullness << np.uint64(56)) | (found >> np.uint64(8))
            found = found[np.argpartition(rank, len(first) - kept)[len(first) - kept:]]
        keys.append(found)
        if len(first) <= bound:
            # So many parts are empty that similar sets might agree on empty ones only. They share one
            # of the first n-grams, in the order of the hashes.
            keys.append(mixed(ngrams[:size - -(-percent * size // 100) + 1] + salt))
        shared.append(max(1, min(least, len(first) - bound)))
    return np.concatenate(keys), min(shared)


def signed(value: np.ndarray) -> np.ndarray:
    return value.view(np.int64)


def set_hash(ngrams: np.ndarray) -> int:
    """One number for a set of n-grams; equal sets have equal ones."""
    return int(signed(mixed(np.sum(mixed(ngrams), keepdims=True)))[0])


def describe(documents: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_id) of every document; without words, the last is null."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_hash(s) if len(s) else None)
                     for s in (ngram_set(text.as_py(), width) for text in batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([n for n, _ in found], pa.int64()), pa.array([i for _, i in found], pa.int64())],
                ["doc_id", "n_shingles", "set_id"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(sets, f"doc_id {kind}, n_shingles long, set_id long")


def keyed_sets(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """(set_id, key, least): a row for each key of a document's set, with how many keys a similar set shares."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                ids, keys, least = [], [], []
                for text in batch["text"].slice(start, 200):
                    ngrams = ngram_set(text.as_py(), width)
                    if len(ngrams):
                        found, shared = part_keys(ngrams, percent)
                        ids.append(np.full(len(found), set_hash(ngrams)))
                        keys.append(signed(found))
                        least.append(np.full(len(found), shared, np.int32))
                if ids:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c)) for c in (ids, keys, least)], ["set_id", "key", "least"])

    return documents.select("text").mapInArrow(rows, "set_id long, key long, least int")


def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link all sets that share a key, in a table sorted by key, to the first of them, itself included."""
    last = None  # the last key, its first set, that set's `least`, and whether it has been linked
    for batch in batches:
        keys, sets, least = (batch[c].to_numpy() for c in ("key", "set_id", "least"))
        if not len(keys):
            continue
        if last is not None and last[0] == keys[0] and not last[3]:
            # The first set waited for a second one at the end of the batch before.
            keys, sets, least = (np.concatenate([[v], c]).astype(c.dtype) for v, c in zip(last[:3], (keys, sets, least)))
            last = None
        first = np.concatenate([[last is None or keys[0] != last[0]], keys[1:] != keys[:-1]])
        at = np.maximum.accumulate(np.where(first, np.arange(len(keys)), -1))
        hubs = np.where(at < 0, last[1] if last else 0, sets[at])
        several = ~first | np.append(~first[1:], False)
        last = (keys[-1], hubs[-1], least[-1], bool(several[-1]))
        if several.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(c[several]) for c in (sets, hubs, least)], ["a", "b", "least"])


def candidate_families(keyed: DataFrame) -> DataFrame:
    """(node, component) for the sets that share enough keys with others to be similar to one.

    Documents that only quote the same passage share few keys and are left out here, however many they are.
    """
    keyed = keyed.repartition("key").sortWithinPartitions("key")
    shared = stored(keyed.mapInArrow(stars, "a long, b long, least int").groupBy("a", "b").agg(
        F.count("*").alias("keys"), F.max("least").alias("least")), "shared-keys")
    enough = stored(shared.groupBy("a").agg(F.sum("keys").alias("keys"), F.max("least").alias("least")).where(
        "keys >= least").select("a"), "candidates")
    families = connected(shared.join(enough, "a", "left_semi").select("a", "b"))
    return families.join(enough, families["node"] == enough["a"], "left_semi")


def linked(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """(document, representative) for the documents that links join, by number.

    Only n-grams that two sets share are columns of the incidence matrix. A set that shares too few of
    its own with all others together can't be similar to any, and is left out first: documents that
    have only a passage in common end here. The matrix is multiplied in blocks of columns, and the
    overlaps add up.
    """
    numbers = np.arange(len(sets))
    while True:
        sizes = np.array([len(s) for s in sets])
        _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(len(sets)), sizes), counts[column] > 1
        enough = 100 * np.bincount(row[shared], minlength=len(sets)) >= percent * sizes
        if enough.all():
            break
        numbers, sets = numbers[enough], [s for s, e in zip(sets, enough) if e]
        if len(sets) < 2:
            return
    number = np.cumsum(counts > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int((counts > 1).sum()), COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        block = np.zeros((len(sets), COLUMNS if len(sets) > 8 else min(COLUMNS, column[high - 1] + 1 - start)), np.float32)
        block[row[low:high], column[low:high] - start] = 1
        overlaps += (block @ block.T).astype(np.int64)  # at most COLUMNS, so exact
    links = overlaps * (100 + percent) >= percent * np.add.outer(sizes, sizes)
    left = np.ones(len(sets), bool)
    for root in range(len(sets)):
        if left[root]:
            reached = np.zeros(len(sets), bool)
            fresh = np.arange(len(sets)) == root
            while fresh.any():
                reached |= fresh
                fresh = links[fresh].any(axis=0) & ~reached
            left &= ~reached
            yield from ((int(numbers[i]), int(numbers[root])) for i in np.flatnonzero(reached) if i != root)


def block_links(documents: DataFrame, placed: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between the sets that share a task; `placed` has doc_id, set_id and an array `tasks` of numbers."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["task"].to_pylist(), batch["set_id"].to_pylist(), batch["text"]))
        for _, group in groupby(rows, lambda row: row[0]):
            sets = {}
            for _, set_id, text in group:
                if set_id not in sets:
                    ngrams = ngram_set(text.as_py(), width)
                    if set_hash(ngrams) == set_id:  # else another text that repeats the id
                        sets[set_id] = ngrams
            ids = list(sets)
            found = [(ids[a], ids[b]) for a, b in linked(list(sets.values()), percent)] if len(ids) > 1 else []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    dealt = documents.join(small_or_whole(placed), "doc_id").select(F.explode("tasks").alias("task"), "set_id", "text")
    return dealt.repartition("task").sortWithinPartitions("task").mapInArrow(links, "a long, b long")


def in_blocks(members: DataFrame, group: list[str]) -> DataFrame:
    """Add `blocks`, into how many blocks of bounded size each group is cut, and `block`, a set's own one."""
    totals = members.groupBy(*group).agg(F.count("*").alias("sets"), F.greatest(
        F.ceil(F.sum("n_shingles") / BLOCK_NGRAMS), F.ceil(F.count("*") / BLOCK_DOCUMENTS)).alias("blocks"))
    return members.join(totals, group).withColumn("block", F.pmod("set_id", F.col("blocks")))


def family_links(documents: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that join the similar sets of each family; `members` has doc_id, set_id, n_shingles and family.

    Most sets of a large family are near copies of each other. So each set is first compared within its
    own block and with a few sets of the family that go to all its blocks. That joins most of the family
    into one group, its main one. Pairs within that group need no comparison any more. The other sets
    are compared with all sets outside their block, so no link between groups is missed, and the texts
    that move grow with the family and not with its square, unless it has many groups.
    """
    task = lambda *parts: F.xxhash64("family", *parts)
    blocks = stored(in_blocks(members, ["family"]).where("sets > 1"), "blocks")
    everywhere = F.pmod(F.xxhash64("set_id"), F.col("sets")) < SHARED_SETS
    every_block = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda i: task(i))
    first = stored(block_links(documents, blocks.select("doc_id", "set_id", F.when(everywhere, every_block).otherwise(
        F.array(task("block"))).alias("tasks")), width, percent), "block-links")
    large = blocks.where("blocks > 1").select("doc_id", "set_id", "n_shingles", "family")
    if large.isEmpty():
        return first

    groups = connected(first.join(large, first["a"] == large["set_id"], "left_semi"))
    grouped = stored(large.join(groups, large["set_id"] == groups["node"], "left").select(
        *large.columns, F.coalesce("component", "set_id").alias("group")), "groups")
    main = grouped.groupBy("family", "group").count().groupBy("family").agg(F.max_by("group", F.struct("count", "group")).alias("main"))
    parts = stored(in_blocks(grouped.join(main, "family").withColumn("outside", F.col("group") != F.col("main")), [
        "family", "outside"]), "parts")
    others = parts.where("outside").groupBy("family").agg(F.max("blocks").alias("other_blocks"))
    # Every block of sets outside the main group meets every block of the family, those of its own kind once.
    numbers = lambda count: F.sequence(F.lit(0).cast("long"), F.col(count) - 1)
    meetings = F.transform(numbers("other_blocks"), lambda i: F.when(F.col("outside"), task(
        F.lit(True), F.least(i, F.col("block")), F.greatest(i, F.col("block")))).otherwise(task(F.lit(False), i, F.col("block"))))
    placed = stored(parts.join(others, "family").join(
        parts.where("not outside").groupBy("family").agg(F.max("blocks").alias("main_blocks")), "family").select(
        "doc_id", "set_id", F.when(F.col("outside"), F.concat(meetings, F.transform(
            numbers("main_blocks"), lambda j: task(F.lit(False), F.col("block"), j)))).otherwise(meetings).alias("tasks")), "meetings")
    return first.unionByName(block_links(documents, placed, width, percent))


def small_or_whole(df: DataFrame) -> DataFrame:
    """A stored table of a few integers a row, broadcast if its counted rows are few; else joins shuffle."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """One row per document: `doc_id`, `n_shingles` and `component_id`, the least id that links reach.

    Documents are linked if their sets of `width`-word n-grams have a Jaccard index of `percent` in a
    hundred or more. Words are separated by ASCII white space, and A to Z count as lower case.
    Documents without words, null ones included, are linked with nothing. Ids should be unique; rows
    that repeat one stay. No pair is missed, however large a group of copies is.
    """
    documents = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    described = stored(describe(documents, width), "ngram-sets")
    first = stored(described.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")), "distinct-sets")
    # Of equal sets only the first one's keys go on.
    distinct = documents.join(small_or_whole(first.select("doc_id")), "doc_id", "left_semi")
    families = candidate_families(keyed_sets(distinct, width, percent))

    members = stored(first.join(families, first["set_id"] == families["node"]).select(
        "doc_id", "set_id", "n_shingles", F.col("component").alias("family")), "families")
    groups = connected(family_links(documents, members, width, percent))

    named = first.join(groups, first["set_id"] == groups["node"]).select("set_id", "component", "doc_id")
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    known = stored(named.join(least, "component").select("set_id", "component_id"), "components")
    # Copies of one text may be a large part of all rows: sets without links to other sets need their least id too.
    alone = first.select("set_id", F.col("doc_id").alias("own_id"))
    ids = alone.join(known, "set_id", "left").select("set_id", F.coalesce("component_id", "own_id").alias("component_id"))
    return described.join(ids, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """The documents without near copies: of each linked group the one with the least id stays."""
    groups = similar_documents(documents, width, percent, id_column, text_column)
    copies = groups.where("component_id <> doc_id").select("doc_id")
    rows = packed(documents)
    return unpacked(rows.join(copies, rows["row"].getField(id_column) == copies["doc_id"], "left_anti"))


def link_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose sets of three-word n-grams overlap by 90% or more."""
    return similar_documents(read(spark, folder, "documents"), width=3, percent=90)
