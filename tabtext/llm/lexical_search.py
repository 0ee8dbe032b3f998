"""Ranked lexical search: for each query, the documents whose terms match it best.

One pass over the corpus counts the query terms of every document; the counts are stored, and the
corpus-wide statistics follow from them. Each task then searches its own documents with the NRA
algorithm: the postings of all terms are read in the order of their impact, side by side, while every
document has a lower and an upper bound for its score. Reading stops when the best documents, their
ties and their scores are certain. The best of all tasks are the best of the corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tabtext.llm.rows import read, stored

#: Digits, ASCII letters in lower case and all bytes of other characters; everything else is a blank.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
PIECE = 1 << 20
#: Queries are answered in blocks that hold about so many terms, so that any number of them fits.
BLOCK_TERMS = 100_000
FIRST_READ = 64


def terms_of(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size."""
    data, at = (text or b"").translate(LETTERS), 0
    while at < len(data):
        end = data.find(b" ", at + PIECE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def query_blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """(id, terms) of each query, in blocks of bounded size."""
    block, held = [], 0
    for row in queries.toLocalIterator():
        terms = {term for part in terms_of((row["text"] or "").encode()) for term in part}
        block.append((row["id"], terms))
        held += len(terms)
        if held > BLOCK_TERMS:
            yield block
            block, held = [], 0
    if block:
        yield block


def count_terms(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, terms, counts) of each document: how many terms it has in all, and how often the
    numbered ones occur."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch["text"].cast(pa.binary()):
                size, counts = 0, Counter()
                for part in terms_of(text.as_py()):
                    size += len(part)
                    counts.update(map(numbers.get, part))
                counts.pop(None, None)
                sizes.append(size)
                found.append(counts)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array([[*c] for c in found], pa.list_(pa.int32())),
                 pa.array([[*c.values()] for c in found], pa.list_(pa.int64()))], ["doc_id", "n_terms", "terms", "counts"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(rows, f"doc_id {kind}, n_terms long, terms array<int>, counts array<long>")


class Postings:
    """The postings of a group of documents, by their place in the list of their term: first the
    greatest impact of each term, then the second of each, and so on."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_documents: int, n_terms: int):
        self.size = batch.num_rows
        terms, counts = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
        documents = np.repeat(np.arange(self.size), pc.list_value_length(batch["terms"]).to_numpy())
        # Python's integers can't overflow, whatever the corpus size.
        length = np.array([10 + 90 * n * n_documents // n_terms for n in batch["n_terms"].to_pylist()], np.int64)
        impact = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[documents]))
        order = np.lexsort((-impact, terms))
        first = np.flatnonzero(np.diff(terms[order], prepend=-1))
        place = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
        by_place = np.argsort(place, kind="stable")
        order = order[by_place]
        self.place, self.term, self.document = place[by_place], terms[order], documents[order]
        self.impact = impact[order].astype(float)  # integers below 2^53

    def best(self, wanted: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """The documents that may be among the k best with a score of `least` or more, and their exact
        scores. `wanted` tells for each term whether the query has it."""
        mine = np.flatnonzero(wanted[self.term])
        place, term, document, impact = self.place[mine], self.term[mine], self.document[mine], self.impact[mine]
        depth = FIRST_READ
        while True:
            end, after = np.searchsorted(place, [depth, depth + 1])
            # What each term can still add to a document that it hasn't been read for.
            ahead = np.zeros(len(wanted))
            ahead[term[end:after]] = impact[end:after]
            lower = np.bincount(document[:end], impact[:end], self.size)
            open_ = ahead.sum() - np.bincount(document[:end], ahead[term[:end]], self.size)
            if self.size >= k:
                least = max(least, np.partition(lower, -k)[-k])
            found = np.flatnonzero(lower + open_ >= least)
            if end == len(mine) or not open_[found].any():
                return found, lower[found]
            depth *= 2


def search_block(index: DataFrame, queries: list[set[int]], weights: np.ndarray, n_documents: int, n_terms: int,
                 k: int) -> DataFrame:
    """(query, doc_id, score): the k best documents of each task for each query, by its number."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries]
        kind = None
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            postings = Postings(batch, weights, n_documents, n_terms)
            rank = np.empty(batch.num_rows, np.int64)
            rank[pc.array_sort_indices(batch["doc_id"], null_placement="at_start")] = np.arange(batch.num_rows)
            for number, terms in enumerate(queries):
                wanted = np.zeros(len(weights), bool)
                wanted[list(terms)] = True
                held = best[number]
                found, scores = postings.best(wanted, k, -held[-1][0] if len(held) == k else 1)
                for i in np.lexsort((rank[found], -scores))[:k]:
                    doc_id = batch["doc_id"][int(found[i])].as_py()
                    held.append((-int(scores[i]), doc_id is not None, doc_id))
                best[number] = sorted(held)[:k]
        every = [(number, doc_id, -score) for number, held in enumerate(best) for score, _, doc_id in held]
        if every:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*every), (pa.int32(), kind, pa.int64()))], ["query", "doc_id", "score"])

    kind = index.schema["doc_id"].dataType.simpleString()
    return index.where("size(terms) > 0").mapInArrow(rows, f"query int, doc_id {kind}, score long")


def search(documents: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
           query_id_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents with the highest scores above 0 for each query.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A to Z count as lower
    case. A document's score is a sum of integers over the query's terms: rare terms weigh more, and
    repeats in long documents less. Equal scores rank by id, null ids first. Each row of the queries is a
    query of its own, whatever its id; null and empty texts match nothing. Repeated documents each
    have their place.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    queries = queries.select(F.col(query_id_column).alias("id"), F.col(query_text_column).alias("text"))
    named = StructType([StructField("query", LongType()), StructField("item_id", queries.schema["id"].dataType)])
    results = []
    for block in query_blocks(queries):
        numbers = {term: i for i, term in enumerate(sorted({term for _, terms in block for term in terms}))}
        index = stored(count_terms(documents, numbers), "term-counts")
        n_documents, n_terms = index.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
        having = np.zeros(len(numbers), np.int64)
        for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            having[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)
        found = search_block(index, [{numbers[t] for t in terms} for _, terms in block], weights, n_documents, n_terms or 0, k)
        # First the best of each of many slices, so that no task sorts the results of all others.
        order = [F.desc("score"), F.asc_nulls_first("doc_id")]
        for group in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["query"]):
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, query_id) for i, (query_id, _) in enumerate(block)], named)
        results.append(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    if not results:
        kind, item = documents.schema["doc_id"].dataType.simpleString(), queries.schema["id"].dataType.simpleString()
        return spark.createDataFrame([], f"item_id {item}, rank int, doc_id {kind}, score long")
    return reduce(DataFrame.unionByName, results)


def search_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, for a look at what the corpus says about it."""
    return search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
