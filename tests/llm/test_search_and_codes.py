"""Ranked search and vector codes against brute force, on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tabtext.llm import lexical_search, vector_codes

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def ranked(documents, queries, k):
    """The best documents of each query, by scoring every document."""
    terms = {i: Counter(TERM.findall((text or "").translate(LOWER))) for i, text in documents.items()}
    n, total = sum(1 for c in terms.values() if c), sum(c.total() for c in terms.values())
    having = Counter(t for c in terms.values() for t in c)
    rows = []
    for item, text in queries:
        scores = []
        for i, counts in terms.items():
            m = 10 + 90 * counts.total() * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (
                10 ** 9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in set(TERM.findall((text or "").translate(LOWER)))), i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return sorted(rows)


@pytest.mark.parametrize("read_first", [1, 64])
def test_search_finds_the_best_documents(spark, monkeypatch, read_first):
    monkeypatch.setattr(lexical_search, "FIRST_READ", read_first)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 30)
    rng = random.Random(3)
    words = [f"{'é' * (i % 2)}W{i}" for i in range(60)]
    texts = {i: ", ".join(rng.choices(words, range(60, 0, -1), k=rng.randrange(1, 80))) for i in range(300)}
    texts |= {i: "w1 w2 same" for i in range(300, 340)} | {340: None, 341: "", 342: " ;", 343: "w5 " * 500_000}
    queries = [(i % 9, " ".join(rng.sample(words, 8))) for i in range(9)] + [(20, "SAME w1!"), (21, None), (22, "absent"), (None, "")]
    documents = spark.createDataFrame([(i, t, 5) for i, t in texts.items()], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = lexical_search.search(documents, asked)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked(texts, queries, 10)
    assert lexical_search.search(documents.limit(0), asked).count() == lexical_search.search(documents, asked.limit(0)).count() == 0


def test_null_and_repeated_ids_keep_their_places(spark):
    documents = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "c")], "doc_id long, text string")
    found = lexical_search.search(documents, spark.createDataFrame([("q", "A")], "item_id string, text string"))
    assert [r.doc_id for r in found.orderBy("rank").collect()] == [None, 1, 1]


def lloyd(vectors, entries, rounds):
    """Codebooks, codes and errors, by comparing every part with every entry."""
    numbers = np.floor(np.array(vectors, float) * 4096).astype(int)
    books, codes, errors = [], [], 0
    for points in np.split(numbers, 8, axis=1):
        book = points[:entries].copy()
        for step in range(rounds + 1):
            distance = ((points[:, None] - book) ** 2).sum(axis=2)
            owner = distance.argmin(axis=1)
            for entry in set(owner.tolist()) if step < rounds else ():
                book[entry] = points[owner == entry].sum(axis=0) // (owner == entry).sum()
        books.append(book)
        codes.append(owner)
        errors = errors + distance.min(axis=1)
    return np.array(books), ["".join(f"{c:02x}" for c in row) for row in zip(*codes)], errors.tolist()


@pytest.mark.parametrize("chunk", [64, 4096])
def test_codes_equal_plain_k_means(spark, monkeypatch, chunk):
    monkeypatch.setattr(vector_codes, "CHUNK", chunk)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(12, 16))[rng.integers(0, 12, 900)] + rng.normal(size=(900, 16)) / 9).tolist()
    vectors[3:6] = [vectors[2]] * 3  # equal entries at the start
    vectors += [vectors[0]] * 400 + [[0.25] * 16, [-0.0001] * 16]  # many copies, and ties
    rows = [(i, v, i % 3 or None, "k") for i, v in enumerate(vectors)]
    odd = [(5000, None, 1, "k"), (5001, [None] * 16, 1, "k"), (5002, [float("nan")] * 16, 1, "k"), (-1, [float("inf")] * 16, 1, "k")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, code string").repartition(3)
    coded, books = vector_codes.compress(table)
    expected_books, codes, errors = lloyd(vectors, 16, 6)
    assert np.array_equal(books, expected_books)
    found = {r.vec_id: (r.label, r.code, r.error) for r in coded.collect()}
    assert found == {i: (label, code, error) for (i, _, label, _), code, error in zip(rows, codes, errors)}


def test_codes_of_odd_vectors(spark):
    rows = [(1, [1.0] * 3, None), (1, [1.0] * 3, None), (None, [2.0] * 9, 4), (2, [], 4), (3, [1e300] * 9, 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    coded, books = vector_codes.compress(table)
    assert books.shape == (8, 5, 2) and sorted(r.error for r in coded.collect()) == [0] * 5
    coded, books = vector_codes.compress(table.limit(0))
    assert coded.count() == 0 and books.size == 0
