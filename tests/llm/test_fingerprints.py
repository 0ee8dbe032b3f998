"""Fingerprints of made-up texts against plain sets of passages."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tabtext.llm import fingerprints


def passages(text: str) -> set[str]:
    lines = text.split("\n")
    opening = "\n".join(lines[:2]).replace(". ", ".\n").replace("。", "。\n")
    return {p.strip(" ") for p in [*opening.split("\n"), *lines[2:]]} - {""}


def likeness(one: str, other: str) -> float:
    a, b = passages(one), passages(other)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_versions_of_all_kinds_of_texts(spark):
    rng = random.Random(2)
    line = lambda: " ".join(f"w{rng.randrange(900)}" for _ in range(rng.randrange(1, 9))) + rng.choice([". More. ", "", "!"])
    texts = ["\n".join(line() for _ in range(n)) for n in [*range(1, 40), 3000]]
    texts += [None, "", " \n ", "é。😀 x. y", texts[9], texts[9] + "\nmore", "\n" * 5, "same. " * 2000]
    rows = [(3 * i, t, "taken") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in fingerprints.compare_versions(
        spark.createDataFrame(rows, "doc_id long, text string, next string").repartition(5)).collect()}
    assert len(found) == len(rows)
    for i, (doc_id, text, _) in enumerate(rows):
        text, after = text or "", rows[(i + 1) % len(rows)][1] or ""
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + after[:quarter]
        row = found[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_edited == pytest.approx(likeness(text, edited)) and row.near_next == pytest.approx(likeness(text, after))
        assert (row.fingerprint == row.edited_fingerprint) == (passages(text) == passages(edited))
    assert found[27].fingerprint == found[132].fingerprint


def test_a_sketch_too_small_is_not_misread(spark):
    sets = [random.Random(i).sample(range(1 << 47), n) for i, n in enumerate([0, 1, 5, 12, 40, 400])]
    found = spark.createDataFrame([(len(s), s) for s in sets], "n int, uppers array<long>").withColumn(
        "digests", F.transform("uppers", fingerprints.checked)).select(
        "n", *[fingerprints.peeled(fingerprints.sketch(F.col("digests"), size), size).alias(f"of_{size}") for size in (4, 256)])
    for row in found.collect():
        assert row.of_256 == row.n and row.of_4 in ((row.n,) if row.n < 5 else (row.n, None) if row.n < 13 else (None,))


def test_null_and_repeated_rows_and_empty_tables(spark):
    rows = [(None, "a"), (None, None), (1, "b\nc"), (1, "b\nc"), (1, "d"), (2, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = fingerprints.compare_versions(documents)
    assert sorted((r.doc_id or 0, r.n_chars) for r in found.collect()) == [(0, 0), (0, 1), (1, 1), (1, 3), (1, 3), (2, 0)]
    assert fingerprints.compare_versions(documents.limit(0)).count() == 0
    alone = fingerprints.compare_versions(documents.where("text = 'd'")).first()
    assert (alone.near_edited, alone.near_next) == (1, 1)
