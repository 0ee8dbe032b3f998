"""Confusion counts, weighted F1 and ROC AUC against hand-worked and brute-force values."""

from __future__ import annotations

import random

import pytest

from tabtext.operators.metrics import (
    binned_auc,
    classification_report,
    confusion_counts,
    exact_auc,
    predicted_class,
    weighted_f1,
)

CASE = [(1, 0.9), (0, 0.6), (1, 0.6), (1, 0.35), (0, 0.31), (0, 0.2), (1, 0.1), (0, 0.05), (0, 0.02), (0, 0.01)]


def test_worked_case(spark):
    df = spark.createDataFrame(CASE, "y int, p double")
    r = classification_report(df, "y", "p").first()
    assert (r.tp, r.fp, r.tn, r.fn) == (3, 2, 4, 1)
    assert r.f1 == pytest.approx(0.703030, abs=1e-6)
    assert r.auc == pytest.approx(0.8125)


def test_cut_is_strict(spark):
    df = spark.createDataFrame([(0.3,), (0.3000001,), (None,)], "p double")
    assert [r[0] for r in df.select(predicted_class("p")).collect()] == [0, 1, None]


def _brute_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def _brute_f1(rows):
    out = 0.0
    for c in (0, 1):
        tp = sum(1 for y, p in rows if y == c and (p > 0.3) == (c == 1))
        pred = sum(1 for y, p in rows if (p > 0.3) == (c == 1))
        act = sum(1 for y, p in rows if y == c)
        prec = tp / pred if pred else 0.0
        rec = tp / act if act else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        out += f1 * act / len(rows)
    return out


def test_exact_auc_and_f1_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g, n in (("a", 400), ("b", 57), ("c", 5), ("one_class", 9)):
        for _ in range(n):
            p = round(rng.random(), 2)  # coarse scores give many ties
            y = 1 if g == "one_class" else int(rng.random() < p)
            rows.append((g, y, p))
    df = spark.createDataFrame(rows, "g string, y int, p double").withColumn("pred", predicted_class("p"))
    auc = {r.g: r.auc for r in exact_auc(df, "y", "p", ["g"], buckets=16).collect()}
    report = {r.g: r for r in classification_report(df, "y", "p", ["g"], buckets=16).collect()}
    f1 = {r.g: r.f1 for r in confusion_counts(df, "y", "pred", ["g"]).select("g", weighted_f1().alias("f1")).collect()}
    for g in ("a", "b", "c", "one_class"):
        sub = [(y, p) for gg, y, p in rows if gg == g]
        want = _brute_auc(sub)
        assert (auc[g] is None) if want is None else auc[g] == pytest.approx(want, abs=1e-12)
        assert f1[g] == pytest.approx(_brute_f1(sub), abs=1e-12)
        assert report[g].f1 == pytest.approx(f1[g], abs=1e-12)
        assert (report[g].auc is None) if want is None else report[g].auc == pytest.approx(want, abs=1e-12)


def test_binned_auc_close_to_exact(spark):
    rng = random.Random(3)
    rows = [(int(rng.random() < q), round(q, 3)) for q in (rng.random() for _ in range(3000))]
    df = spark.createDataFrame(rows, "y int, p double")
    exact = exact_auc(df, "y", "p").first().auc
    approx = binned_auc(df, "y", "p", levels=1000).first().auc
    assert abs(exact - approx) < 0.005
    assert exact == pytest.approx(_brute_auc(rows), abs=1e-12)
