"""More queries without reference SQL, checked by their laws or a plain-Python count."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabtext.plans import cleaning, training


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_document_quality_model_laws(spark, folder):
    m = {r.metric: r.value for r in training.train_document_quality_model(spark, folder).collect()}
    assert m["tp"] + m["fp"] + m["tn"] + m["fn"] == m["n_test"]
    assert 0.0 <= m["f1"] <= 1.0 and (m["auc"] is None or 0.0 <= m["auc"] <= 1.0)


def test_preview_is_a_sub_multiset(spark, folder):
    from tabtext.plans.profiles import preview_cleaned_campaigns

    rows = Counter(map(tuple, cleaning.cleaned_campaigns(spark, folder).collect()))
    preview = Counter(map(tuple, preview_cleaned_campaigns(spark, folder).collect()))
    assert sum(preview.values()) == min(20, sum(rows.values()))
    assert all(rows[k] >= v for k, v in preview.items())
