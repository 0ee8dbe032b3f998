"""Queries without reference SQL, checked by their laws on the small tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tabtext.plans import cleaning, training


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _metrics(df):
    return {r.metric: r.value for r in df.collect()}


def test_train_evaluate_laws(spark, folder):
    m = _metrics(training.train_evaluate_campaign_model(spark, folder))
    assert m["tp"] + m["fp"] + m["tn"] + m["fn"] == m["n_test"]
    assert 0.0 <= m["f1"] <= 1.0 and 0.0 <= m["auc"] <= 1.0
    n = cleaning.cleaned_campaigns(spark, folder).count()
    assert abs(m["n_train"] - 0.9 * n) <= 4 * math.sqrt(0.09 * n) + 2


def test_penalized_null_model(spark, folder):
    r = training.fit_penalized_null_model(spark, folder).first()
    assert r.n_nonzero == 0
    assert r.intercept == pytest.approx(math.log(r.probability / (1 - r.probability)), abs=1e-4)


def test_country_only_model_reproduces_shares(spark, folder):
    for r in training.fit_country_only_model(spark, folder).collect():
        if 0 < r.success_share < 1:
            assert abs(r.probability - r.success_share) <= 1e-3, r
        else:
            assert abs(r.probability - r.success_share) <= 1e-2, r


def test_category_indices_and_one_hot(spark, folder):
    idx = training.index_campaign_categories(spark, folder).collect()
    for col in ("country2", "currency2"):
        rows = [r for r in idx if r.column_name == col]
        assert sorted(r.idx for r in rows) == [float(i) for i in range(len(rows))]
        for a in rows:
            for b in rows:
                if a.row_count > b.row_count:
                    assert a.idx < b.idx
    hot = training.one_hot_campaign_categories(spark, folder)
    sizes = hot.select("country_size", "currency_size").distinct().collect()
    n_country = len([r for r in idx if r.column_name == "country2"])
    assert len(sizes) == 1 and sizes[0].country_size == n_country - 1
    assert hot.where(F.col("country_slot") >= F.col("country_size")).count() == 0


def test_split_laws(spark, folder):
    split = training.split_campaigns_train_test(spark, folder)
    cols = [c for c in split.columns if c != "split"]
    train = {tuple(r) for r in split.where("split = 'train'").select(*cols).collect()}
    test = [tuple(r) for r in split.where("split = 'test'").select(*cols).collect()]
    assert len(test) == len(set(test)) and not train & set(test)
    everything = {tuple(r) for r in cleaning.cleaned_campaigns(spark, folder).collect()}
    assert train | set(test) == everything
    again = training.split_campaigns_train_test(spark, folder)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, split.collect()), key=repr)
