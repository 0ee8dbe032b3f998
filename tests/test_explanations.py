"""Parts of scores and weights of features against dense arithmetic; training from the written table."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabtext.plans import cleaning, score_log, training
from tabtext.sources.tables import job_folder


def test_results_come_from_the_written_table_and_stop_if_it_is_damaged(spark, small, scratch):
    folder = os.path.join(scratch, "exports")
    spark.read.parquet(small + "/campaigns.parquet").write.parquet(folder + "/campaigns.parquet")
    baseline, tuned = training.campaign_model_results(spark, folder).orderBy("model").collect()
    assert (baseline.model, baseline.reg_param, baseline.vocab_size, tuned.model) == ("baseline", 0.0, 20000, "tuned")
    assert tuned.reg_param in (0.001, 0.01, 0.1, 1.0) and tuned.vocab_size in (5000, 10000, 20000)
    for r in (baseline, tuned):
        assert r.tp + r.fp + r.tn + r.fn == r.n_test == baseline.n_test > 0 and 0 <= r.f1 <= 1 and 0 <= r.auc <= 1

    # Damage the written table: the check must see it as it lies there.
    path = job_folder(spark, "clean_campaigns", folder) + "/cleaned"
    spark.read.parquet(path).limit(20).withColumn("goal", F.lit(None).cast("int")).write.mode("append").parquet(path)
    found = {r.rule: r.violations for r in cleaning.validate_cleaned_campaigns(spark, folder).collect()}
    assert found["goal_null"] == 20 and sum(found.values()) == 20
    with pytest.raises(cleaning.CleanedTableInvalid):
        training.campaign_model_results(spark, folder)


def test_months_are_utc_in_any_time_zone(spark, small):
    found = []
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found.append(sorted(map(tuple, score_log.score_drift_by_month(spark, small).collect())))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[:4] for r in found[0]] == [r[:4] for r in found[1]]


def test_later_launches_do_not_change_a_year(spark, small, scratch):
    source = spark.read.parquet(small + "/campaigns.parquet")
    source.where("launched_at is null or launched_at < '1420070400'").write.parquet(scratch + "/campaigns.parquet")
    every = {r.test_year: r for r in training.backtest_campaign_model(spark, small).collect()}
    until_2014 = {r.test_year: r for r in training.backtest_campaign_model(spark, scratch).collect()}
    assert max(until_2014) == 2014 < max(every)
    for year, row in until_2014.items():
        same = every[year]
        assert (row.n_train, row.n_test) == (same.n_train, same.n_test) and row.tp + row.fp + row.tn + row.fn == row.n_test
        assert row.auc == pytest.approx(same.auc, abs=0.02) if row.auc is not None else same.auc is None
