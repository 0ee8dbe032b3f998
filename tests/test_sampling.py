"""Seeded samples and splits: class bounds, repeatability across partitionings, set difference."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from tabtext.operators.sampling import rows_not_in, stratified_sample, train_test_split
from tabtext.sources.tables import ROW_KEY, read_table_with_row_key


def _keyed(spark, scratch, n=20000):
    # Made-up rows: a label with an uneven split and many exact copies of one row.
    df = spark.range(n).select(
        (F.col("id") % 3 == 0).cast("int").alias("label"),
        F.when(F.col("id") < n // 5, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("value"),
    )
    path = os.path.join(scratch, "rows.parquet")
    df.repartition(4).write.parquet(path)
    return read_table_with_row_key(spark, scratch, "rows")


def test_stratified_sample_within_bounds_and_repeatable(spark, scratch):
    rows = _keyed(spark, scratch)
    fractions = {0: 0.9, 1: 0.9}
    a = stratified_sample(rows.repartition(3), "label", fractions, 1492, ROW_KEY)
    b = stratified_sample(rows.repartition(11), "label", fractions, 1492, ROW_KEY)
    assert sorted(r[0] for r in a.select(ROW_KEY).collect()) == sorted(r[0] for r in b.select(ROW_KEY).collect())
    per_class = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    kept = {r.label: r["count"] for r in a.groupBy("label").count().collect()}
    for c, m in per_class.items():
        assert abs(kept[c] - 0.9 * m) <= 4 * math.sqrt(0.09 * m) + 1
    hot = rows.where("value = 'hot'").count()
    hot_kept = a.where("value = 'hot'").count()
    assert abs(hot_kept - 0.9 * hot) <= 4 * math.sqrt(0.09 * hot) + 1


def test_split_is_disjoint_and_complete(spark, scratch):
    rows = _keyed(spark, scratch, 5000)
    train, test = train_test_split(rows, "label", {0: 0.9, 1: 0.9}, 1492, ROW_KEY, ["label", "value"])
    train_rows = {tuple(r) for r in train.select("label", "value").distinct().collect()}
    test_rows = [tuple(r) for r in test.collect()]
    assert len(test_rows) == len(set(test_rows))
    assert not train_rows & set(test_rows)
    assert train_rows | set(test_rows) == {tuple(r) for r in rows.select("label", "value").distinct().collect()}


def test_set_difference_semantics(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "v int").withColumn("hit", F.lit(False))
    right = spark.createDataFrame([(1,), (None,)], "v int").withColumn("hit", F.lit(True))
    out = rows_not_in(left.unionByName(right), ["v"], "hit").collect()
    assert [r.v for r in out] == [2]
