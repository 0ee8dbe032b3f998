"""Classifier metrics as grouped aggregations: confusion counts, weighted F1, ROC AUC.

Everything is computed per group (for example per model version) without collecting
rows anywhere. The exact AUC reduces rows to one row per distinct score before any
window, and splits each group's score range into buckets so that no window partition
holds more than one bucket of distinct scores, or more than one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def predicted_class(score: str | Column, cut: float = 0.3) -> Column:
    """1 when score > cut, 0 when score <= cut, NULL when the score is NULL."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > F.lit(cut), F.lit(1)).when(s.isNotNull(), F.lit(0))


def confusion_counts(df: DataFrame, label: str, prediction: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group: n, tp, fp, tn, fn (positive class 1)."""
    y, p = F.col(label), F.col(prediction)

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        n((y == 1) & (p == 1)).alias("tp"),
        n((y == 0) & (p == 1)).alias("fp"),
        n((y == 0) & (p == 0)).alias("tn"),
        n((y == 1) & (p == 0)).alias("fn"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return _ratio(2.0 * precision * recall, precision + recall)


def weighted_f1(tp: str = "tp", fp: str = "fp", tn: str = "tn", fn: str = "fn") -> Column:
    """F1 of class 1 and of class 0, weighted by each class's share of actual labels.

    A precision or recall with a zero denominator counts as 0.
    """
    tp_, fp_, tn_, fn_ = (F.col(c).cast("double") for c in (tp, fp, tn, fn))
    n = tp_ + fp_ + tn_ + fn_
    f1_pos = _f1(tp_, fp_, fn_)
    f1_neg = _f1(tn_, fn_, fp_)
    return _ratio(f1_pos * (tp_ + fn_) + f1_neg * (tn_ + fp_), n)


def score_label_counts(df: DataFrame, label: str, score: str, group_cols: Sequence[str]) -> DataFrame:
    """Positives and negatives per group and distinct score (map-side combined)."""
    y = F.col(label)
    return df.groupBy(*group_cols, score).agg(
        F.count(F.when(y == 1, F.lit(1))).alias("_pos"), F.count(F.when(y == 0, F.lit(1))).alias("_neg")
    )


def _auc_from_buckets(
    buckets: DataFrame, group_cols: Sequence[str], within: str | None, carry: Sequence[str] = ()
) -> DataFrame:
    g = [F.col(c) for c in group_cols]
    running = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*g)
    above = F.sum("_pos").over(whole) - F.sum("_pos").over(running)
    # Pairs split across buckets are ordered by the bucket; pairs inside one bucket
    # either come from the within-bucket pass or, when binned, count as ties.
    inside = F.col(within) if within else F.col("_neg") * F.col("_pos") * 0.5
    pairs = buckets.select(*g, "_pos", "_neg", *carry, (F.col("_neg") * above + inside).alias("_wins"))
    out = pairs.groupBy(*g).agg(
        F.sum("_pos").alias("n_pos"),
        F.sum("_neg").alias("n_neg"),
        F.sum("_wins").alias("_wins"),
        *[F.sum(c).alias(c) for c in carry],
    )
    den = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return out.select(*g, "n_pos", "n_neg", *carry, F.when(den > 0, F.col("_wins") / den).alias("auc"))


def _exact_auc_from_counts(
    per_score: DataFrame, score: str, g: list[str], buckets: int, carry: Sequence[str] = ()
) -> DataFrame:
    per_score = per_score.withColumn("_b", F.floor(F.col(score) * F.lit(float(buckets))))
    inner = Window.partitionBy(*g, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bucket_all = Window.partitionBy(*g, "_b")
    pos_above = F.sum("_pos").over(bucket_all) - F.sum("_pos").over(inner)
    scored = per_score.withColumn("_within", F.col("_neg") * (pos_above + 0.5 * F.col("_pos")))
    per_bucket = scored.groupBy(*g, "_b").agg(
        F.sum("_pos").alias("_pos"),
        F.sum("_neg").alias("_neg"),
        F.sum("_within").alias("_within"),
        *[F.sum(c).alias(c) for c in carry],
    )
    return _auc_from_buckets(per_bucket, g, "_within", carry)


def exact_auc(
    df: DataFrame, label: str, score: str, group_cols: Sequence[str] = (), buckets: int = 1024
) -> DataFrame:
    """Exact ROC AUC per group: P(score of a 1 > score of a 0), ties counting one half.

    Every distinct score counts. Output: group columns, n_pos, n_neg, auc (NULL when a
    class is missing). Scores are cut into `buckets` ranges by floor(score * buckets);
    concordant pairs inside a bucket come from a running sum over that bucket's
    distinct scores, and pairs across buckets from a running sum over the buckets.
    """
    g = list(group_cols)
    return _exact_auc_from_counts(score_label_counts(df, label, score, g), score, g, buckets)


def binned_auc(df: DataFrame, label: str, score: str, group_cols: Sequence[str] = (), levels: int = 1000) -> DataFrame:
    """ROC AUC per group from scores in [0, 1] coarsened to `levels` equal-width levels.

    Pairs in the same level count as ties, so the error is bounded by the share of
    pairs that share a level. Output: group columns, n_pos, n_neg, auc.
    """
    g = list(group_cols)
    level = F.least(F.floor(F.col(score) * F.lit(float(levels))), F.lit(levels - 1))
    per_level = df.withColumn("_b", level).groupBy(*g, "_b").agg(
        F.count(F.when(F.col(label) == 1, F.lit(1))).alias("_pos"),
        F.count(F.when(F.col(label) == 0, F.lit(1))).alias("_neg"),
    )
    return _auc_from_buckets(per_level, g, None)


def classification_report(
    df: DataFrame, label: str, score: str, group_cols: Sequence[str] = (), cut: float = 0.3, buckets: int = 1024
) -> DataFrame:
    """Per group: n, tp, fp, tn, fn at `cut` (class 1 when score > cut), weighted f1 and exact auc.

    The confusion counts ride along the AUC's aggregation (one row per group and
    distinct score, then per score bucket), so the input is scanned and shuffled once
    and no join is needed.
    """
    g = list(group_cols)
    above = F.col(score) > F.lit(cut)
    per_score = score_label_counts(df, label, score, g).withColumns(
        {
            "tp": F.when(above, F.col("_pos")).otherwise(F.lit(0)),
            "fp": F.when(above, F.col("_neg")).otherwise(F.lit(0)),
        }
    )
    out = _exact_auc_from_counts(per_score, score, g, buckets, carry=["tp", "fp"])
    counts = out.select(
        *g,
        (F.col("n_pos") + F.col("n_neg")).alias("n"),
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        (F.col("n_neg") - F.col("fp")).cast("long").alias("tn"),
        (F.col("n_pos") - F.col("tp")).cast("long").alias("fn"),
        "auc",
    )
    return counts.withColumn("f1", weighted_f1())
