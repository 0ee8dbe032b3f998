"""Evaluation of deployed models from their score log (``model_scores``).

The log holds re-delivered copies of scoring events (same score_id), so every metric
first keeps one row per score_id. Rows without a probability or with a label other
than 0 and 1 are left out. A model version that takes most of the traffic is handled
by partial aggregation: rows are reduced per (version, distinct score) inside each
task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabtext.functions import epoch_date
from tabtext.operators.metrics import (
    binned_auc,
    classification_report,
    confusion_counts,
    exact_auc,
    predicted_class,
    weighted_f1,
)
from tabtext.sources.tables import read_table

CUT = 0.3
VERSION = "model_version"

_USED = """
WITH u AS (SELECT DISTINCT * FROM model_scores),
s AS (SELECT * FROM u WHERE probability IS NOT NULL AND final_status IN (0, 1))
"""

# Reference SQL: confusion counts, weighted F1 and exact AUC per model version.
EVALUATE_LOGGED_SCORES_SQL = _USED + """,
c AS (SELECT model_version, count(*) AS n,
        count(*) FILTER (WHERE final_status = 1 AND probability > 0.3) AS tp,
        count(*) FILTER (WHERE final_status = 0 AND probability > 0.3) AS fp,
        count(*) FILTER (WHERE final_status = 0 AND probability <= 0.3) AS tn,
        count(*) FILTER (WHERE final_status = 1 AND probability <= 0.3) AS fn
      FROM s GROUP BY model_version),
f AS (SELECT *,
        CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
        CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
        CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
        CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0 FROM c),
a AS (SELECT model_version,
        CASE WHEN sum(final_status) = 0 OR sum(1 - final_status) = 0 THEN NULL ELSE
        (sum(rk) FILTER (WHERE final_status = 1) - sum(final_status) * (sum(final_status) + 1) / 2.0)
          / (sum(final_status) * sum(1 - final_status)) END AS auc
      FROM (SELECT model_version, final_status,
              rank() OVER (PARTITION BY model_version ORDER BY probability)
              + (count(*) OVER (PARTITION BY model_version, probability) - 1) / 2.0 AS rk
            FROM s) r GROUP BY model_version)
SELECT f.model_version, n, tp, fp, tn, fn,
       CASE WHEN n = 0 THEN 0 ELSE
         ((CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END) * (tp + fn)
        + (CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END) * (tn + fp)) / n END AS f1,
       a.auc AS auc
FROM f JOIN a USING (model_version)
"""

# Reference SQL: predicted class of every logged row at the 0.3 cut.
CLASSIFY_LOGGED_SCORES_SQL = """
SELECT score_id, model_version, probability,
       CASE WHEN probability > 0.3 THEN 1 WHEN probability IS NOT NULL THEN 0 END AS prediction
FROM model_scores
"""

# Reference SQL: weighted F1 per version.
WEIGHTED_F1_BY_MODEL_SQL = (
    "SELECT model_version, n, f1 FROM (" + EVALUATE_LOGGED_SCORES_SQL + ") e"
)

# Reference SQL: exact AUC per version with class sizes.
ROC_AUC_BY_MODEL_SQL = _USED + """
SELECT model_version, CAST(sum(final_status) AS BIGINT) AS n_pos,
       CAST(sum(1 - final_status) AS BIGINT) AS n_neg,
       CASE WHEN sum(final_status) = 0 OR sum(1 - final_status) = 0 THEN NULL ELSE
        (sum(rk) FILTER (WHERE final_status = 1) - sum(final_status) * (sum(final_status) + 1) / 2.0)
          / (sum(final_status) * sum(1 - final_status)) END AS auc
FROM (SELECT model_version, final_status,
        rank() OVER (PARTITION BY model_version ORDER BY probability)
        + (count(*) OVER (PARTITION BY model_version, probability) - 1) / 2.0 AS rk
      FROM s) r GROUP BY model_version
"""

# Reference SQL: rows per version, actual class and predicted class.
CONFUSION_MATRIX_BY_MODEL_SQL = _USED + """
SELECT model_version, final_status, CASE WHEN probability > 0.3 THEN 1 ELSE 0 END AS prediction,
       count(*) AS row_count
FROM s GROUP BY 1, 2, 3
"""

# Reference SQL: predicted and observed success per version and tenth of probability.
SCORE_CALIBRATION_BINS_SQL = _USED + """
SELECT model_version, CAST(least(floor(round(probability * 1000) / 100), 9) AS INTEGER) AS bin,
       count(*) AS n, avg(probability) AS mean_probability,
       avg(final_status) AS observed_rate
FROM s GROUP BY 1, 2
"""

# Reference SQL: latest logged score per version and campaign.
LATEST_SCORE_PER_MODEL_PROJECT_SQL = """
SELECT model_version, project_id, score_id, scored_at, probability, final_status
FROM (SELECT *, row_number() OVER (PARTITION BY model_version, project_id
                                   ORDER BY scored_at DESC, score_id DESC) AS rn
      FROM model_scores) t
WHERE rn = 1
"""


def usable_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring events with a probability and a 0/1 label, plus their predicted class at the cut.

    Rows with one score_id are copies, so unusable ones are dropped before copies are: less is shuffled.
    """
    scores = read_table(spark, folder, "model_scores")
    used = scores.where(F.col("probability").isNotNull() & F.col("final_status").isin(0, 1)).dropDuplicates(["score_id"])
    return used.withColumn("prediction", predicted_class("probability", CUT))


def evaluate_logged_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per model version: rows used, confusion counts at 0.3, weighted F1 and exact AUC."""
    used = usable_scores(spark, folder)
    report = classification_report(used, "final_status", "probability", [VERSION], cut=CUT)
    return report.select(VERSION, "n", "tp", "fp", "tn", "fn", "f1", "auc")


def classify_logged_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged row with its predicted class: 1 above 0.3, 0 at or below, NULL if no score."""
    log = read_table(spark, folder, "model_scores")
    return log.select("score_id", VERSION, "probability", predicted_class("probability", CUT).alias("prediction"))


def weighted_f1_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per model version: rows used and F1 weighted by class size at the 0.3 cut."""
    used = usable_scores(spark, folder)
    counts = confusion_counts(used, "final_status", "prediction", [VERSION])
    return counts.select(VERSION, "n", weighted_f1().alias("f1"))


def roc_auc_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per model version: class sizes and the exact ROC AUC of its probabilities."""
    used = usable_scores(spark, folder)
    return exact_auc(used, "final_status", "probability", [VERSION])


def approx_roc_auc_by_model(spark: SparkSession, folder: str, levels: int = 1000) -> DataFrame:
    """Per model version: ROC AUC from probabilities coarsened to `levels` levels."""
    used = usable_scores(spark, folder)
    return binned_auc(used, "final_status", "probability", [VERSION], levels).select(VERSION, "auc")


def confusion_matrix_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (model version, actual class, predicted class); empty cells have no row."""
    used = usable_scores(spark, folder)
    return used.groupBy(VERSION, "final_status", "prediction").agg(F.count(F.lit(1)).alias("row_count"))


def score_calibration_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Mean predicted and observed success per model version and tenth of probability."""
    used = usable_scores(spark, folder)
    milli = F.round(F.col("probability") * 1000)
    bin_ = F.least(F.floor(milli / 100), F.lit(9)).cast("int")
    return used.groupBy(VERSION, bin_.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("final_status").cast("double")).alias("observed_rate"),
    )


def latest_score_per_model_project(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent logged score of each campaign under each model version.

    Latest by scored_at, then by score_id. A struct maximum is a plain aggregate, so
    a heavily scored campaign is reduced inside each task before the shuffle.
    """
    log = read_table(spark, folder, "model_scores")
    best = F.max(F.struct("scored_at", "score_id", "probability", "final_status")).alias("_m")
    return log.groupBy(VERSION, "project_id").agg(best).select(
        VERSION, "project_id", "_m.score_id", "_m.scored_at", "_m.probability", "_m.final_status"
    )


def score_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Population stability index of each model version's probabilities per scoring month.

    Each month's shares of ten probability bins are compared with those of the version's base month:
    its first with at least a tenth of its busiest month's rows. Only the counts per version, month and
    bin are compared, so the shuffle after the copies are dropped is small.
    """
    def scored(table: str) -> DataFrame:
        log = read_table(spark, folder, table).where(F.col("probability").between(0, 1))
        return log.dropDuplicates(["score_id"]).select(
            VERSION, F.date_format(epoch_date(F.unix_seconds("scored_at")), "yyyy-MM").alias("month"),
            F.least(F.floor(F.round(F.col("probability") * 10, 9)), F.lit(9)).cast("int").alias("bin"))

    every = scored("model_scores").unionByName(scored("model_scores_2017"))
    bins = every.groupBy(VERSION, "month").pivot("bin", list(range(10))).count().na.fill(0)
    counts = F.array(*[F.col(str(b)) for b in range(10)])
    months = bins.select(VERSION, "month", counts.alias("counts"), sum(F.col(str(b)) for b in range(10)).alias("n"))
    version = Window.partitionBy(VERSION)
    large = F.col("n") * 10 >= F.max("n").over(version)
    based = months.withColumn("large", large).withColumn(
        "base", F.min(F.when(F.col("large"), F.struct("month", "counts", "n"))).over(version))
    share = lambda count, n: F.greatest(count / n, F.lit(0.0001))
    terms = F.zip_with("counts", "base.counts", lambda q, b: (share(q, F.col("n")) - share(b, F.col("base.n"))) * F.log(
        share(q, F.col("n")) / share(b, F.col("base.n"))))
    return based.select(VERSION, "month", "n", F.col("base.month").alias("base_month"), F.aggregate(
        terms, F.lit(0.0), lambda total, term: total + term).alias("psi"))


SCORE_DRIFT_BY_MONTH_SQL = """
WITH log AS (
  SELECT DISTINCT ON (score_id) * FROM model_scores
  UNION ALL SELECT DISTINCT ON (score_id) * FROM model_scores_2017),
binned AS (
  SELECT model_version, strftime(scored_at, '%Y-%m') AS month,
         least(floor(round(probability * 10, 9)), 9) AS bin, count(*) AS c
  FROM log WHERE probability BETWEEN 0 AND 1 GROUP BY ALL),
months AS (SELECT model_version, month, sum(c) AS n FROM binned GROUP BY ALL),
bases AS (
  SELECT model_version, min(month) AS base_month FROM months m
  WHERE n * 10 >= (SELECT max(n) FROM months x WHERE x.model_version = m.model_version) GROUP BY ALL),
shares AS (
  SELECT m.model_version, m.month, m.n, b.base_month,
         greatest(coalesce(q.c, 0) / m.n, 0.0001) AS q, greatest(coalesce(p.c, 0) / bm.n, 0.0001) AS p
  FROM months m JOIN bases b USING (model_version)
  JOIN months bm ON bm.model_version = m.model_version AND bm.month = b.base_month
  CROSS JOIN range(10) r(bin)
  LEFT JOIN binned q ON q.model_version = m.model_version AND q.month = m.month AND q.bin = r.bin
  LEFT JOIN binned p ON p.model_version = m.model_version AND p.month = b.base_month AND p.bin = r.bin)
SELECT model_version, month, CAST(n AS BIGINT) AS n, base_month, sum((q - p) * ln(q / p)) AS psi
FROM shares GROUP BY ALL
"""
