"""Outcomes over time: the periods of each campaign's label, and scores with the outcomes known by now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabtext.operators.merge import latest_per_key
from tabtext.plans.cleaning import (
    LENIENT,
    UPSERT_LATEST_CAMPAIGNS_SQL,
    UPSERT_RANKING,
    campaigns,
    latest_snapshot_candidates,
)
from tabtext.plans.campaign_frames import RAW_COLUMNS
from tabtext.sources.tables import read_table

# Snapshots are put in order within spans of so many seconds (30 days), then across spans.
SPAN = 30 * 86400


def with_neighbour(df: DataFrame, key: str, order: str, value: Column, name: str, after: bool = False) -> DataFrame:
    """Add the value of the row before, or after, each row of its key; NULL where there is none.

    `order` holds epoch seconds, unique within a key. Rows meet within spans of 30 days; a span's first or
    last row takes its neighbour from the ends of the others, of which a key has few. So no task sorts all
    rows of a key, however many one key has.
    """
    shift, end = (F.lead, F.min_by) if after else (F.lag, F.max_by)
    df = df.withColumns({"_value": value, "_span": F.floor(F.col(order) / SPAN)})
    ends = df.groupBy(key, "_span").agg(end("_value", order).alias("_end"))
    across = ends.select(key, "_span", shift("_end").over(Window.partitionBy(key).orderBy("_span")).alias("_across"))
    within = shift("_value").over(Window.partitionBy(key, "_span").orderBy(order))
    return df.withColumn("_within", within).join(across, [key, "_span"]).withColumn(
        name, F.coalesce("_within", "_across")).drop("_value", "_span", "_within", "_across")


def numbered(df: DataFrame, key: str, order: str) -> DataFrame:
    """Add `position`, each row's number within its key from 1, and `total`, the rows of the key.

    As in :func:`with_neighbour`, no task sorts all rows of a key.
    """
    df = df.withColumn("_span", F.floor(F.col(order) / SPAN))
    spans = df.groupBy(key, "_span").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(key, "_span", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                         F.sum("_n").over(Window.partitionBy(key)).alias("total"))
    within = F.row_number().over(Window.partitionBy(key, "_span").orderBy(order))
    return df.withColumn("_within", within).join(spans, [key, "_span"]).withColumn(
        "position", F.col("_within") + F.col("_offset")).drop("_span", "_within", "_offset")


def outcome_periods(snapshots: DataFrame) -> DataFrame:
    """Turn (project_id, state_changed_at, final_status), one row per campaign and time, into periods of
    equal labels: project_id, valid_from, valid_to (NULL for the last), final_status, n_snapshots."""
    rows = numbered(snapshots, "project_id", "state_changed_at")
    changes = with_neighbour(rows, "project_id", "state_changed_at", F.struct("final_status"), "before").where(
        F.col("before").isNull() | (F.col("before.final_status") != F.col("final_status")))
    following = F.struct("state_changed_at", "position")
    periods = with_neighbour(changes, "project_id", "state_changed_at", following, "next", after=True)
    return periods.select(
        "project_id", F.col("state_changed_at").alias("valid_from"), F.col("next.state_changed_at").alias("valid_to"),
        "final_status", (F.coalesce("next.position", F.col("total") + 1) - F.col("position")).alias("n_snapshots"))


def campaign_outcome_history(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which each campaign had the same outcome label, from the snapshots in the export."""
    rows = latest_snapshot_candidates(campaigns(spark, folder)).where(F.col("state_changed_at").isNotNull())
    best = F.max_by("final_status", F.struct("_backers", "_raw")).alias("final_status")
    return outcome_periods(rows.groupBy("project_id", "state_changed_at").agg(best))


def settle_score_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged score once, with the outcome that its campaign's latest snapshot gives by now.

    `outcome_source` tells where the outcome is from: 'campaign', 'log' for campaigns without a labelled
    snapshot, or 'none'. `changed` tells that the log holds another label. Spark splits the scores of a
    campaign that holds a large part of the log over several tasks of the join.
    """
    snapshots = latest_snapshot_candidates(campaigns(spark, folder))
    latest = latest_per_key(snapshots, "project_id", [F.col(c) for c in UPSERT_RANKING], ["final_status"])
    scores = read_table(spark, folder, "model_scores").dropDuplicates(["score_id"])
    logged = F.when(F.col("final_status").isin(0, 1), F.col("final_status"))
    settled = F.coalesce("settled", logged)
    joined = scores.join(latest.withColumnRenamed("final_status", "settled"), "project_id", "left")
    return joined.select(
        "score_id", "project_id", "model_version", "scored_at", "probability", settled.alias("outcome"),
        F.when(F.col("settled").isNotNull(), "campaign").when(logged.isNotNull(), "log").otherwise("none").alias("outcome_source"),
        F.coalesce(logged != settled, F.lit(False)).alias("changed"))


# Reference SQL: runs of equal labels per campaign, over its snapshots in order.
CAMPAIGN_OUTCOME_HISTORY_SQL = f"""
WITH parsed AS (
  SELECT *, {LENIENT.format(c='state_changed_at')} AS changed_at, {LENIENT.format(c='backers_count')} AS backers,
         {LENIENT.format(c='final_status')} AS label
  FROM campaigns),
best AS (
  SELECT project_id, changed_at, label, row_number() OVER (PARTITION BY project_id, changed_at ORDER BY backers DESC NULLS LAST,
         {", ".join(f'"{c}" DESC NULLS LAST' for c in RAW_COLUMNS)}) AS pick
  FROM parsed WHERE label IN (0, 1) AND changed_at IS NOT NULL),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY changed_at)
            - row_number() OVER (PARTITION BY project_id, label ORDER BY changed_at) AS run
  FROM best WHERE pick = 1),
periods AS (
  SELECT project_id, label, min(changed_at) AS valid_from, count(*) AS n_snapshots FROM runs GROUP BY project_id, label, run)
SELECT project_id, valid_from, lead(valid_from) OVER (PARTITION BY project_id ORDER BY valid_from) AS valid_to,
       label AS final_status, n_snapshots
FROM periods
"""

# Reference SQL: each score once, with its campaign's latest outcome.
SETTLE_SCORE_OUTCOMES_SQL = f"""
SELECT s.score_id, s.project_id, s.model_version, s.scored_at, s.probability,
       coalesce(l.final_status, CASE WHEN s.final_status IN (0, 1) THEN s.final_status END) AS outcome,
       CASE WHEN l.final_status IS NOT NULL THEN 'campaign' WHEN s.final_status IN (0, 1) THEN 'log' ELSE 'none' END
         AS outcome_source,
       coalesce(s.final_status IN (0, 1) AND s.final_status <> l.final_status, false) AS changed
FROM (SELECT DISTINCT ON (score_id) * FROM model_scores) s
LEFT JOIN ({UPSERT_LATEST_CAMPAIGNS_SQL}) l USING (project_id)
"""
