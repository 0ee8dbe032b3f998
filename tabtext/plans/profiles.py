"""Profiles of the raw campaign export: NULLs, frequent values, summaries, anomalies.

These are the checks a data team runs on each delivery before cleaning it. Each is a
single scan with a grouped aggregation; ranked lists keep a repeatable tie-break
(count descending, then value ascending with NULLs last).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtext.functions import lenient_int
from tabtext.operators.profiling import (
    distinct_values,
    long_value_counts,
    null_profile,
    numeric_summary,
    preview,
    table_shape,
    top_k,
    value_counts,
)
from tabtext.plans.campaign_frames import (
    CATEGORICAL_COLUMNS,
    LABEL_VALUES,
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
    STRAY_COUNTRY,
    parse_campaigns,
    repair_codes,
)
from tabtext.plans.cleaning import LENIENT, PARSED_CAMPAIGNS_SQL, campaigns, cleaned_campaigns


def _ranked_sql(source: str, keys: str, k: int, partition: str = "") -> str:
    part = f"PARTITION BY {partition}" if partition else ""
    order_keys = ", ".join(f"{c} ASC NULLS LAST" for c in keys.split(", "))
    return f"""
SELECT {(partition + ', ') if partition else ''}{keys}, row_count,
       CAST(rank() OVER ({part} ORDER BY row_count DESC) AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER ({part} ORDER BY row_count DESC, {order_keys}) AS pick
      FROM ({source}) s) t
WHERE pick <= {k}
"""


# Reference SQL: the NULL count of every parsed column, in one row.
CAMPAIGN_NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f'CAST(sum(CASE WHEN "{c}" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS "{c}"' for c in RAW_COLUMNS
) + f" FROM ({PARSED_CAMPAIGNS_SQL}) p"

# Reference SQL: the 20 most frequent raw values of each categorical column.
CAMPAIGN_VALUE_COUNTS_SQL = _ranked_sql(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS row_count FROM campaigns GROUP BY {c}"
        for c in CATEGORICAL_COLUMNS
    ),
    "value",
    20,
    partition="column_name",
)

# Reference SQL: the 50 most frequent raw (country, currency) pairs.
COUNTRY_CURRENCY_COUNTS_SQL = _ranked_sql(
    "SELECT country, currency, count(*) AS row_count FROM campaigns GROUP BY country, currency",
    "country, currency",
    50,
)

# Reference SQL: the 50 most frequent repaired pairs, before any fill.
REPAIRED_COUNTRY_CURRENCY_COUNTS_SQL = _ranked_sql(
    """SELECT country2, currency2, count(*) AS row_count FROM (
         SELECT CASE WHEN country = 'False' THEN currency ELSE country END AS country2,
                CASE WHEN length(currency) = 3 THEN currency END AS currency2
         FROM campaigns) r GROUP BY country2, currency2""",
    "country2, currency2",
    50,
)

# Reference SQL: currencies of the rows whose country is the stray 'False'.
SUSPECT_COUNTRY_CURRENCIES_SQL = _ranked_sql(
    "SELECT currency, count(*) AS row_count FROM campaigns WHERE country = 'False' GROUP BY currency",
    "currency",
    50,
)

# Reference SQL: count, mean, sample deviation and range of three parsed columns.
CAMPAIGN_NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean,
       stddev_samp({c}) AS stddev, min({c}) AS min, max({c}) AS max
FROM ({PARSED_CAMPAIGNS_SQL}) p"""
    for c in ("goal", "backers_count", "final_status")
)

# Reference SQL: distinct parsed deadlines.
DISTINCT_DEADLINES_SQL = f"SELECT DISTINCT deadline FROM ({PARSED_CAMPAIGNS_SQL}) p"

# Reference SQL: row and column counts of the raw export.
CAMPAIGN_TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, 14 AS n_columns FROM campaigns"

# Reference SQL: the 200 most frequent parsed goals of labelled rows, before filling.
TOP_GOAL_VALUES_SQL = _ranked_sql(
    f"SELECT goal, count(*) AS row_count FROM ({PARSED_CAMPAIGNS_SQL}) p "
    "WHERE final_status IN (0, 1) GROUP BY goal",
    "goal",
    200,
)

# Reference SQL: present raw values that fail the lenient integer parse.
UNPARSEABLE_NUMERIC_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {c} AS value, count(*) AS row_count FROM campaigns
WHERE {c} IS NOT NULL AND {LENIENT.format(c=c)} IS NULL GROUP BY {c}"""
    for c in NUMERIC_COLUMNS
)

# Reference SQL: campaign ids held by several rows, copies told from snapshots.
DUPLICATE_PROJECT_REPORT_SQL = f"""
SELECT project_id, count(*) AS n_rows,
       count(DISTINCT ({", ".join(f'"{c}"' for c in RAW_COLUMNS)})) AS n_distinct_rows,
       count(DISTINCT coalesce(final_status, '<null>')) AS n_labels
FROM campaigns GROUP BY project_id HAVING count(*) >= 2
"""

# Reference SQL: rows with missing or out-of-order epoch fields, per kind.
CAMPAIGN_TIMELINE_ANOMALIES_SQL = f"""
WITH p AS ({PARSED_CAMPAIGNS_SQL})
SELECT 'missing_time' AS kind, count(*) FILTER (WHERE created_at IS NULL OR launched_at IS NULL
       OR deadline IS NULL OR state_changed_at IS NULL) AS row_count FROM p
UNION ALL SELECT 'created_after_launch', count(*) FILTER (WHERE created_at > launched_at) FROM p
UNION ALL SELECT 'deadline_before_launch', count(*) FILTER (WHERE deadline < launched_at) FROM p
UNION ALL SELECT 'changed_before_launch', count(*) FILTER (WHERE state_changed_at < launched_at) FROM p
"""


def parsed_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled export with its seven numeric columns parsed."""
    return parse_campaigns(campaigns(spark, folder))


def campaign_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every column of the parsed export, in one row."""
    return null_profile(parsed_campaigns(spark, folder))


def campaign_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent raw values of each categorical column, with row counts."""
    return long_value_counts(campaigns(spark, folder), CATEGORICAL_COLUMNS, 20)


def country_currency_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most frequent raw (country, currency) pairs."""
    counts = value_counts(campaigns(spark, folder), ["country", "currency"])
    return top_k(counts, 50, tie_break=["country", "currency"])


def repaired_country_currency_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most frequent (country2, currency2) pairs after repair, before any fill."""
    counts = value_counts(repair_codes(campaigns(spark, folder)), ["country2", "currency2"])
    return top_k(counts, 50, tie_break=["country2", "currency2"])


def suspect_country_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """Raw currencies of rows whose country holds the stray 'False', most frequent first."""
    suspect = campaigns(spark, folder).where(F.col("country") == STRAY_COUNTRY)
    return top_k(value_counts(suspect, ["currency"]), 50, tie_break=["currency"])


def campaign_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of goal, backers_count and final_status."""
    return numeric_summary(parsed_campaigns(spark, folder), ["goal", "backers_count", "final_status"])


def distinct_deadlines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct parsed deadlines (one NULL row if any deadline is missing or unparseable)."""
    return distinct_values(parsed_campaigns(spark, folder), ["deadline"])


def campaign_table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the raw export."""
    return table_shape(campaigns(spark, folder))


def top_goal_values(spark: SparkSession, folder: str) -> DataFrame:
    """The 200 most frequent parsed goals of labelled rows, missing goals one NULL group."""
    labelled = parsed_campaigns(spark, folder).where(F.col("final_status").isin(*LABEL_VALUES))
    return top_k(value_counts(labelled, ["goal"]), 200, tie_break=["goal"])


def preview_cleaned_campaigns(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """A small preview (n rows) of the cleaned table."""
    return preview(cleaned_campaigns(spark, folder), n)


def unparseable_numeric_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw numeric values that are present but fail the lenient parse, with their counts."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in NUMERIC_COLUMNS])
    )
    longform = campaigns(spark, folder).select(pairs.alias("_p")).select("_p.*")
    bad = longform.where(F.col("value").isNotNull() & lenient_int("value").isNull())
    return value_counts(bad, ["column_name", "value"])


def duplicate_project_report(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign ids held by two or more rows: rows, distinct whole rows and distinct labels.

    Whole rows are first collapsed to (row, multiplicity) with map-side partial
    aggregation, so the copies of a very common campaign shrink to a few rows per task
    before any shuffle by campaign id.
    """
    raw = campaigns(spark, folder)
    rows = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = rows.groupBy("project_id").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        (F.count_distinct("final_status") + F.max(F.col("final_status").isNull().cast("long"))).alias("n_labels"),
    )
    return per_id.where(F.col("n_rows") >= 2)


def campaign_timeline_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose epoch fields are missing or out of order, one row per kind of problem."""
    p = parsed_campaigns(spark, folder)
    c, la, dl, sc = (F.col(x) for x in ("created_at", "launched_at", "deadline", "state_changed_at"))
    kinds = [
        ("missing_time", c.isNull() | la.isNull() | dl.isNull() | sc.isNull()),
        ("created_after_launch", c > la),
        ("deadline_before_launch", dl < la),
        ("changed_before_launch", sc < la),
    ]
    wide = p.agg(*[F.count(F.when(cond, F.lit(1))).alias(k) for k, cond in kinds])
    pairs = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("row_count")) for k, _ in kinds])
    return wide.select(F.inline(pairs))


def approx_distinct_deadlines(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct parsed deadlines, from a HyperLogLog++ sketch (~0.5% error)."""
    p = parsed_campaigns(spark, folder)
    return p.agg(F.approx_count_distinct("deadline", 0.005).cast("double").alias("n_deadlines"))
