"""The campaign cleaning job and the queries that expose each of its steps.

Each query takes a Spark session and the folder holding the tables and returns a
DataFrame. The job itself (:func:`run_clean_job`) reads the raw export, profiles its
NULLs during the same pass that writes the cleaned Parquet table, and returns where it
wrote and what it counted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtext.functions import days_between
from tabtext.operators.profiling import null_profile
from tabtext.operators.sampling import distinct_except
from tabtext.operators.merge import merge_latest, read_latest
from tabtext.plans.campaign_frames import (
    LABEL_VALUES,
    OPEN_COLUMNS,
    RAW_COLUMNS,
    clean_campaigns_frame,
    clean_parsed,
    parse_campaigns,
    repair_codes,
    text_field,
    time_features,
)
from tabtext.sources.files import path_exists, write_parquet
from tabtext.sources.tables import job_folder, read_table

LENIENT = "TRY_CAST(regexp_extract(trim({c}), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER)"

# Reference SQL: every campaigns row with its seven numeric columns parsed leniently.
PARSED_CAMPAIGNS_SQL = f"""
SELECT project_id, name, "desc", {LENIENT.format(c='goal')} AS goal, keywords,
       disable_communication, country, currency,
       {LENIENT.format(c='deadline')} AS deadline,
       {LENIENT.format(c='state_changed_at')} AS state_changed_at,
       {LENIENT.format(c='created_at')} AS created_at,
       {LENIENT.format(c='launched_at')} AS launched_at,
       {LENIENT.format(c='backers_count')} AS backers_count,
       {LENIENT.format(c='final_status')} AS final_status
FROM campaigns
"""

# Reference SQL: the eight-column cleaned training table.
CLEANED_CAMPAIGNS_SQL = f"""
SELECT project_id,
       coalesce(goal, -1) AS goal,
       final_status,
       CASE WHEN country = 'False' THEN currency ELSE country END AS country2,
       coalesce(CASE WHEN length(currency) = 3 THEN currency END, 'unknown') AS currency2,
       coalesce(CAST(CAST(deadline AS BIGINT) - CAST(launched_at AS BIGINT) AS DOUBLE) / 86400.0,
                -1.0) AS days_campaign,
       coalesce(floor(CAST(CAST(launched_at AS BIGINT) - CAST(created_at AS BIGINT) AS DOUBLE)
                      / 3600.0 * 1000.0 + 0.5) / 1000.0, -1.0) AS hours_prep,
       coalesce(lower(name) || ' ' || lower("desc") || ' ' || lower(keywords), 'unknown') AS text
FROM ({PARSED_CAMPAIGNS_SQL}) p
WHERE final_status IN (0, 1)
"""

# Reference SQL: the seven parsed numeric columns of every row.
CAST_CAMPAIGN_INTEGERS_SQL = f"""
SELECT project_id, goal, deadline, state_changed_at, created_at, launched_at, backers_count,
       final_status
FROM ({PARSED_CAMPAIGNS_SQL}) p
"""

# Reference SQL: country and currency repair, before any fill.
REPAIRED_CODES_SQL = """
SELECT project_id, country, currency,
       CASE WHEN country = 'False' THEN currency ELSE country END AS country2,
       CASE WHEN length(currency) = 3 THEN currency END AS currency2
FROM campaigns
"""

# Reference SQL: the two durations of every row.
TIME_FEATURES_SQL = f"""
SELECT project_id,
       coalesce(CAST(CAST(deadline AS BIGINT) - CAST(launched_at AS BIGINT) AS DOUBLE) / 86400.0,
                -1.0) AS days_campaign,
       coalesce(floor(CAST(CAST(launched_at AS BIGINT) - CAST(created_at AS BIGINT) AS DOUBLE)
                      / 3600.0 * 1000.0 + 0.5) / 1000.0, -1.0) AS hours_prep
FROM ({PARSED_CAMPAIGNS_SQL}) p
"""

# Reference SQL: the combined lower-case text of every row.
TEXT_FIELD_SQL = """
SELECT project_id,
       coalesce(lower(name) || ' ' || lower("desc") || ' ' || lower(keywords), 'unknown') AS text
FROM campaigns
"""

# Reference SQL: sentinel fills over every row, country2 left unfilled.
FILLED_GAPS_SQL = f"""
SELECT project_id,
       coalesce(goal, -1) AS goal,
       CASE WHEN country = 'False' THEN currency ELSE country END AS country2,
       coalesce(CASE WHEN length(currency) = 3 THEN currency END, 'unknown') AS currency2,
       coalesce(lower(name) || ' ' || lower("desc") || ' ' || lower(keywords), 'unknown') AS text,
       coalesce(CAST(CAST(launched_at AS BIGINT) - CAST(created_at AS BIGINT) AS DOUBLE) / 86400.0,
                -1.0) AS prep_days
FROM ({PARSED_CAMPAIGNS_SQL}) p
"""

# Reference SQL: one-row summary of what cleaning kept, dropped and filled.
CLEANING_REPORT_SQL = f"""
WITH p AS ({PARSED_CAMPAIGNS_SQL}),
k AS (SELECT * FROM p WHERE final_status IN (0, 1))
SELECT (SELECT count(*) FROM p) AS raw_rows,
       count(*) AS kept_rows,
       (SELECT count(*) FROM p) - count(*) AS dropped_label_rows,
       count(*) FILTER (WHERE final_status = 0) AS label_0,
       count(*) FILTER (WHERE final_status = 1) AS label_1,
       count(*) FILTER (WHERE goal IS NULL) AS null_goal,
       count(*) FILTER (WHERE currency IS NULL OR length(currency) <> 3) AS null_currency2,
       count(*) FILTER (WHERE name IS NULL OR "desc" IS NULL OR keywords IS NULL) AS null_text,
       count(*) FILTER (WHERE (CASE WHEN country = 'False' THEN currency ELSE country END) IS NULL)
           AS null_country2
FROM k
"""

# Reference SQL: distinct unlabelled rows that no labelled row repeats.
NEW_OPEN_ROWS_SQL = """
SELECT project_id, name, "desc", goal, keywords, disable_communication, country, currency,
       deadline, created_at, launched_at FROM campaigns_open
EXCEPT
SELECT project_id, name, "desc", goal, keywords, disable_communication, country, currency,
       deadline, created_at, launched_at FROM campaigns
"""


@dataclass(frozen=True)
class CleanResult:
    """Outcome of a cleaning run: where the table went and the NULLs it saw."""

    path: str
    null_profile: dict


def campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled campaign export of `folder`, as stored (all text)."""
    return read_table(spark, folder, "campaigns")


def cleaned_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned campaign rows of `folder`, computed lazily (nothing is written)."""
    return clean_campaigns_frame(campaigns(spark, folder))


def run_clean_job(raw: DataFrame, output: str, profile_output: str | None = None) -> CleanResult:
    """Clean `raw`, write it as Parquet at `output` (replacing earlier output), profile NULLs.

    The NULL profile of the parsed table is a separate single-row aggregation: it
    reads the raw columns once more but keeps the write a plain narrow scan-to-file
    stage. (Observed metrics would save that pass, but in this Spark version they
    leave the session unable to serialize later ML tasks.) With `profile_output`, the
    profile row is also written there as Parquet.
    """
    parsed = parse_campaigns(raw)
    write_parquet(clean_parsed(parsed), output)
    profile = null_profile(parsed.select(*RAW_COLUMNS))
    if profile_output is not None:
        write_parquet(profile.coalesce(1), profile_output)
        profile = profile.sparkSession.read.parquet(profile_output)
    row = profile.first()
    return CleanResult(output, row.asDict() if row is not None else {})


def clean_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Raw labelled export -> eight-column cleaned training table, written as Parquet."""
    out = job_folder(spark, "clean_campaigns", folder)
    result = run_clean_job(campaigns(spark, folder), out + "/cleaned", out + "/null_profile")
    return spark.read.parquet(result.path)


def cast_campaign_integers(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with the seven numeric text columns parsed to 32-bit integers."""
    parsed = parse_campaigns(campaigns(spark, folder))
    return parsed.select(
        "project_id", "goal", "deadline", "state_changed_at", "created_at", "launched_at",
        "backers_count", "final_status",
    )


def repair_country_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Country recovered from the currency where the export left 'False'; bad codes voided."""
    return repair_codes(campaigns(spark, folder)).select(
        "project_id", "country", "currency", "country2", "currency2"
    )


def campaign_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign length in days and preparation time in hours for every row."""
    df = time_features(parse_campaigns(campaigns(spark, folder)))
    return df.select("project_id", "days_campaign", "hours_prep")


def campaign_text_field(spark: SparkSession, folder: str) -> DataFrame:
    """The single lower-case text field built from name, blurb and keywords."""
    df = text_field(campaigns(spark, folder))
    return df.select("project_id", F.coalesce("text", F.lit("unknown")).alias("text"))


def fill_campaign_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Sentinel fills for every row: goal -1, currency2 and text 'unknown', prep_days -1.0."""
    df = text_field(repair_codes(parse_campaigns(campaigns(spark, folder))))
    return df.select(
        "project_id",
        F.coalesce("goal", F.lit(-1)).alias("goal"),
        "country2",
        F.coalesce("currency2", F.lit("unknown")).alias("currency2"),
        F.coalesce("text", F.lit("unknown")).alias("text"),
        days_between("created_at", "launched_at", missing=-1.0).alias("prep_days"),
    )


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row: rows kept and dropped by the label filter and gaps among kept rows."""
    df = text_field(repair_codes(parse_campaigns(campaigns(spark, folder))))
    kept = F.col("final_status").isin(*LABEL_VALUES)

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return df.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        n(kept).alias("kept_rows"),
        n(~F.coalesce(kept, F.lit(False))).alias("dropped_label_rows"),
        n(F.col("final_status") == 0).alias("label_0"),
        n(F.col("final_status") == 1).alias("label_1"),
        n(kept & F.col("goal").isNull()).alias("null_goal"),
        n(kept & F.col("currency2").isNull()).alias("null_currency2"),
        n(kept & F.col("text").isNull()).alias("null_text"),
        n(kept & F.col("country2").isNull()).alias("null_country2"),
    )


def new_open_campaign_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct unlabelled rows that equal no labelled row over the 11 shared columns.

    The labelled export, the larger table, contributes only row fingerprints to the
    anti join; see :func:`tabtext.operators.sampling.distinct_except`.
    """
    cols = list(OPEN_COLUMNS)
    open_rows = read_table(spark, folder, "campaigns_open").select(*cols)
    return distinct_except(open_rows, campaigns(spark, folder).select(*cols), cols)


def validate_cleaned(cleaned: DataFrame) -> DataFrame:
    """One row per guarantee of the cleaned table with the number of rows breaking it."""

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    fs, cur = F.col("final_status"), F.col("currency2")
    rules = [
        ("project_id_null", F.col("project_id").isNull()),
        ("goal_null", F.col("goal").isNull()),
        ("final_status_domain", fs.isNull() | ~fs.isin(*LABEL_VALUES)),
        ("currency2_form", cur.isNull() | ((cur != "unknown") & (F.length(cur) != 3))),
        ("text_null", F.col("text").isNull()),
        ("days_campaign_null", F.col("days_campaign").isNull()),
        ("hours_prep_null", F.col("hours_prep").isNull()),
    ]
    wide = cleaned.agg(*[n(cond).alias(name) for name, cond in rules])
    pairs = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations")) for name, _ in rules])
    return wide.select(F.inline(pairs))


class CleanedTableInvalid(ValueError):
    """Raised when a cleaned table breaks a guarantee the training job relies on."""


def require_valid(cleaned: DataFrame) -> None:
    """Stop with :class:`CleanedTableInvalid` when any guarantee is broken."""
    bad = {r["rule"]: r["violations"] for r in validate_cleaned(cleaned).collect() if r["violations"]}
    if bad:
        raise CleanedTableInvalid(f"cleaned table breaks: {bad}")


def written_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table as it lies in storage; the cleaning job runs first if it never has."""
    path = job_folder(spark, "clean_campaigns", folder) + "/cleaned"
    return spark.read.parquet(path) if path_exists(spark, path + "/_SUCCESS") else clean_campaigns(spark, folder)


def validate_cleaned_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Check the table written by the cleaning job, as it is now, against its guarantees."""
    return validate_cleaned(written_campaigns(spark, folder))


def latest_snapshot_candidates(raw: DataFrame) -> DataFrame:
    """Labelled rows cleaned, with the ranking that picks a campaign's latest snapshot.

    Ranking: parsed state_changed_at, then parsed backers_count, then the 14 raw values
    in column order compared as text; NULL is lowest everywhere.
    """
    parsed = parse_campaigns(raw.select(*RAW_COLUMNS, F.struct(*RAW_COLUMNS).alias("_raw")))
    parsed = parsed.select(*RAW_COLUMNS, "_raw", F.col("state_changed_at").alias("_changed"),
                           F.col("backers_count").alias("_backers"))
    cleaned = clean_parsed(parsed)
    return cleaned.select(
        "project_id", F.col("_changed").alias("state_changed_at"), *[c for c in cleaned.columns if c not in ("project_id", "_raw", "_changed", "_backers")],
        "_backers", "_raw",
    )


UPSERT_RANKING = ("state_changed_at", "_backers", "_raw")
UPSERT_COLUMNS = (
    "project_id", "state_changed_at", "goal", "final_status", "country2", "currency2",
    "days_campaign", "hours_prep", "text",
)


def upsert_latest_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the labelled export into a table holding each campaign's latest snapshot.

    New campaigns are inserted and older snapshots replaced; merging the same export
    again leaves the table as it was.
    """
    table = job_folder(spark, "upsert_latest_campaigns", folder) + "/latest"
    merge_latest(spark, table, latest_snapshot_candidates(campaigns(spark, folder)), "project_id", UPSERT_RANKING)
    return read_latest(spark, table).select(*UPSERT_COLUMNS)

# Reference SQL: latest labelled snapshot per campaign, cleaned.
UPSERT_LATEST_CAMPAIGNS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY
           {LENIENT.format(c='state_changed_at')} DESC NULLS LAST,
           {LENIENT.format(c='backers_count')} DESC NULLS LAST,
           {", ".join(f'"{c}" DESC NULLS LAST' for c in RAW_COLUMNS)}) AS pick
  FROM campaigns
  WHERE {LENIENT.format(c='final_status')} IN (0, 1)),
latest AS (SELECT * EXCLUDE (pick) FROM ranked WHERE pick = 1)
SELECT c.project_id, {LENIENT.format(c='l.state_changed_at')} AS state_changed_at,
       c.goal, c.final_status, c.country2, c.currency2, c.days_campaign, c.hours_prep, c.text
FROM ({CLEANED_CAMPAIGNS_SQL.replace("FROM campaigns", "FROM latest")}) c
JOIN latest l USING (project_id)
"""
