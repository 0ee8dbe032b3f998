"""The crowdfunding-campaign layout and the cleaning that turns raw exports into training rows.

The raw export has 14 text columns. Cleaning keeps labelled rows (outcome 0 or 1),
repairs the country and currency codes, derives two durations and one text field, and
fills gaps with in-band sentinels (-1, -1.0, 'unknown'), giving eight columns:

    project_id, goal, final_status, country2, currency2, days_campaign, hours_prep, text

Every step is a narrow expression, so the whole cleaning is a single scan-to-write
stage. Columns the caller passes through (for example a row key) are kept at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabtext.functions import (
    code_of_length,
    days_between,
    hours_between_rounded,
    join_lower,
    repair_from,
)
from tabtext.operators.cleaning import fill_missing, keep_values, parse_integers

# The 14 columns of a labelled export, in file order.
RAW_COLUMNS = (
    "project_id", "name", "desc", "goal", "keywords", "disable_communication", "country",
    "currency", "deadline", "state_changed_at", "created_at", "launched_at", "backers_count",
    "final_status",
)
# The seven columns holding numbers as text.
NUMERIC_COLUMNS = (
    "goal", "deadline", "state_changed_at", "created_at", "launched_at", "backers_count",
    "final_status",
)
# Columns of an unlabelled export: the raw ones minus those known only after the outcome.
OPEN_COLUMNS = tuple(
    c for c in RAW_COLUMNS if c not in ("state_changed_at", "backers_count", "final_status")
)
# Dropped before the repair: an unused flag and two columns that leak the outcome.
UNUSED_COLUMNS = ("disable_communication", "backers_count", "state_changed_at")
CATEGORICAL_COLUMNS = ("disable_communication", "country", "currency", "final_status")
LABEL = "final_status"
LABEL_VALUES = (0, 1)
STRAY_COUNTRY = "False"

CLEAN_COLUMNS = (
    "project_id", "goal", "final_status", "country2", "currency2", "days_campaign",
    "hours_prep", "text",
)
CLEAN_OPEN_COLUMNS = tuple(c for c in CLEAN_COLUMNS if c != LABEL)
CLEAN_SCHEMA = (
    "project_id string, goal int, final_status int, country2 string, currency2 string, "
    "days_campaign double, hours_prep double, text string"
)
RAW_SCHEMA = ", ".join(f"`{c}` string" for c in RAW_COLUMNS)
OPEN_SCHEMA = ", ".join(f"`{c}` string" for c in OPEN_COLUMNS)
HEADER_LINE = ",".join(RAW_COLUMNS)


def parse_campaigns(raw: DataFrame) -> DataFrame:
    """Parse the numeric text columns that `raw` has, leaving the rest as they are."""
    return parse_integers(raw, [c for c in NUMERIC_COLUMNS if c in raw.columns])


def repair_codes(df: DataFrame) -> DataFrame:
    """Add country2 and currency2; currency2 stays NULL where the code is not 3 long."""
    return df.withColumns(
        {
            "country2": repair_from("country", "currency", STRAY_COUNTRY),
            "currency2": code_of_length("currency", 3),
        }
    )


def time_features(df: DataFrame) -> DataFrame:
    """Add days_campaign and hours_prep from parsed epoch seconds (-1.0 when missing)."""
    return df.withColumns(
        {
            "days_campaign": days_between("launched_at", "deadline"),
            "hours_prep": hours_between_rounded("created_at", "launched_at", 3),
        }
    )


def text_field(df: DataFrame) -> DataFrame:
    """Add text: lower-cased name, desc and keywords joined by spaces, or NULL."""
    return df.withColumn("text", join_lower("name", "desc", "keywords"))


def clean_parsed(parsed: DataFrame, labelled: bool = True) -> DataFrame:
    """Clean a table whose numeric columns are already parsed.

    With `labelled`, rows keep only outcomes 0 and 1 (NULL is dropped too). Extra
    columns beyond the raw layout are carried through at the end.
    """
    known = set(RAW_COLUMNS)
    extras = [c for c in parsed.columns if c not in known]
    df = parsed.drop(*UNUSED_COLUMNS)
    df = repair_codes(df)
    if labelled:
        df = keep_values(df, LABEL, LABEL_VALUES)
    df = text_field(time_features(df))
    df = fill_missing(df, {"goal": -1, "currency2": "unknown", "text": "unknown"})
    out = CLEAN_COLUMNS if labelled else CLEAN_OPEN_COLUMNS
    return df.select(*out, *extras)


def clean_campaigns_frame(raw: DataFrame, labelled: bool = True) -> DataFrame:
    """Raw export (all text) -> cleaned rows. See the module docstring."""
    return clean_parsed(parse_campaigns(raw), labelled=labelled)
