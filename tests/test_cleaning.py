"""Cleaning: the lenient parse, repairs, durations, text field and fills on edge rows."""

from __future__ import annotations

import os

import pytest

from tabtext.functions import lenient_int
from tabtext.plans.campaign_frames import RAW_COLUMNS, RAW_SCHEMA, clean_campaigns_frame
from tabtext.plans.cleaning import run_clean_job

# Made-up campaign rows, each carrying one kind of dirt the cleaning has to handle.
EDGE_ROWS = [
    ("p1", "Solar Lamp", "A BRIGHT idea", "500.0", "solar-lamp", "False", "US", "USD", "1402592000", "1402592001", "1399994600", "1400000000", "12", "1"),
    ("p2", "Swap", "Shifted codes", "1000.99", "swap", "False", "False", "GB", "1400043200", "1400043201", "1399998191", "1400000000", "0", "0"),
    ("p3", "No Desc", None, "n/a", "no-desc", "False", "CA", "CAD", None, "1400000001", "1399996400", "1400000000", "3", "0"),
    ("p4", "Back", "Dated", "2147483648", "back", "True", "false", None, "1399913600", "1400000001", "1400000009", "1400000000", "1", "1"),
    ("p5", "Lost", "No country", "-1.9", "lost", "False", None, "EURO", "1400086400", "1400086401", None, "1400000000", "1", "0"),
    ("p6", "Both", "Missing", "7", "both", "False", "False", None, "1400086400", "1400086401", "1399996400", None, "1", "1.0"),
    ("p7", "Bad", "Label", "10", "bad", "False", "US", "USD", "1400086400", "1400086401", "1399996400", "1400000000", "1", "7"),
    ("p8", "Null", "Label", "10", "null", "False", "US", "USD", "1400086400", "1400086401", "1399996400", "1400000000", "1", None),
]

EXPECTED = {
    "p1": (500, 1, "US", "USD", 30.0, 1.5, "solar lamp a bright idea solar-lamp"),
    "p2": (1000, 0, "GB", "unknown", 0.5, 0.502, "swap shifted codes swap"),
    "p3": (-1, 0, "CA", "CAD", -1.0, 1.0, "unknown"),
    "p4": (-1, 1, "false", "unknown", -1.0, -0.002, "back dated back"),
    "p5": (-1, 0, None, "unknown", 1.0, -1.0, "lost no country lost"),
    "p6": (7, 1, None, "unknown", -1.0, -1.0, "both missing both"),
}


def test_lenient_parse_examples(spark):
    cases = [("1000.99", 1000), ("-1.9", -1), (" 500 ", 500), ("5.", 5), (".5", None), ("n/a", None),
             ("3e3", None), ("2147483648", None), ("1400000000000", None), ("", None), (None, None),
             ("+7", 7), ("-0.5", 0), ("1400000000.0", 1400000000)]
    df = spark.createDataFrame(cases, "raw string, want int")
    got = df.select("want", lenient_int("raw").alias("got")).collect()
    assert all(r["want"] == r["got"] for r in got), got


def test_edge_rows_clean_as_specified(spark):
    raw = spark.createDataFrame(EDGE_ROWS, RAW_SCHEMA)
    rows = {r["project_id"]: tuple(r)[1:] for r in clean_campaigns_frame(raw).collect()}
    assert set(rows) == set(EXPECTED)
    for key, want in EXPECTED.items():
        assert rows[key] == want, (key, rows[key])


def test_clean_plan_has_no_shuffle_or_python(spark):
    raw = spark.createDataFrame(EDGE_ROWS, RAW_SCHEMA)
    plan = clean_campaigns_frame(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "BatchEvalPython" not in plan


def test_clean_job_writes_and_profiles(spark, scratch):
    raw = spark.createDataFrame(EDGE_ROWS, RAW_SCHEMA)
    result = run_clean_job(raw, os.path.join(scratch, "cleaned"))
    assert spark.read.parquet(result.path).count() == 6
    assert result.null_profile["goal"] == 2  # 'n/a' and the value beyond the int range
    assert result.null_profile["final_status"] == 1
    assert result.null_profile["project_id"] == 0
    assert list(result.null_profile) == list(RAW_COLUMNS)


def test_empty_table_profile_is_nulls(spark):
    from tabtext.operators.profiling import null_profile

    empty = spark.createDataFrame([], RAW_SCHEMA)
    row = null_profile(empty).collect()[0]
    assert all(v is None for v in row)


def test_text_field_keeps_whitespace_and_voids_on_null(spark):
    from tabtext.functions import join_lower

    df = spark.createDataFrame([("ÉCOLE\tX", " a  b ", "k"), ("A", None, "k"), ("", "", "")], "n string, d string, k string")
    got = [r[0] for r in df.select(join_lower("n", "d", "k")).collect()]
    assert got == ["école\tx  a  b  k", None, "  "]


def test_days_and_hours_rounding(spark):
    from tabtext.functions import days_between, hours_between_rounded

    # 9 s is 0.0025 h and -9 s is -0.0025 h: halves go up.
    df = spark.createDataFrame([(0, 9, 86400), (9, 0, None)], "c long, l long, d long")
    got = df.select(hours_between_rounded("c", "l").alias("h"), days_between("l", "d").alias("days")).collect()
    assert got[0]["h"] == 0.003 and got[1]["h"] == -0.002
    assert got[0]["days"] == pytest.approx((86400 - 9) / 86400) and got[1]["days"] == -1.0


def test_invalid_cleaned_table_stops_training(spark):
    import pytest as _pytest

    from tabtext.plans.cleaning import CleanedTableInvalid, require_valid, validate_cleaned

    # Made-up cleaned rows, one breaking the currency form and one the label domain.
    rows = spark.createDataFrame(
        [("a", 1, 1, "US", "USD", 1.0, 1.0, "x"), ("b", 1, 2, "US", "US", 1.0, 1.0, "y")],
        "project_id string, goal int, final_status int, country2 string, currency2 string, "
        "days_campaign double, hours_prep double, text string",
    )
    counts = {r.rule: r.violations for r in validate_cleaned(rows).collect()}
    assert counts["currency2_form"] == 1 and counts["final_status_domain"] == 1 and counts["goal_null"] == 0
    with _pytest.raises(CleanedTableInvalid):
        require_valid(rows)
    require_valid(rows.where("project_id = 'a'"))


def test_lenient_parse_rejects_line_breaks(spark):
    # Made-up values: Java's $ would match before each of these final line breaks.
    rows = spark.createDataFrame([("500\n",), ("7\r\n",), ("12\u2028",), ("12",)], "v string")
    assert [r[0] for r in rows.select(lenient_int("v")).collect()] == [None, None, None, 12]


def test_work_folder_is_the_same_in_each_call(spark):
    from tabtext.sources.tables import work_folder

    assert work_folder(spark) == work_folder(spark)
