"""Edge cases of the column functions and operators, on rows built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt


from shiftledger.functions import dates, text
from shiftledger.operators import aggregates, reshape, rules
from shiftledger.plans import timecards
from shiftledger.sources.archive import manifest


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_work_date_layouts(spark):
    got = _one(spark, dates.parse_work_date("v"),
               ["Jan  2 2025 12:00AM", " jan 22 2025 12:00AM ", "12/28/2024 0:00", "1/5/2024 0:00",
                "1/10/2025 0:00", "Feb 30 2025 12:00AM", "TBD", None, ""])
    assert got == [dt.date(2025, 1, 2), dt.date(2025, 1, 22), dt.date(2024, 12, 28), None, None, None,
                   None, None, None]


def test_clock_time_layouts(spark):
    got = _one(spark, dates.parse_clock_time("v"),
               ["Jan  2 2025  6:00AM", "Jan 22 2025 12:00PM", "1/2/2025 14:30", "1/2/2025 24:00", "x"])
    assert got == [dt.datetime(2025, 1, 2, 6), dt.datetime(2025, 1, 22, 12), dt.datetime(2025, 1, 2, 14, 30),
                   None, None]


def test_forecast_cells_count_only_digits(spark):
    got = _one(spark, text.parse_count("v"), [" 1,240", "62.5", "-", "n/a", "", None, "7389", "-5"])
    assert got == [1240, None, None, None, None, None, 7389, None]


def test_month_headers(spark):
    got = _one(spark, dates.month_key(dates.parse_month_header("v")),
               ["y24_jan", "jan_25", "jan_2024", "Dec-25", "24-Feb", "total"])
    assert got == ["2024-01", "2025-01", "2024-01", "2025-12", "2024-02", None]


def test_header_parsed_at_plan_time_agrees_with_column_function(spark):
    headers = ["y24_jan", "jan_25", "jan_2024", "Dec-25", "24-Feb", "total", "xyz_25", "y24_abc",
               "FEB_2028", "feb-29", "sep_2024", "jan_25x", "ja_25", "y2_jan", "May-2031"]
    got = _one(spark, dates.month_key(dates.parse_month_header("v")), headers)
    want = [d and d.strftime("%Y-%m") for d in map(dates.month_of_header, headers)]
    assert got == want


def test_unpivot_months_days_in_month(spark):
    df = spark.createDataFrame([("A", "1", None, "3")], "k string, feb_2024 string, `Feb-25` string, xyz_25 string")
    rows = reshape.unpivot_months(df, ["k"]).orderBy("header").collect()
    assert [(r.header, r.year_month, r.days_in_month, r.value) for r in rows] == [
        ("Feb-25", "2025-02", 28, None), ("feb_2024", "2024-02", 29, "1"), ("xyz_25", None, None, "3")]


def test_last_rule_wins_and_missing_values_erase(spark):
    df = spark.createDataFrame([("Ramp Agent", "K1"), ("Line Ramp", "K1"), ("Ramp Agent", None),
                                ("CSR", "XHB900117OPSAG"), ("Pilot", "K1")], "job_desc string, job_key string")
    got = [r[0] for r in df.select(rules.classify(rules.OVERTIME_DEPARTMENT_RULES)).collect()]
    assert got == ["RAMP", "LINE SERVICEMAN", None, "GS", None]


def test_membership_rule_never_erases(spark):
    df = spark.createDataFrame([("J9-AGENTSPECIALIST",), ("RAMP  AGENT",), ("Ramp Agent",), (None,)],
                               "job_desc string")
    got = [r[0] for r in df.select(rules.classify(rules.ACTUAL_DEPARTMENT_RULES)).collect()]
    assert got == ["GS", "RAMP", None, None]


def test_truncation_toward_zero_and_null_voids(spark):
    df = spark.createDataFrame([("a", 7.9), ("b", -7.9), ("c", 1.0), ("c", None), ("d", 0.1), ("d", 0.2),
                                ("d", 0.7)], "k string, h double")
    got = {r["k"]: r["x"] for r in df.groupBy("k").agg(aggregates.truncated_hours("h").alias("x")).collect()}
    assert got == {"a": 7, "b": -7, "c": None, "d": 1}


def test_proration_rounds_half_to_even(spark):
    df = spark.createDataFrame([("k", 77, 31), ("k", 78, 31), ("j", 93, 31), ("m", None, 30)],
                               "key string, v bigint, days int")
    got = {r["key"]: r["forecast_hours"] for r in aggregates.prorate(df, ["key"], "v", "days").collect()}
    assert got == {"k": 2, "j": 3, "m": None}


def test_manifest_ranks_dated_files_first(spark):
    paths = ["a/2025/01/x_20250105.csv", "a/2025/01/x_20250104.csv", "a/EOM Archive/x_20250131.csv",
             "a/2022/x_20221230.csv", "a/x_Sample Data.csv", "a/2025/01/x_final.csv", "a/2025/02/x_20250230.csv",
             "a/2025/01/y_20250105.csv"]
    df = spark.createDataFrame([(p,) for p in paths], "file_path string")
    got = {r["file_path"]: (r["file_date"], r["excluded"], r["rank"], r["selected"])
           for r in manifest(df, n=2).collect()}
    assert got["a/2025/01/x_20250105.csv"] == (dt.date(2025, 1, 5), False, 1, True)
    assert got["a/2025/01/y_20250105.csv"] == (dt.date(2025, 1, 5), False, 2, True)
    assert got["a/2025/01/x_20250104.csv"] == (dt.date(2025, 1, 4), False, 3, False)
    assert got["a/EOM Archive/x_20250131.csv"][1:] == (True, None, False)
    assert got["a/2022/x_20221230.csv"][1:] == (True, None, False)
    assert got["a/x_Sample Data.csv"][1:] == (True, None, False)
    assert got["a/2025/02/x_20250230.csv"][0] is None
    assert {got["a/2025/01/x_final.csv"][2], got["a/2025/02/x_20250230.csv"][2]} == {4, 5}


def test_running_total_stops_at_first_null(spark):
    df = spark.createDataFrame([("c", 1, 1.5), ("c", 2, 1.0), ("c", 3, None), ("c", 4, 2.0)],
                               "cell string, d int, h double")
    got = [r["mtd"] for r in aggregates.month_to_date(df, ["cell"], "d", "h").orderBy("d").collect()]
    assert got == [2, 2, None, None]


def test_a_filter_on_the_work_date_names_its_text_few_times(spark):
    schema = "file_path string, employee_id long, work_detail_hours double, dept long, " + ", ".join(
        f"{name} string" for name in ("work_summary_work_date", *timecards.TIME_COLUMNS, "project_code", *timecards.TEXT_COLUMNS))
    # Made-up lines: the text fills more than the date's 11 characters, or less.
    texts = {"Dec  6 2024 12:00AM": dt.date(2024, 12, 6), "\u00a0Dec 16 20249": dt.date(2024, 12, 16), "12/28/2024 0:00": dt.date(2024, 12, 28),
             "1/5/2024 ": dt.date(2024, 1, 5), "1/5/2024 0:00": None, "Dec 6 2024x": None, "2/30/2024": None, "NA": None}
    rows = [("a", i, 1.0, 1, text, *[None] * 8) for i, text in enumerate(texts)]
    lines = timecards.clean_timecards(spark.createDataFrame(rows, schema))
    assert [r.work_summary_work_date for r in lines.orderBy("employee_id").collect()] == list(texts.values())
    plan = lines.where("work_summary_work_date is not null")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("work_summary_work_date#") < 30
