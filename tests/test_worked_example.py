"""A worked example of the daily report, small enough to check by hand.

All rows below are made up for the test: two stations (cost centre 100 is
AAA, 200 is BBB), a base history, two extract files, a forecast, an
overtime forecast and a few flights.  As of 2025-01-20 the report window is
2024-02-01 .. 2025-01-31.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftledger.plans import categorize, flights, forecast, history, reports
from shiftledger.sources.tables import FLIGHT_SCHEMA, HISTORY_SCHEMA, RAW_EXTRACT_SCHEMA

AS_OF = dt.date(2025, 1, 20)
# (source, employee, work date, cost centre, job title, hour type, time code, hours)
LINES = [
    ("history", 1, "2025-01-02", 100, "RAMP AGENT", "REG", "WRK", 7.75),
    ("history", 1, "2025-01-02", 100, "RAMP AGENT", "OT1.5", "WRK", 1.75),
    ("history", 1, "2025-01-02", 100, "RAMP AGENT", "OT2", "WRK", 0.75),
    ("history", 9, "2024-01-31", 200, "J5E2-CUSTOMER SVC AGENT", "REG", "WRK", 8.0),
    ("20250104", 1, "2025-01-02", 100, "RAMP AGENT", "REG", "WRK", 99.0),
    ("20250104", 2, "2025-01-03", 100, "RAMP AGENT", "REG", "WRK", 4.0),
    ("20250104", 2, "2025-01-03", 100, "RAMP AGENT", "REG", "WRK", 4.0),
    ("20250104", 3, "2025-01-03", 100, "RAMP AGENT", "UNPAID", "MEAL", 0.5),
    ("20250104", 4, "2025-01-03", 999, "RAMP AGENT", "REG", "WRK", 8.0),
    ("20250104", 5, "2025-01-03", 100, "MANAGER", "REG", "WRK", 8.0),
    ("20250104", 6, "2025-01-03", 100, "RAMP AGENT", "REG", "VAC", None),
    ("20250104", 7, "2025-01-03", 100, "RAMP AGENT", "REG", "VAC", 8.0),
    ("20250103", 2, "2025-01-03", 100, "RAMP AGENT", "REG", "WRK", 6.0),
    ("20250103", 8, "2025-01-02", 100, "RAMP AGENT", "REG", "WRK", 0.5),
]
PAY_CODES = [("REG", "WRK", "1", "paid"), ("OT1.5", "WRK", "2", "paid"), ("OT2", "WRK", "3", "paid"),
             ("REG", "SICKP", "5", "paid"), ("REG", "VAC", "6", "paid"), ("REG", "TRN", "12", "paid"),
             ("UNPAID", "MEAL", "-na-", "unpaid")]
CATEGORIES = [(1, "Regular Hours", "Worked Hours"), (2, "Overtime 1.5", "Worked Hours"),
              (3, "Overtime 2.0", "Worked Hours"), (4, "Holiday Worked", "Worked Hours"),
              (5, "Sick Leave", "Unworked Hours"), (6, "Vacation", "Unworked Hours"),
              (7, "Holiday Not Worked", "Unworked Hours"), (8, "All Other", "Unworked Hours"),
              (9, "Trainers", "Training Hours"), (10, "Schedulers", "Training Hours"),
              (11, "Coaches", "Training Hours"), (12, "Training", "Training Hours")]
TOTAL_OT = (13, "Total Overtime", "Worked Hours")


def _text_date(d: str) -> str:
    day = dt.date.fromisoformat(d)
    return f"{day:%b} {day.day:>2} {day.year} 12:00AM"


@pytest.fixture(scope="module")
def inputs(spark):
    hist = [(e, dt.date.fromisoformat(d), d[:7], None, None, None, None, h, dept, None, job, ht, tc)
            for src, e, d, dept, job, ht, tc, h in LINES if src == "history"]
    raw = [(f"archive/2025/01/ops_daily_hours_{src}.csv", e, _text_date(d), None, None, None, None, h, dept, None,
            job, ht, tc) for src, e, d, dept, job, ht, tc, h in LINES if src != "history"]
    forecast_rows = [("AAA", "Ramp", "Total Hours", "1,240"), ("AAA", "Ramp", "Training", "77"),
                     ("AAA", "Ramp", "Training", "78"), ("AAA", "Ramp", "Sick Hours", "310"),
                     ("AAA", "Ramp", "Vacation", "62.5")]
    d = dt.date(2025, 1, 2)
    fl = [("F1", d, "AAA", "XYZ", 1, d, "0700", d, "08:00", "CA", 1),
          ("F1", d, "AAA", "XYZ", 1, d, "0700", d, "08:00", "CA", 2),
          ("F2", d, "AAA", "XYZ", 2, d, "0900", d, "10:00", "CA", 3),
          ("F3", d, "AAA", "XYZ", 3, d, "1100", d, "12:00", "FO", 4),
          ("F4", d, "ZZZ", "XYZ", 1, d, "1300", d, "14:00", "CA", 5)]
    return {
        "history": spark.createDataFrame(hist, HISTORY_SCHEMA),
        "raw": spark.createDataFrame(raw, RAW_EXTRACT_SCHEMA),
        "pay_codes": spark.createDataFrame(PAY_CODES, "hour_type_name string, time_code_name string, "
                                                      "code_key string, paid_unpaid string"),
        "stations": spark.createDataFrame([(100, "AAA", "Ramp"), (200, "BBB", "Customer Service")],
                                          "dept_name bigint, station string, workgroup string"),
        "forecast": spark.createDataFrame(forecast_rows, "station string, department string, category string, "
                                                         "`Jan-25` string"),
        "overtime": spark.createDataFrame([("AAA", "Ramp Agent", "J1", 93.0)],
                                          "station string, job_desc string, job_key string, jan_25 double"),
        "flights": spark.createDataFrame(fl, FLIGHT_SCHEMA),
    }


def _report(spark, inputs, categories):
    cats = spark.createDataFrame(categories, "key bigint, category string, broad_cat string")
    merged = history.refresh_history(inputs["history"], inputs["raw"])
    lines = categorize.categorize_lines(merged, inputs["pay_codes"], cats, inputs["stations"])
    fc = forecast.daily_forecast(inputs["forecast"], inputs["overtime"])
    dep = flights.daily_departures(inputs["flights"], inputs["stations"])
    return merged, lines, reports.daily_report(reports.daily_hours(lines), cats, fc, dep, AS_OF)


def test_merge_and_categorize_counts(spark, inputs):
    merged, lines, _ = _report(spark, inputs, CATEGORIES + [TOTAL_OT])
    assert merged.count() == 12
    assert lines.count() == 9


@pytest.mark.parametrize("categories,rows,actual,forecast_sum,nulls", [
    (CATEGORIES + [TOTAL_OT], 104, 18, 87, 64),
    (CATEGORIES, 96, 17, 84, 64),
])
def test_report_totals(spark, inputs, categories, rows, actual, forecast_sum, nulls):
    _, _, rep = _report(spark, inputs, categories)
    r = rep.agg(F.count(F.lit(1)), F.sum("actual_hours"), F.sum("forecast_hours"),
                F.count(F.when(F.col("forecast_hours").isNull(), 1))).collect()[0]
    assert tuple(r) == (rows, actual, forecast_sum, nulls)


def test_report_cells(spark, inputs):
    _, _, rep = _report(spark, inputs, CATEGORIES + [TOTAL_OT])
    got = {(r["work_summary_work_date"].isoformat(), r["as_task_bins"]):
           (r["actual_hours"], r["forecast_hours"], r["dep_flights_per_day"])
           for r in rep.where((F.col("station") == "AAA") & (F.col("department") == "RAMP")).collect()}
    assert got[("2025-01-02", "Regular")] == (8, 40, 2)
    assert got[("2025-01-02", "OT 1.5")] == (1, None, 2)
    assert got[("2025-01-02", "OT 2.0")] == (0, None, 2)
    assert got[("2025-01-02", "Total OT")] == (1, 3, 2)
    assert got[("2025-01-02", "Sick")] == (0, 0, 2)
    assert got[("2025-01-02", "Training")] == (0, 2, 2)
    assert got[("2025-01-03", "Regular")] == (8, 40, None)
    assert got[("2025-01-03", "Vacation")] == (0, 0, None)
    assert got[("2025-01-03", "Total OT")] == (0, 0, None)
