"""Coverage of the reports, changes between runs, budget drivers, backtest and arrival times, by hand on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from shiftledger.plans import audit, categorize, planning
from shiftledger.sources.published import PublishedTable
from shiftledger.sources.tables import HISTORY_SCHEMA, RAW_EXTRACT_SCHEMA
from shiftledger.streaming import arrivals

DAY = dt.date(2025, 3, 1)


@pytest.fixture(scope="module")
def lookups(spark):
    # REG matches two pay-code rows; cost centre 200 has two stations.
    codes = [("REG", "WRK", "1", "paid"), ("REG ", "WRK", "1", "paid"), ("X", "WRK", "-na-", "paid"), ("OT", "WRK", "2", "paid")]
    return (spark.createDataFrame(codes, "hour_type_name string, time_code_name string, code_key string, paid_unpaid string"),
            spark.createDataFrame([(1, "Regular Hours", "Worked Hours"), (2, "Overtime 1.5", "Worked Hours")], "key long, category string, broad_cat string"),
            spark.createDataFrame([(100, "AAA", "R"), (200, "AAA", "R"), (200, "BBB", "R")], "dept_name long, station string, workgroup string"))


def line(employee=1, day=DAY, hours=4.0, dept=100, job="RAMP AGENT", code="OT"):
    return (employee, day, day and f"{day:%Y-%m}", None, None, None, None, hours, dept, None, job, code, "WRK")


def test_every_line_has_one_fate(spark, lookups):
    rows = [line(), line(hours=None), line(code="REG"), line(code="REG", dept=200), line(code="?", dept=9), line(code="X"), line(dept=9, job="MANAGER"), line(dept=None),
            line(job="MANAGER"), line(day=None)]
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    found = {(r.year_month, r.fate): tuple(r)[2:] for r in audit.reported_hours_coverage(history, *lookups).collect()}
    # Once as it is, once without hours, twice and four times.
    assert found == {
        ("2025-03", "reported"): (4, 12.0, 28.0, pytest.approx(4 / 9)), ("2025-03", "no pay code"): (1, 4.0, 0.0, pytest.approx(1 / 9)),
        ("2025-03", "no category"): (1, 4.0, 0.0, pytest.approx(1 / 9)), ("2025-03", "no station"): (2, 8.0, 0.0, pytest.approx(2 / 9)),
        ("2025-03", "no department"): (1, 4.0, 0.0, pytest.approx(1 / 9)), (None, "reported"): (1, 4.0, 4.0, 1.0)}
    reported = categorize.categorize_lines(history, *lookups)
    assert sum(r.work_detail_hours or 0 for r in reported.collect()) == 32.0


def test_changes_add_up_to_the_current_hours(spark, lookups):
    second = DAY + dt.timedelta(1)
    frame = lambda *rows: spark.createDataFrame(list(rows), HISTORY_SCHEMA)
    before = frame(line(1), line(2, hours=6.0), line(3), line(None), line(5, day=second), line(7, dept=9))
    after = frame(line(1, hours=5.5), line(3), line(4, hours=8.0), line(None), line(5, day=second), line(6, day=dt.date(2020, 1, 1)), line(7))
    found = audit.report_changes(before, after, lambda both: categorize.categorize_lines(both, *lookups, keep=("run",)), DAY, second).collect()
    assert [tuple(r) for r in found] == [(DAY, "Overtime 1.5", "AAA", "RAMP", 18.0, 25.5, 8.0, 6.0, 5.5)]


def test_headcount_and_hours_per_head_make_the_gap(spark):
    budget = spark.createDataFrame([("AAA", "RAMP", "3/1/2025", 60.0, 1, 2), ("AAA", "RAMP", "03/01/2025", 40.0, 0, 1), ("AAA", "GS", "3/1/2025", 10.0, 0, 0),
                                    ("AAA", "CLEANER", "3/1/2025", 10.0, None, 1), ("AAA", None, "3/1/2025", 1.0, 1, 1), ("AAA", "RAMP", "3/1/2030", 1.0, 1, 1)],
                                   "station string, department string, month string, total_hours_bud double, pt_headcount int, ft_headcount int")
    lines = spark.createDataFrame([("AAA", "RAMP", "2025-03", "Regular Hours", e, h) for e, h in [(1, 20.0), (1, 10.0), (2, None)]] + [("AAA", "RAMP", "2025-03", "Vacation", 3, 8.0)],
                                  "station string, department string, year_month string, as_task_bins string, employee_id long, work_detail_hours double")
    found = {r.department: tuple(r)[3:] for r in planning.budget_variance_drivers(budget, lines, lines).collect()}
    assert found == {"RAMP": (100.0, 30.0, 4.0, 2, -70.0, -50.0, -20.0), "GS": (10.0, 0.0, 0.0, 0, -10.0, None, None), "CLEANER": (10.0, 0.0, None, 0, -10.0, None, None)}


def test_backtest_judges_all_methods_on_the_same_months(spark):
    cell = ("AAA", "RAMP", "Regular Hours")
    lines = spark.createDataFrame([(*cell, "2023-01", 7.0), (*cell, "2024-01", 10.0), (*cell, "2024-02", 4.0), (*cell, "2024-03", 99.0)],
                                  "station string, department string, as_task_bins string, year_month string, work_detail_hours double")
    planned = spark.createDataFrame([(*cell, "2024-01", 12.5), (*cell, "2024-02", 5.0), (*cell, "2024-03", None), (*cell, "2024-04", 1.0), (*cell, "2026-01", 5.0),
                                     ("BBB", "RAMP", "Vacation", "2024-01", 5.0)],
                                    "station string, department string, as_task_bins string, year_month string, planned double")
    found = planning.forecast_method_backtest(lines, planned, "2024-01", "2025-03").collect()
    # January: 10 (planned 12.5, a year before 7, a month before 0); February: 4 (5, 0, 10); April: 0 (1, 0, 99).
    assert [tuple(r) for r in found] == [(*cell, 3, 14.0, 4.5, 7.0, 115.0)]


def test_arrival_times_do_not_depend_on_order_or_repeats(spark, tmp_path):
    raw = lambda file, employee: (f"a/hours_{file}.csv", employee, "03/01/2025 0:00", None, None, None, None, 1.0, 10, None, None, None, None)
    at = lambda day, hour: dt.datetime(2025, 3, day, hour)
    deliveries = spark.createDataFrame([("a/hours_20250302.csv", at(5, 0)), ("a/hours_20250302.csv", at(4, 12)), ("a/hours_20250303.csv", at(3, 6)), ("a/hours_20250304.csv", None)],
                                       "file_path string, landed_at timestamp")
    landed, batches = arrivals.landing_times(deliveries), [[raw("20250302", 1), raw("20250302", 2)], [raw("20250303", 1), raw("20250303", 1)], [raw("20250304", 3)]]
    results = []
    for order in ([0, 1, 2], [1, 2, 0, 0]):
        state = PublishedTable(spark, str(tmp_path / str(len(order))))
        for i in order:
            arrivals.apply_arrivals(spark.createDataFrame(batches[i], RAW_EXTRACT_SCHEMA), landed, state)
        results += [tuple(r) for r in arrivals.arrival_lag(state.read()).collect()]
    # Employee 1 is known 30 hours after the day ended, by the later file; employee 2 after 60.
    assert results == [(DAY, 2, at(3, 6), 45.0, 60.0, 2)] * 2
