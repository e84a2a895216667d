"""Projections, drafts, staffing and moves, worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from shiftledger.plans import forecast, planning
from shiftledger.sources.tables import FLIGHT_SCHEMA

DAY = dt.date(2025, 6, 14)


def test_projection_has_a_row_for_keys_of_any_source(spark):
    daily = spark.createDataFrame([
        ("AAA", "RAMP", "Regular Hours", "2025-06", DAY, 10), ("AAA", "RAMP", "Regular Hours", "2025-06", DAY + dt.timedelta(1), 5),
        ("AAA", "RAMP", "Regular Hours", "2025-06", DAY + dt.timedelta(2), 99), ("AAA", "RAMP", "Regular Hours", "2025-05", dt.date(2025, 5, 1), 99),
        ("AAA", "RAMP", "Total Overtime", "2025-06", DAY, None), ("AAA", "RAMP", "Holiday Worked", "2025-06", DAY, 7)],
        "station string, department string, as_task_bins string, year_month string, work_summary_work_date date, actual_hours long")
    daily_forecast = spark.createDataFrame([
        ("AAA", "RAMP", "Regular Hours", "2025-06", 4), ("BBB", "GS", "Vacation", "2025-06", None), ("AAA", None, "Training", "2025-06", 2)],
        "station string, department string, as_task_bins string, year_month string, forecast_hours long")
    budget = spark.createDataFrame([
        ("AAA", "RAMP", "Regular Hours", "2025-06", 70.5), ("AAA", None, "Training", "2025-06", None), ("CCC", "GS", "Sick Leave", "2025-06", 3.0)],
        "station string, department string, as_task_bins string, year_month string, budget_hours double")
    rows = planning.month_end_projection(daily, daily_forecast, budget, dt.date(2025, 6, 15)).collect()
    assert {tuple(r) for r in rows} == {
        ("AAA", "RAMP", "Regular Hours", 15, 60, 75, 70.5, 4.5), ("AAA", "RAMP", "Total Overtime", 0, None, None, None, None),
        ("BBB", "GS", "Vacation", 0, None, None, None, None), ("AAA", None, "Training", 0, 30, 30, None, None),
        ("CCC", "GS", "Sick Leave", 0, None, None, 3.0, None)}
    assert len(rows) == 5


def test_monthly_budget_is_missing_once_a_summed_value_is(spark):
    budget = spark.createDataFrame([("AAA", "RAMP", "6/1/2025", 30, 10.25, 1.0), ("AAA", "RAMP", "06/01/2025", 30, 5.5, None)],
                                   "station string, department string, month string, days_in_month int, total_hours_bud double, total_sick_hours_bud double")
    found = {r.as_task_bins: r.budget_hours for r in forecast.monthly_budget(budget).collect()}
    assert found == {"Regular Hours": 15.75, "Sick Leave": None}


def test_overtime_forecast_beside_actual_hours(spark):
    forecast_rows = spark.createDataFrame([("AAA", "RAMP", "2025-01", 10.0), ("AAA", "RAMP", "2025-01", 13.0), ("AAA", "RAMP", "2025-01", 1.5),
                                           ("AAA", "GS", "2025-01", -1.0), ("AAA", None, "2025-01", 5.0), ("AAA", "RAMP", "2026-01", 5.0)],
                                          "station string, department string, year_month string, value double")
    actual = spark.createDataFrame([("AAA", "RAMP", "2025-01", -2), ("AAA", "RAMP", "2025-01", -2), ("AAA", "RAMP", "2025-01", None), ("BBB", "GS", "2025-01", None)],
                                   "station string, department string, year_month string, actual_hours long")
    months = spark.createDataFrame([("2025-01",), ("2025-01",)], "year_month string")
    found = planning.overtime_forecast_accuracy(forecast_rows, actual, months).collect()
    assert {tuple(r) for r in found} == {("AAA", "RAMP", "2025-01", 11.5, -4, 15.5, 3.875), ("AAA", "GS", "2025-01", None, 0, None, None),
                                         ("BBB", "GS", "2025-01", None, 0, None, None)}


def test_gaps_of_a_station_add_up_to_nothing(spark):
    leg = lambda number, time, day=DAY, position="CA", city="AAA": (number, day, city, "XYZ", 1, day, time, day, "23:00", position, 1)
    flights = spark.createDataFrame([
        leg("1", "715"), leg("1", "715"), leg("1", "0715"), leg("2", " 0759 "), leg("3", "2359"), leg("4", "760"), leg("5", "2400"), leg("6", "15"), leg("7", "0800", position="FO"),
        leg("8", "0005"), leg("9", "800", day=dt.date(2025, 7, 1)), leg("10", "800", city="ZZZ")], FLIGHT_SCHEMA)
    stations = spark.createDataFrame([("AAA",), ("AAA",)], "station string")
    departures = planning.departures_by_hour(flights, stations)
    heads = spark.createDataFrame([("AAA", DAY, 7, 6), ("AAA", DAY, 23, 4), ("AAA", DAY, 12, 50)], "station string, calendar_date date, hour int, headcount long")
    rows = planning.staffing_gap_by_hour(heads, departures, DAY, DAY).collect()
    assert {(r.hour, r.headcount, r.departures, r.staff_per_departure, r.usual_staff, r.staff_gap) for r in rows} == {
        (7, 6, 3, 2.0, 6.0, 0.0), (23, 4, 1, 4.0, 2.0, -2.0), (0, 0, 1, 0.0, 2.0, 2.0)}
    assert sum(r.staff_gap for r in rows) == pytest.approx(0)


def test_shifts_follow_the_usual_staffing(spark):
    """By hand: station AAA has 5 staff for 2 departures; BBB has no staffing to go by, CCC never had staff."""
    gaps = spark.createDataFrame([("AAA", 4, 1), ("AAA", 1, 1), ("CCC", 0, 3)], "station string, headcount long, departures long")
    ahead = lambda days: DAY + dt.timedelta(days)
    departures = spark.createDataFrame([
        ("AAA", DAY, 20, 9), ("AAA", ahead(1), 20, 1), ("AAA", ahead(1), 23, 2), ("AAA", ahead(2), 3, 2), ("AAA", ahead(2), 4, 2), ("AAA", ahead(2), 7, 1),
        ("BBB", ahead(1), 9, 1), ("CCC", ahead(1), 9, 1)], "station string, calendar_date date, hour int, departures long")
    found = planning.shift_plan(gaps, departures, DAY).collect()
    assert {tuple(row) for row in found} == {("AAA", ahead(1), 20, 3, 3), ("AAA", ahead(1), 23, 2, 5), ("AAA", ahead(2), 4, 3, 5)}
    assert planning.shift_plan(gaps, departures, None).count() == 0


def test_no_plan_needs_fewer_shifts(spark):
    """Small made-up schedules: no other plan that meets every need has fewer shifts."""
    chance = random.Random(4)
    needs = {f"S{k}": [chance.randint(0, 2) for _ in range(6)] for k in range(12)}
    rows = [(name, DAY, hour, need) for name, own in needs.items() for hour, need in enumerate(own) if need]
    gaps = spark.createDataFrame([(name, 1, 1) for name in needs], "station string, headcount long, departures long")
    found = planning.shift_plan(gaps, spark.createDataFrame(rows, "station string, calendar_date date, hour int, departures long"), dt.date(2025, 1, 1), hours=3).collect()
    meets = lambda starts, own: all(sum(starts[max(0, hour - 2):hour + 1]) >= need for hour, need in enumerate(own))
    for name, own in needs.items():
        starts = [sum(row.shifts for row in found if (row.station, row.start_hour) == (name, hour)) for hour in range(6)]
        assert meets(starts, own)
        assert sum(starts) == min(sum(other) for other in itertools.product(range(3), repeat=6) if meets(other, own))


def test_moves_between_stations(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    lines = spark.createDataFrame([
        (1, dt.date(2024, 1, 1), None, 30), (1, dt.date(2024, 1, 1), None, 4), (1, dt.date(2024, 1, 1), None, 4),
        # Two stations on one day: the earlier start comes first.
        (1, dt.date(2024, 1, 2), at(2, 9), 100), (1, dt.date(2024, 1, 2), at(2, 6), 4), (1, dt.date(2024, 1, 2), at(2, 12), 4),
        # Back after a long gap; unknown cost centres do not count; a new one at the same station is no move.
        (1, dt.date(2024, 1, 20), at(20, 6), 999), (1, dt.date(2024, 1, 25), None, 30), (1, dt.date(2024, 1, 26), None, 4), (2, dt.date(2024, 1, 1), None, 100)],
        "employee_id long, work_summary_work_date date, work_detail_start_time timestamp_ntz, dept long")
    stations = spark.createDataFrame([(4, "AAA"), (30, "AAA"), (30, "AAA"), (100, "BBB")], "dept_name long, station string")
    found = planning.employee_station_moves(lines, stations).orderBy("move_no").collect()
    assert [tuple(r) for r in found] == [
        (1, 1, "AAA", dt.date(2024, 1, 2), "4", "BBB", dt.date(2024, 1, 2), "100"),
        (1, 2, "BBB", dt.date(2024, 1, 2), "100", "AAA", dt.date(2024, 1, 25), "30")]
