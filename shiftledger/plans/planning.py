"""Planning with the history: projections, forecast drafts and accuracy, staffing of flights, moves between stations."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .._util import HOURS_DECIMAL, exact, exact_sum_or_zero
from ..functions.dates import MONTH_ABBREVIATIONS, month_key, parse_month_date, trailing_months_bounds
from ..functions.text import trim_ws, whole_non_negative
from ..operators.joins import join_on
from ..operators.reshape import stack, to_wide
from ..operators.rules import FORECAST_KEPT_CATEGORIES
from ..sources.tables import LEG_KEY
from .flights import captain_rows

CELL = ["station", "department", "as_task_bins"]
#: Text such as 715 or 0715: an hour of one or two digits, then the minutes.
CLOCK_TEXT = "^([01]?[0-9]|2[0-3])[0-5][0-9]$"


def month_end_projection(daily: DataFrame, forecast_daily: DataFrame, budget: DataFrame, as_of: dt.date) -> DataFrame:
    """Hours to the end of ``as_of``'s month, from actuals so far and the forecast of the days left, beside the budget.

    ``daily`` holds daily actual hours with Total Overtime rows.  The three
    sources are stacked and grouped, so a key found in only one of them has its
    row, and a missing key part equals a missing one.
    """
    month = as_of.strftime("%Y-%m")
    days_left = calendar.monthrange(as_of.year, as_of.month)[1] - as_of.day
    counted = F.col("as_task_bins").isin(*FORECAST_KEPT_CATEGORIES)
    in_month = lambda df: df.where((F.col("year_month") == month) & counted)
    actual = in_month(daily).where(F.col("work_summary_work_date") <= F.lit(as_of))
    both = stack([
        actual.groupBy(*CELL).agg(F.sum("actual_hours").alias("actual")),
        in_month(forecast_daily).select(*CELL, (F.col("forecast_hours") * days_left).alias("remaining")),
        in_month(budget).select(*CELL, "budget_hours"),
    ])
    cells = both.groupBy(*CELL).agg(
        F.coalesce(F.max("actual"), F.lit(0)).cast("bigint").alias("actual_to_date"),
        F.max("remaining").cast("bigint").alias("remaining_forecast"), F.max("budget_hours").alias("budget_hours"))
    projected = F.col("actual_to_date") + F.col("remaining_forecast")
    return cells.select(*CELL, "actual_to_date", "remaining_forecast", projected.alias("projected_hours"), "budget_hours",
                        (projected - F.col("budget_hours")).alias("over_budget"))


def forecast_draft(lines: DataFrame, first_month: dt.date, categories=("Regular Hours", "Sick Leave", "Training", "Vacation")) -> DataFrame:
    """Twelve months of forecast from ``first_month`` on, each the hours of the same month a year before, in month columns."""
    start, _ = trailing_months_bounds(first_month, 13)
    months = [(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12) for i in range(12)]
    header = {f"{year}-{month + 1:02d}": f"{MONTH_ABBREVIATIONS[month]}_{(year + 1) % 100:02d}" for year, month in months}
    kept = lines.where(F.col("as_task_bins").isin(*categories) & F.col("year_month").isin(*header))
    hours = kept.groupBy("station", "department", F.col("as_task_bins").alias("category"), "year_month").agg(
        F.bround(F.coalesce(F.sum(exact("work_detail_hours")), F.lit(0).cast(HOURS_DECIMAL)), 0).cast("bigint").alias("hours"))
    wide = to_wide(hours, ["station", "department", "category"], "year_month", "hours", header)
    return wide.withColumnsRenamed(header).fillna(0, list(header.values()))


def overtime_forecast_accuracy(forecast_monthly: DataFrame, overtime_daily: DataFrame, months: DataFrame) -> DataFrame:
    """Monthly overtime forecast against actual Total Overtime hours per station and department, for the given ``months``."""
    keys = ["station", "department", "year_month"]
    forecast = forecast_monthly.groupBy(*keys).agg(F.avg(whole_non_negative("value")).alias("forecast"))
    actual = overtime_daily.groupBy(*keys).agg(F.sum("actual_hours").alias("actual"))
    both = stack([forecast, actual]).where(F.col("department").isNotNull())
    cells = join_on(both, months.select("year_month").distinct(), ["year_month"], "left_semi", null_safe=False).groupBy(*keys).agg(
        F.max("forecast").alias("forecast_hours"), F.coalesce(F.max("actual"), F.lit(0)).cast("bigint").alias("actual_hours"))
    error = F.abs(F.col("forecast_hours") - F.col("actual_hours"))
    return cells.select(*keys, "forecast_hours", "actual_hours", error.alias("absolute_error"),
                        F.when(F.col("actual_hours") != 0, error / F.abs("actual_hours")).alias("relative_error"))


def departures_by_hour(flights: DataFrame, stations: DataFrame) -> DataFrame:
    """Captain-flown legs per reported station, scheduled date and clock hour; legs without a readable time are left out."""
    time = trim_ws("sched_departure_time_raw")
    legs = captain_rows(flights).select(*LEG_KEY).distinct().where(time.rlike(CLOCK_TEXT))
    hour = F.regexp_extract(time, CLOCK_TEXT, 1).cast("int").alias("hour")
    counted = legs.groupBy(F.col("departing_city").alias("station"), F.col("sched_departure_date").alias("calendar_date"), hour)
    return join_on(counted.agg(F.count(F.lit(1)).alias("departures")), stations.select("station"), ["station"], "left_semi", null_safe=False)


def staffing_gap_by_hour(headcount: DataFrame, departures: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Staff on duty beside the hour's departures, and how many fewer they are than the station's usual staff for them.

    Only hours from ``first`` to ``last``, the days that have timecards, count.
    A station has at most one row per clock hour, so its window stays small.
    """
    known = join_on(departures.where(F.col("calendar_date").between(F.lit(first), F.lit(last))), headcount,
                    ["station", "calendar_date", "hour"], "left", null_safe=False)
    filled = known.withColumn("headcount", F.coalesce("headcount", F.lit(0)).cast("bigint"))
    station = Window.partitionBy("station")
    usual = F.col("departures") * F.sum("headcount").over(station) / F.sum("departures").over(station)
    rows = filled.withColumn("usual_staff", usual)
    return rows.select("station", "calendar_date", "hour", "headcount", "departures", (F.col("headcount") / F.col("departures")).alias("staff_per_departure"),
                       "usual_staff", (F.col("usual_staff") - F.col("headcount")).alias("staff_gap"))


def shift_plan(gaps: DataFrame, departures: DataFrame, after: dt.date | None, hours: int = 8) -> DataFrame:
    """The fewest shifts of ``hours`` clock hours that staff the departures on dates later than ``after``.

    ``gaps`` (of :func:`staffing_gap_by_hour`) gives each station's usual staff for
    a departure; stations without it have no plan.  Going forward in time, an
    hour starts the shifts that those still running leave it short of, so none
    starts earlier than it must.  A station has at most one row per clock hour
    of the schedule, so planning it in one task stays small.
    """
    usual = gaps.groupBy("station").agg(F.sum("headcount").alias("staff"), F.sum("departures").alias("served"))
    ahead = join_on(departures.where(F.col("calendar_date") > F.lit(after)), usual, ["station"], null_safe=False)
    at = (F.unix_date("calendar_date").cast("long") * 24 + F.col("hour")).alias("at")
    needed = ahead.select("station", at, F.expr("(departures * staff + served - 1) div served").alias("staff_needed"))

    def plan(station: pd.DataFrame) -> pd.DataFrame:
        running, on_shift, started = deque(), 0, []
        station = station.sort_values("at")
        for at, need in zip(station["at"], station["staff_needed"], strict=True):
            while running and running[0][0] <= at - hours:
                on_shift -= running.popleft()[1]
            new = max(0, need - on_shift)
            running.append((at, new))
            on_shift += new
            started.append(new)
        return station.assign(shifts=started).query("shifts > 0")

    planned = needed.groupBy("station").applyInPandas(plan, "station string, at long, staff_needed long, shifts long")
    return planned.select("station", F.date_from_unix_date(F.expr("cast(floor(at / 24) as int)")).alias("shift_date"),
                          F.pmod("at", F.lit(24)).cast("int").alias("start_hour"), "shifts", "staff_needed")


def employee_station_moves(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Where an employee's lines go over to another station, with the last date before and the cost centres on both sides.

    ``lines`` may repeat.  They are reduced to an employee's days at a station
    before they are put in order.
    """
    places = stations.select("dept_name", "station").distinct()
    placed = join_on(lines.select("employee_id", "work_summary_work_date", "work_detail_start_time", "dept"), places, [("dept", "dept_name")], null_safe=False)
    depts = F.array_join(F.transform(F.array_sort(F.collect_set("dept")), lambda dept: dept.cast("string")), ",")
    days = placed.groupBy("employee_id", "work_summary_work_date", "station").agg(F.min("work_detail_start_time").alias("start"), depts.alias("depts"))
    order = Window.partitionBy("employee_id").orderBy("work_summary_work_date", F.col("start").asc_nulls_last(), "station")
    before = days.withColumn("before", F.lag(F.struct("station", "work_summary_work_date", "depts")).over(order))
    moves = before.where(F.col("before.station") != F.col("station"))
    return moves.select("employee_id", F.row_number().over(order).cast("int").alias("move_no"), F.col("before.station").alias("from_station"),
                        F.col("before.work_summary_work_date").alias("last_date"), F.col("before.depts").alias("from_depts"), F.col("station").alias("to_station"),
                        F.col("work_summary_work_date").alias("moved_on"), F.col("depts").alias("to_depts"))


def budget_variance_drivers(budget: DataFrame, lines: DataFrame, months: DataFrame) -> DataFrame:
    """The gap between actual and budgeted regular hours, split into headcount and hours per head, for the given ``months``."""
    keys = ["station", "department", "year_month"]
    strict = lambda value: F.when(F.count(value) == F.count(F.lit(1)), F.sum(exact(value))).cast("double")
    rows = budget.where(F.col("department").isNotNull()).withColumn("year_month", month_key(parse_month_date("month")))
    planned = rows.groupBy(*keys).agg(strict(F.col("total_hours_bud")).alias("budget_hours"), strict(F.col("pt_headcount") + F.col("ft_headcount")).alias("budget_headcount"))
    planned = join_on(planned, months.select("year_month").distinct(), ["year_month"], "left_semi", null_safe=False)
    actual = lines.where(F.col("as_task_bins") == "Regular Hours").groupBy(*keys).agg(
        exact_sum_or_zero("work_detail_hours").alias("hours"), F.countDistinct("employee_id").alias("heads"))
    both = join_on(planned, actual, keys, "left").select(
        *keys, "budget_hours", F.coalesce("hours", F.lit(0.0)).alias("actual_hours"), "budget_headcount", F.coalesce("heads", F.lit(0)).cast("bigint").alias("actual_headcount"))
    gap = F.col("actual_hours") - F.col("budget_hours")
    heads = F.when(F.col("budget_headcount") != 0, (F.col("actual_headcount") - F.col("budget_headcount")) * F.col("budget_hours") / F.col("budget_headcount"))
    return both.withColumns({"gap": gap, "headcount_effect": heads}).withColumn("hours_per_head_effect", F.col("gap") - F.col("headcount_effect"))


def forecast_method_backtest(lines: DataFrame, planned: DataFrame, first: str, last: str,
                             categories=("Regular Hours", "Sick Leave", "Training", "Vacation")) -> DataFrame:
    """Errors of the planners' monthly forecast, of last year's month and of the month before, over the same months.

    ``planned`` has a row per cell and month with the ``planned`` hours.  Actual
    hours are moved forward by one and twelve months and meet their month in one
    aggregate, so no join compares months with each other.
    """
    monthly = lines.where(F.col("as_task_bins").isin(*categories)).groupBy(*CELL, "year_month").agg(exact_sum_or_zero("work_detail_hours").alias("hours"))
    later = lambda count: F.date_format(F.add_months(F.to_date(F.concat("year_month", F.lit("-01"))), count), "yyyy-MM")
    moved = [monthly.select(*CELL, (later(count) if count else F.col("year_month")).alias("year_month"), F.col("hours").alias(name))
             for name, count in (("actual", 0), ("last_year", 12), ("last_month", 1))]
    tested = planned.where(F.col("year_month").between(first, last) & F.col("planned").isNotNull())
    found = stack([*moved, tested.select(*CELL, "year_month", "planned")]).groupBy(*CELL, "year_month").agg(
        F.max("planned").alias("planned"), *(F.coalesce(F.max(name), F.lit(0.0)).alias(name) for name in ("actual", "last_year", "last_month")))
    error = lambda name: F.sum(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
    errors = found.where(F.col("planned").isNotNull()).groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("months"), F.sum("actual").alias("actual_hours"), error("planned"), error("last_year"), error("last_month"))
    return join_on(errors, monthly.select(*CELL).distinct(), CELL, "left_semi")
