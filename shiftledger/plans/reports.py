"""Daily actual-against-target reports built from categorised lines.

The reports are small, dense grids (dates × categories × stations ×
departments) filled from aggregates; the fact lines reach them only as
partial aggregates, so the report cost is one pass over the lines plus
joins of bounded tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_key, trailing_months_bounds, year_bounds
from ..operators.aggregates import add_subtotal, daily_hours as hours_by_key, month_to_date, variance_flag
from ..operators.joins import complete, grid, join_on, patch
from ..session import materialize
from ..operators.rules import (
    OVERTIME_CATEGORIES, REPORT_LABELS, TOTAL_OVERTIME, UNFORECAST_CATEGORIES, recode, unrecode,
)

DAY_KEYS = ["work_summary_work_date", "year_month", "as_task_bins", "broad_cat", "station", "department"]
CELL_KEYS = ["work_summary_work_date", "as_task_bins", "broad_cat", "station", "department"]
FORECAST_JOIN = ["year_month", "as_task_bins", "station", "department"]
REPORT_COLUMNS = ["work_summary_work_date", "as_task_bins", "broad_cat", "station", "department",
                  "year_month", "actual_hours", "forecast_hours", "date_data", "dep_flights_per_day"]
LONG_COLUMNS = ["work_summary_work_date", "as_task_bins", "broad_cat", "station", "department",
                "year_month", "measure", "hours"]
ACTUAL, FORECAST = "Actual Hours", "Forecast Hours"


def daily_hours(lines: DataFrame) -> DataFrame:
    """Actual hours per date, category, station and department, truncated; null if any hours missing."""
    return hours_by_key(lines, DAY_KEYS)


def total_overtime_daily(day_hours: DataFrame) -> DataFrame:
    """Total Overtime per day and cell: the sum of the already truncated overtime values."""
    keys = ["work_summary_work_date", "year_month", "broad_cat", "station", "department"]
    return add_subtotal(day_hours, keys, "as_task_bins", OVERTIME_CATEGORIES, TOTAL_OVERTIME,
                        "actual_hours").select(*keys, "as_task_bins", "actual_hours")


def report_grid(day_hours: DataFrame, categories: DataFrame) -> DataFrame:
    """Every observed work date by every category, station and department."""
    dates = day_hours.select("work_summary_work_date").distinct()
    cats = categories.select(F.col("category").alias("as_task_bins"), "broad_cat")
    stations = day_hours.select("station").distinct()
    departments = day_hours.select("department").distinct()
    return grid(dates, cats, stations, departments).select(*CELL_KEYS)


def _window(df: DataFrame, start: dt.date, end: dt.date, col: str = "work_summary_work_date") -> DataFrame:
    return df.where(F.col(col).between(F.lit(start), F.lit(end)))


def _densify(day_hours: DataFrame, facts: DataFrame, categories: DataFrame,
             start: dt.date, end: dt.date) -> DataFrame:
    cells = _window(report_grid(day_hours, categories), start, end)
    facts = _window(facts, start, end).select(*CELL_KEYS, "actual_hours", "forecast_hours")
    filled = complete(cells, facts, CELL_KEYS, {"actual_hours": 0, "forecast_hours": 0})
    return filled.withColumn("year_month", month_key("work_summary_work_date"))


def daily_report(day: DataFrame, categories: DataFrame, forecast_daily: DataFrame,
                 departures: DataFrame, as_of: dt.date, months: int = 12,
                 patch_categories=("Training",)) -> DataFrame:
    """Trailing ``months`` of daily actual against forecast hours, with the day's departures.

    ``day`` holds the daily hours; several branches read it, so pass a written table.
    Forecasts join the aggregates before densifying, so a cell without
    actual hours shows forecast 0 unless its category is patched from the
    daily forecast (Training by default).  Departures repeat on every row
    of a station and day and are not additive.
    """
    start, end = trailing_months_bounds(as_of, months)
    # One row per station, department, category and month: small, so it is
    # recomputed for its two readers rather than written out.
    forecast_daily = forecast_daily.select(*FORECAST_JOIN, "forecast_hours")
    facts = day.unionByName(total_overtime_daily(day).select(*DAY_KEYS, "actual_hours"))
    facts = join_on(facts, forecast_daily.select(*FORECAST_JOIN, "forecast_hours"), FORECAST_JOIN, "left")
    cells = _densify(day, facts, categories, start, end)
    masked = cells.withColumn(
        "forecast_hours",
        F.when(F.col("as_task_bins").isin(*UNFORECAST_CATEGORIES), F.lit(None).cast("bigint"))
         .otherwise(F.col("forecast_hours")))
    labelled = masked.withColumn("as_task_bins", recode("as_task_bins", REPORT_LABELS))
    if patch_categories:
        fixes = (forecast_daily.where(F.col("as_task_bins").isin(*patch_categories) &
                                      F.col("forecast_hours").isNotNull())
                 .select(*FORECAST_JOIN, F.col("forecast_hours").alias("__patch")))
        fixes = fixes.withColumn("as_task_bins", recode("as_task_bins", REPORT_LABELS))
        labelled = patch(labelled, fixes, FORECAST_JOIN, "forecast_hours", "__patch")
    dated = labelled.withColumn("date_data", F.lit(as_of))
    dep = departures.select("work_summary_work_date", "station", "dep_flights_per_day")
    out = join_on(dated, dep, ["work_summary_work_date", "station"], "left")
    return out.select(*REPORT_COLUMNS)


def budget_report(lines: DataFrame, categories: DataFrame, budget_daily: DataFrame,
                  as_of: dt.date) -> DataFrame:
    """Current-year daily actual against budget, long: one Actual and one Forecast row per cell."""
    start, end = year_bounds(as_of)
    day = materialize(daily_hours(lines))
    facts = join_on(day, budget_daily.select(*FORECAST_JOIN, "forecast_hours"), FORECAST_JOIN, "left")
    cells = _densify(day, facts, categories, start, end)
    return to_measures(cells, "actual_hours", "forecast_hours").select(*LONG_COLUMNS)


def to_measures(df: DataFrame, actual: str, forecast: str) -> DataFrame:
    """Two rows per cell: measure ``Actual Hours`` and ``Forecast Hours`` with ``hours``."""
    ids = [c for c in df.columns if c not in (actual, forecast)]
    return (df.withColumnsRenamed({actual: ACTUAL, forecast: FORECAST})
              .unpivot(ids, [ACTUAL, FORECAST], "measure", "hours"))


def workgroup_report(lines: DataFrame) -> DataFrame:
    """Hours per date, category, station and workgroup, truncated; null if any hours missing."""
    keys = ["work_summary_work_date", "as_task_bins", "broad_cat", "station", "workgroup"]
    return hours_by_key(lines, keys, out="hours")


def mtd_report(report: DataFrame) -> DataFrame:
    """Month-to-date running hours per cell and measure, with the red/black over-forecast flag.

    Both running totals and the flag are computed on the report's one row per
    cell and day, which is split into its two measures only afterwards.
    """
    cell_month = ["station", "as_task_bins", "department", "broad_cat", "year_month"]
    running = report
    for measure in ("actual", "forecast"):
        running = month_to_date(running, cell_month, "work_summary_work_date", f"{measure}_hours", f"{measure}_mtd")
    measures = F.array(
        F.struct(F.lit(ACTUAL).alias("measure"), F.col("actual_hours").alias("hours"),
                 F.col("actual_mtd").alias("mtd"), variance_flag("actual_hours", "forecast_hours").alias("red_black")),
        F.struct(F.lit(FORECAST).alias("measure"), F.col("forecast_hours").alias("hours"),
                 F.col("forecast_mtd").alias("mtd"), F.lit("black").alias("red_black")))
    return running.select("work_summary_work_date", "as_task_bins", "broad_cat", "station", "department",
                          "year_month", "date_data", "dep_flights_per_day", F.inline(measures))


def monthly_actual_vs_forecast(report: DataFrame) -> DataFrame:
    """Monthly actual and forecast totals per cell, with variance."""
    g = report.groupBy("station", "department", "as_task_bins", "year_month").agg(
        F.sum("actual_hours").alias("actual"),
        F.sum("forecast_hours").alias("forecast"),
        F.count(F.lit(1)).alias("days"))
    variance = F.col("actual") - F.col("forecast")
    return g.select("station", "department", "as_task_bins", "year_month", "actual", "forecast",
                    variance.alias("variance"),
                    F.when(F.col("forecast") != 0, variance.cast("double") / F.col("forecast"))
                     .alias("variance_pct"),
                    "days")


def lost_forecast_cells(report: DataFrame, forecast_daily: DataFrame, day_hours: DataFrame,
                        overtime_daily: DataFrame) -> DataFrame:
    """Report cells showing forecast 0 only because the day had no actual hours."""
    zero = report.where(F.col("forecast_hours") == 0) \
        .withColumn("__cat", unrecode("as_task_bins", REPORT_LABELS))
    fc = forecast_daily.where(F.col("forecast_hours").isNotNull() & (F.col("forecast_hours") != 0)) \
        .select("station", "department", "year_month", F.col("as_task_bins").alias("__cat"),
                F.col("forecast_hours").alias("forecast_hours_lost"))
    with_fc = join_on(zero, fc, ["station", "department", "year_month", "__cat"], "inner")
    seen = (day_hours.select("work_summary_work_date", "station", "department", "as_task_bins")
            .unionByName(overtime_daily.select("work_summary_work_date", "station", "department",
                                               "as_task_bins"))
            .withColumnRenamed("as_task_bins", "__cat").distinct())
    lost = join_on(with_fc, seen, ["work_summary_work_date", "station", "department", "__cat"], "left_anti")
    return lost.select("work_summary_work_date", "station", "department", "as_task_bins",
                       "forecast_hours_lost")


def report_reconciliation(report: DataFrame, day_hours: DataFrame) -> DataFrame:
    """Per station and month: report actual hours against the categorised lines' hours."""
    rep = report.where(F.col("as_task_bins") != REPORT_LABELS[TOTAL_OVERTIME])
    rep_sum = rep.groupBy("station", "year_month").agg(F.sum("actual_hours").alias("report_hours"))
    dates = report.select("work_summary_work_date").distinct()
    lines = join_on(day_hours, dates, ["work_summary_work_date"], "left_semi", null_safe=False)
    line_sum = lines.groupBy("station", "year_month").agg(
        F.sum(F.coalesce(F.col("actual_hours"), F.lit(0))).alias("line_hours"))
    out = join_on(rep_sum, line_sum, ["station", "year_month"], "left")
    out = out.withColumn("line_hours", F.coalesce(F.col("line_hours"), F.lit(0)).cast("bigint"))
    return out.select("station", "year_month", F.col("report_hours").cast("bigint").alias("report_hours"),
                      "line_hours",
                      (F.col("report_hours") - F.col("line_hours")).cast("bigint").alias("difference"))


def hours_per_departure(day_hours: DataFrame, departures: DataFrame) -> DataFrame:
    """Worked hours per captain-flown departure for each station and day."""
    worked = (day_hours.where(F.col("broad_cat") == "Worked Hours")
              .groupBy("work_summary_work_date", "station")
              .agg(F.sum("actual_hours").alias("worked_hours")))
    both = join_on(worked, departures, ["work_summary_work_date", "station"], "inner", null_safe=False)
    return both.select("work_summary_work_date", "station", "worked_hours",
                       F.col("dep_flights_per_day").alias("departures"),
                       (F.col("worked_hours") / F.col("dep_flights_per_day")).alias("hours_per_departure"))
