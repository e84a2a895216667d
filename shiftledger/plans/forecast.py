"""Forecasts and budgets: wide monthly files to daily targets per station, department and category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .._util import exact
from ..functions.dates import month_key, parse_month_date
from ..functions.text import parse_count, trim_ws, whole_non_negative
from ..operators.columns import drop_matching
from ..operators.aggregates import prorate
from ..operators.reshape import to_long, unpivot_months
from ..operators.rules import (
    BUDGET_MEASURES, FORECAST_CATEGORIES, FORECAST_DEPARTMENTS, FORECAST_KEPT_CATEGORIES,
    OVERTIME_DEPARTMENT_RULES, TOTAL_OVERTIME, classify, recode,
)

FORECAST_KEY = ["station", "department", "year_month", "as_task_bins"]


def forecast_long(forecast: DataFrame) -> DataFrame:
    """One row per hours-forecast cell, with month, days in month and the whole-number value."""
    long = unpivot_months(forecast, ["station", "department", "category"], "string", "header", "raw_value")
    return long.select("station", "department", "category", "header", "year_month", "raw_value",
                       parse_count("raw_value").alias("value"), "days_in_month")


def forecast_cell_audit(long: DataFrame) -> DataFrame:
    """Cells the daily forecast ignores, with why."""
    missing = F.col("raw_value").isNull() | (trim_ws("raw_value") == "")
    return (long.where(F.col("value").isNull())
            .select("station", "department", "category", "header", "raw_value",
                    F.when(missing, "missing").otherwise("not a whole number").alias("reason")))


def overtime_forecast_monthly(overtime: DataFrame, rules=OVERTIME_DEPARTMENT_RULES) -> DataFrame:
    """One Total Overtime row per job and month, department from the job rules."""
    with_dept = overtime.withColumn("department", classify(rules))
    long = unpivot_months(with_dept, ["station", "department"], "double", "header", "value")
    return long.select("station", "department", "year_month", "value",
                       F.col("days_in_month").cast("int").alias("days_in_month"),
                       F.lit(TOTAL_OVERTIME).alias("as_task_bins"))


def forecast_cells(forecast: DataFrame, overtime: DataFrame) -> DataFrame:
    """The monthly values that count in the daily forecast, by station, department, month and category."""
    hours = forecast_long(forecast).select(
        "station",
        recode("department", FORECAST_DEPARTMENTS).alias("department"),
        "year_month",
        recode("category", FORECAST_CATEGORIES).alias("as_task_bins"),
        "value", "days_in_month")
    ot = overtime_forecast_monthly(overtime).select(
        "station", "department", "year_month", "as_task_bins",
        whole_non_negative("value").alias("value"), "days_in_month")
    return hours.unionByName(ot).where(F.col("as_task_bins").isin(*FORECAST_KEPT_CATEGORIES))


def daily_forecast(forecast: DataFrame, overtime: DataFrame) -> DataFrame:
    """Daily forecast hours: the mean counted monthly value over the days of the month, half to even.

    Forecast rows that share a key (repeated rows, CSA with CSR, several
    overtime jobs of one department) are averaged.
    """
    return prorate(forecast_cells(forecast, overtime), FORECAST_KEY, "value", "days_in_month", how="mean")


def monthly_forecast(forecast: DataFrame, overtime: DataFrame) -> DataFrame:
    """The mean counted value of the whole month, as ``planned``; null when none counts."""
    return forecast_cells(forecast, overtime).groupBy(*FORECAST_KEY).agg(F.avg("value").alias("planned"))


def budget_long(budget: DataFrame) -> DataFrame:
    """One row per budget line and measure, with its month and category."""
    kept = drop_matching(budget, "pt|ft")
    dated = kept.withColumn("year_month", month_key(parse_month_date("month")))
    return to_long(dated.where(F.col("department").isNotNull()),
                   ["station", "department", "year_month", "days_in_month"],
                   {k: v for k, v in BUDGET_MEASURES.items() if k in kept.columns},
                   "as_task_bins", "value")


def daily_budget(budget: DataFrame) -> DataFrame:
    """Daily budgeted hours: the key's summed measure over the days of the month, half to even."""
    return prorate(budget_long(budget), FORECAST_KEY, "value", "days_in_month", how="sum")


def monthly_budget(budget: DataFrame) -> DataFrame:
    """Budgeted hours of the whole month per key; null as soon as one summed value is null."""
    whole = F.count("value") == F.count(F.lit(1))
    return budget_long(budget).groupBy(*FORECAST_KEY).agg(F.when(whole, F.sum(exact("value"))).cast("double").alias("budget_hours"))


def forecast_duplicate_rows(forecast: DataFrame) -> DataFrame:
    """Forecast keys (station, department, category) that occur in more than one row."""
    grouped = forecast.groupBy("station", "department", "category").agg(F.count(F.lit(1)).alias("rows"))
    return grouped.where(F.col("rows") > 1)


def budget_vs_forecast(forecast_daily: DataFrame, budget_daily: DataFrame,
                       categories=("Regular Hours", "Sick Leave", "Training", "Vacation")) -> DataFrame:
    """Daily forecast beside daily budget for keys found in either, null keys matching."""
    f = (forecast_daily.where(F.col("as_task_bins").isin(*categories))
         .select(*FORECAST_KEY, "forecast_hours", F.lit(True).alias("__in_f")))
    b = (budget_daily.where(F.col("as_task_bins").isin(*categories))
         .select(*[F.col(k).alias(f"__b_{k}") for k in FORECAST_KEY],
                 F.col("forecast_hours").alias("budget_hours")))
    cond = None
    for k in FORECAST_KEY:
        part = F.col(k).eqNullSafe(F.col(f"__b_{k}"))
        cond = part if cond is None else cond & part
    both = f.join(b, cond, "full_outer")
    keys = [F.when(F.col("__in_f"), F.col(k)).otherwise(F.col(f"__b_{k}")).alias(k) for k in FORECAST_KEY]
    return both.select(*keys, "forecast_hours", "budget_hours",
                       (F.col("forecast_hours") - F.col("budget_hours")).alias("difference"))


def load_forecast_folder(spark, folder: str, glob: str = "*.csv") -> DataFrame:
    """Every forecast CSV of a planning folder, named by file stem in ``source``, stacked by name."""
    from ..sources.files import read_folder

    return read_folder(spark, folder, glob=glob, source_col="source")
