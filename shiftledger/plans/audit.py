"""Explain the reports: which hours reach them, and why they differ from yesterday's."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .._util import HOURS_DECIMAL, exact
from ..functions.text import trim_ws
from ..operators.joins import join_on
from ..operators.rules import ACTUAL_DEPARTMENT_RULES, classify
from ..sources.tables import EMPLOYEE_DAY, HISTORY_COLUMNS
from .categorize import category_lookup, pay_code_lookup

CELL = ["work_summary_work_date", "as_task_bins", "station", "department"]


def _total(value) -> F.Column:
    return F.coalesce(F.sum(value), F.lit(0).cast(HOURS_DECIMAL))


def reported_hours_coverage(history: DataFrame, pay_codes: DataFrame, categories: DataFrame, stations: DataFrame,
                            rules=ACTUAL_DEPARTMENT_RULES) -> DataFrame:
    """Per month: lines and hours by what becomes of them on the way to the reports.

    The lookups are counted by key before they are joined, so each line stays
    one row that knows how often the reports will count it.
    """
    keyed = join_on(pay_code_lookup(pay_codes), category_lookup(categories), [("code_key", "__key")], "left")
    codes = keyed.groupBy("__ht", "__tc").agg(F.count("as_task_bins").alias("categories"))
    places = stations.groupBy("dept_name").agg(F.count(F.lit(1)).alias("places"))
    lines = history.select("year_month", "work_detail_hours", "dept", "job_desc", trim_ws("hour_type_name").alias("ht"), trim_ws("time_code_name").alias("tc"))
    found = join_on(join_on(lines, codes, [("ht", "__ht"), ("tc", "__tc")], "left"), places, [("dept", "dept_name")], "left", null_safe=False)
    fate = (F.when(F.col("categories").isNull(), "no pay code").when(F.col("categories") == 0, "no category")
             .when(F.col("places").isNull(), "no station").when(classify(rules).isNull(), "no department").otherwise("reported"))
    hours = exact("work_detail_hours")
    counted = found.withColumn("fate", fate).groupBy("year_month", "fate").agg(
        F.count(F.lit(1)).alias("lines"), _total(hours).cast("double").alias("hours"),
        _total(F.when(F.col("fate") == "reported", hours * F.col("categories") * F.col("places"))).cast("double").alias("reported_hours"))
    return counted.withColumn("line_share", F.col("lines") / F.sum("lines").over(Window.partitionBy("year_month")))


def report_changes(previous: DataFrame, current: DataFrame, categorized: Callable[[DataFrame], DataFrame], first: dt.date, last: dt.date) -> DataFrame:
    """Report cells whose hours differ between two runs' histories, split into new, gone and corrected employee-days.

    Both histories are stacked and categorised in one pass; ``categorized`` must
    keep the column ``run``.
    """
    both = previous.select(*HISTORY_COLUMNS, F.lit(0).alias("run")).unionByName(current.select(*HISTORY_COLUMNS, F.lit(1).alias("run")))
    both = both.where(F.col("work_summary_work_date").between(F.lit(first), F.lit(last)))
    days = both.groupBy(*EMPLOYEE_DAY).agg(F.min("run").alias("first_run"), F.max("run").alias("last_run"))
    hours = lambda run: _total(F.when(F.col("run") == run, exact("work_detail_hours")))
    cells = categorized(both).groupBy("employee_id", *CELL).agg(hours(0).alias("before"), hours(1).alias("after"))
    known = join_on(cells, days, EMPLOYEE_DAY)
    new, gone = F.col("first_run") == 1, F.col("last_run") == 0
    split = known.groupBy(*CELL).agg(
        F.sum("before").alias("previous_hours"), F.sum("after").alias("current_hours"), _total(F.when(new, F.col("after"))).alias("new_hours"),
        _total(F.when(gone, F.col("before"))).alias("gone_hours"), _total(F.when(~new & ~gone, F.col("after") - F.col("before"))).alias("corrected_hours"))
    changed = split.where((F.col("new_hours") != 0) | (F.col("gone_hours") != 0) | (F.col("corrected_hours") != 0))
    return changed.select(*CELL, *(F.col(c).cast("double").alias(c) for c in changed.columns if c not in CELL))
