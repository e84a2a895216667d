"""Aggregations and running totals used by the reports.

All aggregates are combinable (sum, count, min, max), so Spark computes a
partial result on the map side and only those partial rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .._util import HOURS_DECIMAL, as_col, exact


def truncated_hours(c) -> Column:
    """Exact sum truncated toward zero to a whole number; null if any value is null."""
    v = as_col(c)
    return F.when(F.count(v) == F.count(F.lit(1)), F.sum(exact(v))).cast("bigint")


def strict_sum(c) -> Column:
    """Sum of whole numbers that is null as soon as one value is null."""
    v = as_col(c)
    return F.when(F.count(v) == F.count(F.lit(1)), F.sum(v))


def daily_hours(lines: DataFrame, keys=("work_summary_work_date", "year_month", "as_task_bins",
                                        "broad_cat", "station", "department"),
                hours: str = "work_detail_hours", out: str = "actual_hours") -> DataFrame:
    """Hours per key, exact sum truncated toward zero, null when any line lacks hours."""
    return lines.groupBy(*keys).agg(truncated_hours(hours).alias(out))


def add_subtotal(df: DataFrame, keys, category: str, parts, label: str, value: str) -> DataFrame:
    """Rows summing the already-rounded ``parts`` categories into one ``label`` row per key."""
    sub = (df.where(F.col(category).isin(*parts))
             .groupBy(*keys).agg(strict_sum(value).alias(value))
             .withColumn(category, F.lit(label)))
    return sub.select(*df.columns)


def prorate(df: DataFrame, keys, value: str, days: str, how: str = "mean",
            out: str = "forecast_hours") -> DataFrame:
    """Monthly value spread over the days of the month, rounded half to even.

    ``how='mean'`` averages the counted values of a key (nulls skipped);
    ``how='sum'`` adds them and is null when any is null.  The division is
    done in decimals so that a tie such as 2.5 is recognised exactly.
    """
    v = F.col(value)
    if how == "mean":
        agg = df.groupBy(*keys, days).agg(F.sum(v.cast("decimal(38,6)")).alias("__t"),
                                          F.count(v).alias("__n"))
        res = agg.withColumn(out, F.bround(F.col("__t") / (F.col("__n") * F.col(days)), 0).cast("bigint"))
        return res.select(*keys, out)
    if how == "sum":
        agg = df.groupBy(*keys, days).agg(
            F.sum(v.cast("decimal(38,6)")).alias("__t"),
            F.count(v).alias("__n"), F.count(F.lit(1)).alias("__rows"))
        w = Window.partitionBy(*keys)
        key_total = F.when(F.sum("__n").over(w) == F.sum("__rows").over(w), F.sum("__t").over(w))
        res = agg.withColumn(out, F.bround(key_total / F.col(days), 0).cast("bigint"))
        return res.select(*keys, out).distinct()
    raise ValueError(f"unknown proration {how!r}")


def month_to_date(df: DataFrame, partition, order: str, value: str, out: str = "mtd") -> DataFrame:
    """Running total within ``partition`` ordered by ``order``, rounded half to even.

    From the first null value on, the running total is null.  Each partition
    is one report cell and month, so it holds at most 31 rows.
    """
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    nulls = F.sum(F.when(F.col(value).isNull(), 1).otherwise(0)).over(w)
    running = F.sum(F.col(value).cast(HOURS_DECIMAL)).over(w)
    return df.withColumn(out, F.when(nulls == 0, F.bround(running, 0)).cast("bigint"))


def variance_flag(actual, forecast) -> Column:
    """``red`` where actual exceeds forecast, else ``black``; null when either is missing."""
    over = as_col(actual) > as_col(forecast)
    return F.when(over, F.lit("red")).when(~over, F.lit("black"))
