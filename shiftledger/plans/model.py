"""A seasonal-median model of daily actual hours per station, department and category.

Daily hours repeat by weekday (rosters are weekly), and absolute error is
minimised by a median, so the model predicts each key's weighted median over
the same weekday of all training dates, counting days without hours as 0.  A
date's weight halves every ``half_life`` weeks of age.  The training grid is
keys × dates, bounded by the lookups and the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import join_on

KEY = ["station", "department", "as_task_bins"]


def _dates(spark, first: dt.date, last: dt.date, name: str) -> DataFrame:
    return (spark.createDataFrame([(first, last)], "a date, b date")
            .select(F.explode(F.sequence("a", "b")).alias(name)))


def predict_next_month(day_hours: DataFrame, train_end: dt.date,
                       first: dt.date, last: dt.date, half_life: int = 6) -> DataFrame:
    """One non-negative prediction per key seen in training and each date from ``first`` to ``last``."""
    spark = day_hours.sparkSession
    train = day_hours.where(F.col("work_summary_work_date") <= F.lit(train_end))
    keys = train.select(*KEY).distinct()
    span = train.agg(F.min("work_summary_work_date").alias("a"))
    dates = span.select(F.explode(F.sequence("a", F.lit(train_end))).alias("work_summary_work_date"))
    observed = (train.groupBy(*KEY, "work_summary_work_date")
                .agg(F.sum(F.coalesce(F.col("actual_hours"), F.lit(0))).alias("y")))
    dense = join_on(keys.crossJoin(dates), observed, KEY + ["work_summary_work_date"], "left")
    dense = dense.withColumn("y", F.coalesce(F.col("y"), F.lit(0)).cast("double"))
    weekday = F.dayofweek("work_summary_work_date")
    age = F.datediff(F.lit(train_end), F.col("work_summary_work_date"))
    weight = F.ceil(1_000_000 * F.pow(F.lit(0.5), age / (7 * half_life))).cast("long")
    profile = (dense.withColumn("dow", weekday).groupBy(*KEY, "dow")
               .agg(F.percentile("y", F.lit(0.5), weight).alias("predicted_hours")))
    targets = keys.crossJoin(_dates(spark, first, last, "work_summary_work_date")).withColumn("dow", weekday)
    pred = join_on(targets, profile, KEY + ["dow"], "left")
    return pred.select(*KEY, "work_summary_work_date",
                       F.greatest(F.coalesce(F.col("predicted_hours"), F.lit(0.0)), F.lit(0.0))
                        .cast("double").alias("predicted_hours"))
