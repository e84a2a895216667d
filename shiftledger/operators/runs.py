"""Runs of consecutive values (gaps and islands) with window functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_day_runs(df: DataFrame, entity, day: str) -> DataFrame:
    """Label maximal runs of consecutive calendar days per entity.

    ``df`` must hold one row per (entity, day).  Within a run, the day minus
    its position in the entity's ordering is constant, so that difference is
    the run's label.  Adds ``run_id`` (the first day of the run's diagonal).
    """
    w = Window.partitionBy(*entity).orderBy(day)
    pos = F.row_number().over(w)
    return df.withColumn("run_id", F.date_sub(F.col(day), pos.cast("int")))


def value_runs(df: DataFrame, entity, order, value: str) -> DataFrame:
    """Label maximal runs of equal ``value`` in the entity's ``order`` (null is a value).

    Uses the difference of two row numbers: over the whole entity and within
    the entity and value; it is constant along a run.
    """
    w_all = Window.partitionBy(*entity).orderBy(*order)
    w_val = Window.partitionBy(*entity, value).orderBy(*order)
    return df.withColumn("run_id", F.row_number().over(w_all) - F.row_number().over(w_val))
