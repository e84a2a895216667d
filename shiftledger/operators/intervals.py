"""Time-interval operators: overlap within a group and spreading intervals over clock hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _seconds(c):
    return F.unix_timestamp(F.col(c).cast("timestamp")) if isinstance(c, str) else F.unix_timestamp(c.cast("timestamp"))


def overlap_seconds(df: DataFrame, group, start: str, end: str) -> DataFrame:
    """Per group: number of intervals and seconds counted more than once.

    Overlap is the sum of lengths minus the length of the union.  The union
    comes from one sweep: sorted by start, each interval adds only the part
    past the furthest end seen so far.  A group is one employee-day, so its
    window partition is a handful of lines.
    """
    s, e = _seconds(start), _seconds(end)
    base = df.select(*group, s.alias("__s"), e.alias("__e"))
    w = Window.partitionBy(*group).orderBy("__s", "__e").rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max("__e").over(w)
    fresh = F.greatest(F.lit(0), F.col("__e") - F.greatest(F.col("__s"), F.coalesce(prev_end, F.col("__s"))))
    swept = base.withColumn("__fresh", fresh)
    return swept.groupBy(*group).agg(
        F.count(F.lit(1)).alias("intervals"),
        (F.sum(F.col("__e") - F.col("__s")) - F.sum("__fresh")).alias("overlap_seconds"),
    )


def split_by_hour(df: DataFrame, start: str, end: str, keep) -> DataFrame:
    """One row per interval and clock hour it touches, with the seconds inside that hour.

    Each interval fans out to the hours it spans (a shift gives about a
    dozen rows), so the work grows with the lines, not with their square.
    """
    s = F.col(start).cast("timestamp")
    e = F.col(end).cast("timestamp")
    first_hour = F.date_trunc("hour", s)
    last_hour = F.date_trunc("hour", e - F.expr("INTERVAL 1 MICROSECOND"))
    hours = F.sequence(first_hour, last_hour, F.expr("INTERVAL 1 HOUR"))
    exploded = df.select(*keep, s.alias("__s"), e.alias("__e"), F.explode(hours).alias("__h"))
    h_end = exploded["__h"] + F.expr("INTERVAL 1 HOUR")
    inside = (F.unix_timestamp(F.least(F.col("__e"), h_end)) -
              F.unix_timestamp(F.greatest(F.col("__s"), F.col("__h"))))
    return exploded.select(
        *keep,
        F.to_date(F.col("__h")).alias("calendar_date"),
        F.hour(F.col("__h")).alias("hour"),
        inside.alias("seconds"),
    )
