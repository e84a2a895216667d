"""Stacking and reshaping: union by name, wide month columns to rows, measures to columns."""

from __future__ import annotations

import calendar
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_of_header


def stack(frames, allow_missing: bool = True) -> DataFrame:
    """Union all by column name; with ``allow_missing`` absent columns become null."""
    frames = list(frames)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def month_columns(df: DataFrame) -> list[str]:
    """Columns whose names read as a month header (``jan_25``, ``jan_2024``, ``y24_jan``, ``Jan-25``, ``24-Jan``)."""
    import re
    rx = re.compile(r"^(y?[0-9]{2}[_-][A-Za-z]{3}|[A-Za-z]{3}[_-]([0-9]{2}|[0-9]{4}))$")
    return [c for c in df.columns if rx.match(c)]


def unpivot_months(df: DataFrame, ids, value_type: str = "string",
                   header: str = "header", value: str = "value") -> DataFrame:
    """One row per input row and month column, null cells kept.

    Adds ``year_month`` (``yyyy-MM``) and ``days_in_month`` for the header.
    The headers are column names, so they are parsed once while the plan is
    built and each row only looks its header up in a constant map.
    """
    months = month_columns(df)
    long = df.select(*ids, *[F.col(m).cast(value_type).alias(m) for m in months]) \
             .unpivot(list(ids), months, header, value)
    firsts = {m: month_of_header(m) for m in months}
    month_of = F.create_map(*[F.lit(x) for m, d in firsts.items() for x in (m, d and d.strftime("%Y-%m"))])
    days_of = F.create_map(*[F.lit(x) for m, d in firsts.items()
                             for x in (m, d and calendar.monthrange(d.year, d.month)[1])])
    return long.withColumns({
        "year_month": month_of[F.col(header)].cast("string"),
        "days_in_month": days_of[F.col(header)].cast("int"),
    })


def to_long(df: DataFrame, ids, measures: dict, name: str, value: str) -> DataFrame:
    """Measure columns to rows; ``measures`` maps column name to the row label."""
    cols = list(measures)
    long = df.select(*ids, *cols).unpivot(list(ids), cols, name, value)
    if any(k != v for k, v in measures.items()):
        mapping = F.create_map(*[F.lit(x) for kv in measures.items() for x in kv])
        long = long.withColumn(name, mapping[F.col(name)])
    return long


def to_wide(df: DataFrame, ids, name: str, value: str, values) -> DataFrame:
    """Measure rows back to columns (one column per listed value); keys must be unique."""
    return df.groupBy(*ids).pivot(name, list(values)).agg(F.first(value))
