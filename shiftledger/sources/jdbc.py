"""Flight history from a warehouse over JDBC, with the date and captain filters applied at the source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import FLIGHT_SCHEMA


def read_sql(spark: SparkSession, url: str, table: str, properties: dict | None = None,
             partition_column: str | None = None, lower=None, upper=None, partitions: int = 8,
             session_init: str | None = None) -> DataFrame:
    """A table or ``(SELECT …) t`` subquery over JDBC, read in parallel slices of ``partition_column``.

    Filters applied to the result are pushed into the remote query, so only
    matching rows cross the network.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if session_init:
        reader = reader.option("sessionInitStatement", session_init)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    return reader.load()


def read_flights(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                 after: dt.date = dt.date(2022, 12, 31), position: str = "CA",
                 partitions: int = 8, upper: dt.date | None = None) -> DataFrame:
    """Crew rows after ``after`` with the given position, read in date slices, typed as the flight schema."""
    upper = upper or dt.date.today()
    df = read_sql(spark, url, table, properties, partition_column="flight_date", lower=after, upper=upper,
                  partitions=partitions)
    cols = [F.col(f.name.upper() if f.name.upper() in df.columns else f.name).cast(f.dataType).alias(f.name)
            for f in FLIGHT_SCHEMA.fields]
    return df.where((F.col("FLIGHT_DATE" if "FLIGHT_DATE" in df.columns else "flight_date") > F.lit(after)) &
                    (F.col("POSITION" if "POSITION" in df.columns else "position") == position)).select(*cols)
