"""How long after each work date its hours become known, kept current as extract files are read.

The state holds one row per employee-day: when the first file with the day
landed.  A batch can only move that time back, so files may come in any order,
lines may repeat, and a batch that is replayed after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_key, parse_work_date
from ..operators.joins import join_on
from ..plans.versions import dated_days
from ..session import materialize
from ..sources.archive import is_eligible
from ..sources.published import PublishedTable
from ..sources.tables import EMPLOYEE_DAY, RAW_EXTRACT_SCHEMA


def landing_times(deliveries: DataFrame) -> DataFrame:
    """When each file was first complete in the archive; files without a time are left out."""
    first = deliveries.groupBy("file_path").agg(F.min("landed_at").cast("timestamp_ntz").alias("known_at"))
    return first.where(F.col("known_at").isNotNull())


def apply_arrivals(raw_batch: DataFrame, landed: DataFrame, state: PublishedTable) -> None:
    """Move the employee-days of a batch back to the earliest landing of a file that holds them.

    The earliest landing is found per date as written, so that a date is parsed
    once for all lines and files that share it, and no path crosses the network.
    """
    days = [*EMPLOYEE_DAY, "year_month"]
    earliest = lambda rows, keys: rows.groupBy(*keys).agg(F.min("known_at").alias("known_at"))
    lines = raw_batch.select(*EMPLOYEE_DAY, "file_path").where(F.col("employee_id").isNotNull())
    written = earliest(join_on(lines, landed.where(is_eligible("file_path")), ["file_path"], null_safe=False), EMPLOYEE_DAY)
    dated = written.withColumn("work_summary_work_date", parse_work_date("work_summary_work_date"))
    # Lines without a date leave only the written table: a filter in the same plan would parse the date of every line.
    incoming = dated_days(materialize(earliest(dated.withColumn("year_month", month_key("work_summary_work_date")), days)))
    months = [month for (month,) in incoming.select("year_month").distinct().collect()]
    if months:
        known = state.read(months).unionByName(incoming) if state.exists() else incoming
        state.replace_parts(earliest(known, days), "year_month")


def start_arrivals_stream(spark: SparkSession, source_dir: str, deliveries: DataFrame, state_path: str, checkpoint: str,
                          max_files: int | None = None):
    """Start the stream of raw extract lines into the table of employee-days; returns the query handle."""
    reader = spark.readStream.schema(RAW_EXTRACT_SCHEMA).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    landed, state = landing_times(deliveries), PublishedTable(spark, state_path)
    writer = reader.parquet(source_dir).writeStream.foreachBatch(lambda batch, _: apply_arrivals(batch, landed, state))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def arrival_lag(known: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per work date: employee-days known, since when, and how many hours after the date's end they became so."""
    midnight = F.date_add("work_summary_work_date", 1).cast("timestamp")
    lag = (F.unix_micros(F.col("known_at").cast("timestamp")) - F.unix_micros(midnight)) / 3.6e9
    return known.withColumn("lag", lag).groupBy("work_summary_work_date").agg(
        F.count(F.lit(1)).alias("employee_days"), F.min("known_at").alias("first_known_at"), F.avg("lag").alias("mean_lag_hours"),
        F.max("lag").alias("max_lag_hours"), F.count_if(F.col("lag") > late_hours).alias("late_employee_days"))
