"""Keep the history, and the daily hours built on it, current as extract files stream in.

Each micro-batch of raw extract lines is upserted into a history table
partitioned by ``year_month``: for every employee-day in the batch, the best
source among the table's current one and the batch's files wins, and all of
the winner's lines replace the day's lines.  The base history always wins,
otherwise the newest file (ties by path).  Only the months a batch touches
are read and written anew; they take effect together, by one change of the
table's pointer (see ``sources.published``).

The upsert is idempotent: replaying a batch whose files are already in the
table gives the same table, because the lines that the batch put there before
are taken out first.  Structured Streaming replays an
unfinished batch after a restart from the checkpoint, so a stop at any point
neither loses nor doubles lines.  Files may arrive in any order, and one
file's lines may be spread over several batches: lines remember their batch,
so a replay replaces only its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import keep_best_source
from ..plans.categorize import categorize_lines
from ..plans.reports import daily_hours
from ..plans.timecards import eligible_lines
from ..session import materialize
from ..sources.published import PublishedTable
from ..sources.tables import EMPLOYEE_DAY, HISTORY_COLUMNS, RAW_EXTRACT_SCHEMA

_FAR_FUTURE = "9999-12-31"


def _source_rank() -> F.Column:
    """Sortable source rank: base history first, then newer files, then smaller paths."""
    return F.struct(F.col("src_kind"), F.col("src_age"), F.col("src_path"))


def base_state(history: DataFrame) -> DataFrame:
    """The base history tagged as the best possible source."""
    return history.select(*HISTORY_COLUMNS).withColumns({
        "src_kind": F.lit(0), "src_age": F.lit(0), "src_path": F.lit(""), "src_batch": F.lit(-1).cast("long"),
    })


def batch_lines(raw_batch: DataFrame) -> DataFrame:
    """Clean lines of the batch's eligible, dated files, tagged with their source rank."""
    return eligible_lines(raw_batch).select(
        *HISTORY_COLUMNS,
        F.lit(1).alias("src_kind"),
        F.datediff(F.lit(_FAR_FUTURE).cast("date"), F.col("file_date")).alias("src_age"),
        F.col("file_path").alias("src_path"))


def upsert(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per employee-day, all lines of the best source among ``current`` and ``incoming``."""
    ranked = current.unionByName(incoming).withColumn("__rank", _source_rank())
    return keep_best_source(ranked, EMPLOYEE_DAY, "__rank").drop("__rank")


def ensure_state(spark: SparkSession, path: str, history: DataFrame) -> None:
    """Create the history table from the base history unless it already exists."""
    table = PublishedTable(spark, path)
    if not table.exists():
        table.replace_parts(base_state(history), "year_month")


def _months(df: DataFrame) -> list:
    # One value per calendar month touched by the batch: a short list.
    return [r[0] for r in df.select("year_month").distinct().collect()]


def _hours(history: DataFrame, lookups: dict) -> DataFrame:
    return daily_hours(categorize_lines(history, lookups["pay_codes"], lookups["hour_categories"], lookups["stations"]))


def apply_batch(spark: SparkSession, raw_batch: DataFrame, batch_id: int, state_path: str,
                hours_path: str | None = None, lookups: dict | None = None) -> None:
    """Upsert one batch into the history table (and refresh the daily hours of its months)."""
    incoming = materialize(batch_lines(raw_batch).withColumn("src_batch", F.lit(batch_id).cast("long")))
    months = _months(incoming)
    if not months:
        return
    state = PublishedTable(spark, state_path)
    current = state.read(months).where(F.col("src_batch") != batch_id)
    state.replace_parts(upsert(current, incoming), "year_month")
    if hours_path is not None and lookups is not None:
        PublishedTable(spark, hours_path).replace_parts(_hours(state.read(months), lookups), "year_month")


def start_history_stream(spark: SparkSession, source_dir: str, history: DataFrame, state_path: str,
                         checkpoint: str, max_files: int | None = None,
                         hours_path: str | None = None, lookups: dict | None = None,
                         available_now: bool = True):
    """Start the stream of raw extract files into the history table; returns the query handle."""
    ensure_state(spark, state_path, history)
    if hours_path is not None and lookups is not None and not PublishedTable(spark, hours_path).exists():
        PublishedTable(spark, hours_path).replace_parts(_hours(PublishedTable(spark, state_path).read(), lookups), "year_month")
    reader = spark.readStream.schema(RAW_EXTRACT_SCHEMA)
    reader = reader.option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source_dir)
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch: apply_batch(spark, df, batch, state_path, hours_path, lookups))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def history_table(spark: SparkSession, state_path: str) -> DataFrame:
    """The maintained history in the column layout of the base history."""
    return PublishedTable(spark, state_path).read().select(*HISTORY_COLUMNS)


def hours_table(spark: SparkSession, hours_path: str) -> DataFrame:
    cols = ["work_summary_work_date", "year_month", "as_task_bins", "broad_cat", "station", "department",
            "actual_hours"]
    return PublishedTable(spark, hours_path).read().select(*cols)
