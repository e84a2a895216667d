"""Departures per station and day maintained from the flight history read as a stream.

Legs are deduplicated in the streaming state store, so a leg whose crew rows
arrive in different batches counts once, and the per-day counts are a
streaming aggregation re-emitted in full after each batch.  Arrival order is
arbitrary, so there is no watermark: the deduplication state holds one key per
reported leg, partitioned across the state store by the leg key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.flights import captain_rows
from ..sources.published import PublishedTable
from ..sources.tables import FLIGHT_SCHEMA, LEG_KEY


def departures_stream(flights: DataFrame, stations: DataFrame) -> DataFrame:
    """Streaming plan: captain rows after the cut-off at reported stations, legs once, counted per day."""
    reported = stations.select(F.col("station").alias("departing_city")).distinct()
    legs = captain_rows(flights).join(reported, "departing_city", "left_semi").dropDuplicates(LEG_KEY)
    counts = legs.groupBy("flight_date", "departing_city").agg(F.count(F.lit(1)).alias("dep_flights_per_day"))
    return counts.select(F.col("flight_date").alias("work_summary_work_date"),
                         F.col("departing_city").alias("station"), "dep_flights_per_day")


def start_departures_stream(spark: SparkSession, source_dir: str, stations: DataFrame, out_path: str,
                            checkpoint: str, max_files: int | None = None,
                            available_now: bool = True):
    """Start the stream; after every batch the full count table is published anew at ``out_path``."""
    reader = spark.readStream.schema(FLIGHT_SCHEMA)
    reader = reader.option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    counts = departures_stream(reader.parquet(source_dir), stations)

    def publish(df: DataFrame, _batch_id: int) -> None:
        PublishedTable(spark, out_path).replace(df)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
