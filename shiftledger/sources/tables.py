"""Declared schemas of the inputs and a loader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)

# A line of a daily timekeeping extract as read: text fields plus the numeric id and hours.
RAW_EXTRACT_SCHEMA = StructType([
    StructField("file_path", StringType()),
    StructField("employee_id", LongType()),
    StructField("work_summary_work_date", StringType()),
    StructField("work_summary_start_time", StringType()),
    StructField("work_summary_end_time", StringType()),
    StructField("work_detail_start_time", StringType()),
    StructField("work_detail_end_time", StringType()),
    StructField("work_detail_hours", DoubleType()),
    StructField("dept", LongType()),
    StructField("project_code", StringType()),
    StructField("job_desc", StringType()),
    StructField("hour_type_name", StringType()),
    StructField("time_code_name", StringType()),
])

# A typed timecard line of the history.
HISTORY_SCHEMA = StructType([
    StructField("employee_id", LongType()),
    StructField("work_summary_work_date", DateType()),
    StructField("year_month", StringType()),
    StructField("work_summary_start_time", TimestampNTZType()),
    StructField("work_summary_end_time", TimestampNTZType()),
    StructField("work_detail_start_time", TimestampNTZType()),
    StructField("work_detail_end_time", TimestampNTZType()),
    StructField("work_detail_hours", DoubleType()),
    StructField("dept", LongType()),
    StructField("project_code", DoubleType()),
    StructField("job_desc", StringType()),
    StructField("hour_type_name", StringType()),
    StructField("time_code_name", StringType()),
])
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

FLIGHT_SCHEMA = StructType([
    StructField("flight_no", StringType()),
    StructField("flight_date", DateType()),
    StructField("departing_city", StringType()),
    StructField("arrival_city", StringType()),
    StructField("flight_leg_no", IntegerType()),
    StructField("sched_departure_date", DateType()),
    StructField("sched_departure_time_raw", StringType()),
    StructField("sched_arrival_date", DateType()),
    StructField("sched_arrival_time", StringType()),
    StructField("position", StringType()),
    StructField("crew_id", LongType()),
])

# The nine columns that identify one flight leg.
LEG_KEY = ["flight_no", "flight_date", "departing_city", "arrival_city", "flight_leg_no",
           "sched_departure_date", "sched_departure_time_raw", "sched_arrival_date",
           "sched_arrival_time"]

EMPLOYEE_DAY = ["employee_id", "work_summary_work_date"]


class Tables:
    """Lazy access to the Parquet tables of one folder (``<folder>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def hours_snapshots(self) -> DataFrame:
        return self.read("hours_snapshots", RAW_EXTRACT_SCHEMA)

    def hours_history(self) -> DataFrame:
        return self.read("hours_history", HISTORY_SCHEMA)

    def hours_2023(self) -> DataFrame:
        return self.read("hours_2023", HISTORY_SCHEMA)

    def flight_history(self) -> DataFrame:
        return self.read("flight_history", FLIGHT_SCHEMA)

    def pay_codes(self) -> DataFrame:
        return self.read("pay_codes")

    def hour_categories(self) -> DataFrame:
        return self.read("hour_categories")

    def stations(self) -> DataFrame:
        return self.read("stations")

    def hours_forecast(self) -> DataFrame:
        return self.read("hours_forecast")

    def overtime_forecast(self) -> DataFrame:
        return self.read("overtime_forecast")

    def budget_plan(self) -> DataFrame:
        return self.read("budget_plan")

    def extract_deliveries(self) -> DataFrame:
        return self.read("extract_deliveries")
