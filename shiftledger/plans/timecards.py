"""Typed timecard lines from raw extract lines, and the checks made on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .._util import exact
from ..functions.dates import common_clock_time, month_key, parse_clock_time_text, parse_work_date
from ..functions.text import MISSING_MARKERS, parse_number, squish, trim_ws
from ..operators.joins import join_on, likely_matches, new_rows
from ..sources.archive import with_file_dates
from ..sources.tables import EMPLOYEE_DAY, RAW_EXTRACT_SCHEMA

TIME_COLUMNS = ("work_summary_start_time", "work_summary_end_time",
                "work_detail_start_time", "work_detail_end_time")


TEXT_COLUMNS = ("job_desc", "hour_type_name", "time_code_name")


def clean_timecards(raw: DataFrame, keep: dict | None = None) -> DataFrame:
    """Parse raw extract lines into typed timecard lines, one output row per input row.

    Text is trimmed and empty text or ``NA`` becomes null; the work date is
    read month first, ``year_month`` derived from it, the four times parsed
    as wall-clock times, and the project code read as a number.  ``keep``
    maps extra output names to columns of ``raw`` carried through unchanged.

    Times in the usual layouts are read first. Only other text is squished, in a
    projection of its own, so that the general parser finds it computed once.
    """
    extra = keep or {}
    read = raw.select(
        F.col("file_path"), F.col("employee_id").cast("bigint").alias("employee_id"),
        parse_work_date("work_summary_work_date").alias("work_summary_work_date"),
        *TIME_COLUMNS, *[common_clock_time(c).alias(f"__{c}") for c in TIME_COLUMNS],
        F.col("work_detail_hours").cast("double").alias("work_detail_hours"), F.col("dept").cast("bigint").alias("dept"),
        trim_ws("project_code").alias("project_code"), *[trim_ws(c).alias(c) for c in TEXT_COLUMNS],
        *[col.alias(name) for name, col in extra.items()])
    read = read.withColumns({c: F.when(F.col(f"__{c}").isNull(), squish(c)) for c in TIME_COLUMNS})
    return read.select(
        "file_path", "employee_id", "work_summary_work_date", month_key("work_summary_work_date").alias("year_month"),
        *[F.coalesce(f"__{c}", parse_clock_time_text(F.col(c))).alias(c) for c in TIME_COLUMNS],
        "work_detail_hours", "dept", parse_number("project_code").alias("project_code"),
        *[F.when(~F.col(c).isin(*MISSING_MARKERS), F.col(c)).alias(c) for c in TEXT_COLUMNS], *extra)


def raw_columns() -> list[str]:
    return [f.name for f in RAW_EXTRACT_SCHEMA.fields]


def eligible_lines(raw: DataFrame) -> DataFrame:
    """Clean lines of files that are not excluded and carry a date, with ``file_date``.

    Both follow from the path and are worked out once per file, not per line.
    """
    return clean_timecards(with_file_dates(raw), keep={"file_date": F.col("file_date")})


def quarantine(raw: DataFrame, pay_codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split clean lines into (good, bad); bad rows carry the first failing check as ``reason``.

    Checks in order: no employee, bad date, no hours, unknown pay code
    (trimmed, case-sensitive pair absent from the crosswalk).  Good rows
    keep the timecard columns; bad rows keep the raw work-date text.
    """
    codes = (pay_codes.select(trim_ws("hour_type_name").alias("__ht"), trim_ws("time_code_name").alias("__tc"))
             .distinct().withColumn("__known", F.lit(True)))
    lines = clean_timecards(raw, keep={"raw_work_date": F.col("work_summary_work_date")})
    flagged = join_on(lines, codes, [("hour_type_name", "__ht"), ("time_code_name", "__tc")], "left",
                      null_safe=False)
    reason = (F.when(F.col("employee_id").isNull(), "no employee")
               .when(F.col("work_summary_work_date").isNull(), "bad date")
               .when(F.col("work_detail_hours").isNull(), "no hours")
               .when(F.col("__known").isNull(), "unknown pay code"))
    flagged = flagged.withColumn("reason", reason).drop("__known")
    bad = flagged.where(F.col("reason").isNotNull()).select(
        "file_path", "employee_id", "raw_work_date", "hour_type_name", "time_code_name", "reason")
    good = flagged.where(F.col("reason").isNull()).drop("reason", "raw_work_date")
    return good, bad


def late_lines(eligible: DataFrame, window_days: int = 10) -> DataFrame:
    """Lines whose work date lies more than ``window_days`` before their file's date."""
    days_late = F.datediff(F.col("file_date"), F.col("work_summary_work_date"))
    return (eligible.where(F.col("work_summary_work_date").isNotNull() & (days_late > window_days))
            .select("file_path", "file_date", "employee_id", "work_summary_work_date",
                    days_late.cast("int").alias("days_late"), "work_detail_hours"))


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Raw lines that arrived more than once in the same file, with the number of copies.

    Lines are counted by a hash of all columns first, so that of most lines only
    the hash is shuffled. Whole lines are then compared among those whose hash
    may have come twice.
    """
    cols = raw_columns()
    hashed = raw.select(*cols, F.xxhash64(*cols).alias("__line"))
    repeated = hashed.groupBy("__line").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    grouped = likely_matches(hashed, repeated, "__line").groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") > 1).select(
        "file_path", "employee_id", "work_summary_work_date", "hour_type_name", "time_code_name",
        "work_detail_hours", "copies")


def snapshot_corrections(eligible: DataFrame) -> DataFrame:
    """Employee-days whose total hours differ between files: count, min, max and newest total."""
    per_file = (eligible.where(F.col("employee_id").isNotNull() & F.col("work_summary_work_date").isNotNull())
                .groupBy(*EMPLOYEE_DAY, "file_path", "file_date")
                .agg(F.coalesce(F.sum(exact("work_detail_hours")), F.lit(0)).alias("total")))
    # The newest file has the latest date, ties broken by the smaller path.
    newest_first = F.struct(F.datediff(F.lit("9999-12-31").cast("date"), F.col("file_date")),
                            F.col("file_path"))
    newest = F.min_by(F.col("total"), newest_first)
    days = per_file.groupBy(*EMPLOYEE_DAY).agg(
        F.count(F.lit(1)).alias("files"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        newest.alias("newest_total"))
    return (days.where((F.col("files") >= 2) & (F.col("min_total") != F.col("max_total")))
            .select(*EMPLOYEE_DAY, "files",
                    F.col("min_total").cast("double").alias("min_total"),
                    F.col("max_total").cast("double").alias("max_total"),
                    F.col("newest_total").cast("double").alias("newest_total")))


def new_employee_days(selected_lines: DataFrame, history: DataFrame) -> DataFrame:
    """Per selected file, the employee-days the history does not hold, with lines and hours."""
    fresh = new_rows(selected_lines, history, EMPLOYEE_DAY)
    return fresh.groupBy("file_path", *EMPLOYEE_DAY).agg(
        F.count(F.lit(1)).alias("lines"),
        strict_exact_sum("work_detail_hours").alias("hours"))


def strict_exact_sum(c):
    """Exact sum as a double that is null when any value is null."""
    v = F.col(c)
    return F.when(F.count(v) == F.count(F.lit(1)), F.sum(exact(v))).cast("double")
