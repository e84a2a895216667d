"""History maintenance: merging extract files into the base history.

For each employee-day the merged history holds every line of the best
source that has the day, exact repeats kept: the base history always wins,
otherwise the best-ranked file.  The base history's own lines never cross
the network; only its employee-day keys do, pre-aggregated, to compete with
the files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_work_date
from ..operators.joins import join_on
from ..session import materialize
from ..sources.archive import is_eligible, list_archive, manifest, newest_files, with_file_numbers
from ..sources.files import read_extracts
from ..sources.tables import EMPLOYEE_DAY, HISTORY_COLUMNS
from .timecards import clean_timecards, eligible_lines


def added_lines(history: DataFrame, raw: DataFrame) -> DataFrame:
    """For each employee-day that the base history lacks, the lines of the best file in ``raw`` that has the day.

    The contest needs only each raw line's employee, work date and file, and the
    files are numbered once, so it is a minimum of numbers over narrow rows.
    Days that the history holds leave it before any line is matched, and only
    winning lines are parsed in full.
    """
    day = ["employee_id", "__date"]
    dated = with_file_numbers(raw).withColumn("__date", parse_work_date("work_summary_work_date"))
    held = history.select("employee_id", F.col("work_summary_work_date").alias("__date")).distinct()
    best = join_on(dated.groupBy(*day).agg(F.min("file_no").alias("file_no")), held, day, "left_anti")
    return clean_timecards(join_on(dated, best, [*day, "file_no"])).select(*HISTORY_COLUMNS)


def merge_into_history(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Base history plus the lines that ``raw`` adds to it."""
    return history.select(*HISTORY_COLUMNS).unionByName(added_lines(history, raw))


def newest_lines(raw: DataFrame, n: int = 45) -> DataFrame:
    """The raw lines of the newest ``n`` eligible extract files."""
    return raw.where(F.col("file_path").isin(newest_files(raw, n)))


def refresh_history(history: DataFrame, raw: DataFrame, n: int = 45) -> DataFrame:
    """Merge the newest ``n`` eligible extract files into the base history.

    Their paths are a filter that the scan applies, so the rest of the
    archive is never read beyond its paths.  Running it again with the output
    as history and the same files adds nothing, since every day of the files
    is then held by the history.
    """
    return merge_into_history(history, newest_lines(raw, n))


def refresh_from_archive(spark: SparkSession, history: DataFrame, root: str, n: int = 45) -> DataFrame:
    """Merge the newest ``n`` extract CSVs found anywhere under ``root`` into the base history.

    Only the chosen files are opened; the others are listed by name.
    """
    files = list_archive(spark, root)
    chosen = files.where(F.col("file_path").isin(newest_files(files, n)))
    return merge_into_history(history, read_extracts(spark, dict(chosen.select("location", "file_path").collect())))


def merge_all_snapshots(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Merge every eligible dated extract file into the base history, newest file best."""
    return merge_into_history(history, raw.where(is_eligible("file_path")))


def backfill_history(raw: DataFrame, marker: str = "EOM Archive") -> DataFrame:
    """History rebuilt from the month-end final extracts, nothing merged, in work-date order.

    Raw lines are sorted by date and employee, then parsed: sorting looks at its
    input more than once, and it deals the lines of a few large files to all tasks.
    The employee lets lines without a date, or of one busy date, spread over several tasks.
    """
    dated = raw.where(F.col("file_path").contains(marker)).withColumn("__date", parse_work_date("work_summary_work_date"))
    ordered = dated.orderBy(F.col("__date").asc_nulls_last(), F.col("employee_id").asc_nulls_last())
    return clean_timecards(ordered).select(*HISTORY_COLUMNS)


def backfill_from_workbooks(spark: SparkSession, folders) -> DataFrame:
    """History from folders of month-end workbooks: first sheets stacked, types forced, parsed.

    Workbooks hold the raw extract columns under their spreadsheet headers
    (``Work Detail Hours`` and so on); cells are read as text and cast to
    the extract schema, so a column stored as numbers in one workbook and as
    text in another stacks cleanly.  Rows come back in work-date order.
    """
    from ..operators.columns import conform
    from ..sources.tables import RAW_EXTRACT_SCHEMA
    from ..sources.workbook import read_workbooks

    folders = [folders] if isinstance(folders, str) else list(folders)
    cols = [f.name for f in RAW_EXTRACT_SCHEMA.fields if f.name != "file_path"]
    frames = [read_workbooks(spark, f, cols, source_col="file_path") for f in folders]
    stacked = frames[0]
    for extra in frames[1:]:
        stacked = stacked.unionByName(extra)
    typed = conform(stacked, RAW_EXTRACT_SCHEMA, keep_unknown=False)
    # Sorting looks at its input more than once, so the workbooks are decoded into a table first.
    lines = materialize(clean_timecards(typed).select(*HISTORY_COLUMNS))
    return lines.orderBy(F.col("work_summary_work_date").asc_nulls_last())


def vanished_days(raw: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Employee-days in eligible dated files that the refreshed history does not hold."""
    lines = eligible_lines(raw).where(F.col("employee_id").isNotNull() &
                                         F.col("work_summary_work_date").isNotNull())
    newest_first = F.struct(F.datediff(F.lit("9999-12-31").cast("date"), F.col("file_date")),
                            F.col("file_path"))
    per_day = (lines.select(*EMPLOYEE_DAY, "file_path", "file_date").distinct()
               .groupBy(*EMPLOYEE_DAY)
               .agg(F.min_by("file_path", newest_first).alias("newest_file"),
                    F.count(F.lit(1)).alias("files")))
    kept = refreshed.select(*EMPLOYEE_DAY).distinct()
    return join_on(per_day, kept, EMPLOYEE_DAY, "left_anti", null_safe=False)


def replay_runs(spark: SparkSession, history: DataFrame, raw: DataFrame, first: dt.date,
                last: dt.date, n: int = 45) -> tuple[DataFrame, DataFrame]:
    """Daily refresh runs from ``first`` to ``last``, each run's output the next run's base.

    Returns (per-run counts, final history).  The runs are not executed one
    after another: a file is selected by every run from its date until ``n``
    newer files exist, so each file's runs form one interval.  A day missing
    from the base enters the history at the first run that selects a file
    holding it, with the lines of the best-ranked such file at that run, and
    is frozen afterwards.  That closed form is a handful of joins over the
    manifest and the files' employee-days.
    """
    m = manifest(raw)
    files = (m.where(~F.col("excluded") & F.col("file_date").isNotNull())
             .select("file_path", "file_date"))
    runs = spark.createDataFrame([(first, last)], "first date, last date") \
        .select(F.explode(F.sequence("first", "last")).alias("run_date"))
    # Rank of each file within every run that can see it (files dated on or before the run).
    visible = files.join(runs, F.col("file_date") <= F.col("run_date"))
    order = Window.partitionBy("run_date").orderBy(F.col("file_date").desc(), F.col("file_path").asc())
    ranked = visible.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    entry = ranked.groupBy("file_path").agg(F.min("run_date").alias("first_run"))
    entry_rank = join_on(entry, ranked.select("file_path", F.col("run_date").alias("first_run"), "rank"),
                         ["file_path", "first_run"], "inner", null_safe=False)

    # The contest is over employee, work date and file alone; only winning lines are parsed in full.
    day = ["employee_id", "__date"]
    lines = raw.where(is_eligible("file_path")).withColumn("__date", parse_work_date("work_summary_work_date"))
    held = history.select("employee_id", F.col("work_summary_work_date").alias("__date")).distinct()
    day_files = join_on(lines.select(*day, "file_path").distinct(), held, day, "left_anti")
    cand = join_on(day_files, entry_rank, ["file_path"], "inner", null_safe=False)
    # The day enters at its earliest run; at that run its best file has the smallest rank.
    best = cand.groupBy(*day).agg(
        F.min_by(F.struct("file_path", "first_run"), F.struct("first_run", "rank")).alias("b"))
    best = best.select(*day, F.col("b.file_path").alias("file_path"), F.col("b.first_run").alias("entered"))
    # Written once: both the final history and the per-run counts read it.
    winners = join_on(lines, best, [*day, "file_path"], "inner")
    added = materialize(clean_timecards(winners, keep={"entered": F.col("entered")}).select(*HISTORY_COLUMNS, "entered"))

    base = history.agg(F.count(F.lit(1)).alias("rows"),
                       F.count_distinct(F.struct(*EMPLOYEE_DAY)).alias("days")).first()
    base_rows, base_days = base["rows"], base["days"]
    per_run = added.groupBy("entered").agg(
        F.count(F.lit(1)).alias("rows_added"),
        F.countDistinct(F.struct(*EMPLOYEE_DAY)).alias("days_added"))
    per_run = per_run.select(F.col("entered").alias("run_date"), "rows_added", "days_added")
    cum = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    counts = (join_on(runs, per_run, ["run_date"], "left", null_safe=False)
              .fillna(0, ["rows_added", "days_added"])
              .select("run_date",
                      (F.lit(base_rows) + F.sum("rows_added").over(cum)).cast("bigint").alias("rows"),
                      (F.lit(base_days) + F.sum("days_added").over(cum)).cast("bigint").alias("employee_days"),
                      F.col("days_added").cast("bigint").alias("added_days")))
    final = history.select(*HISTORY_COLUMNS).unionByName(added.select(*HISTORY_COLUMNS))
    return counts, final
