"""The archive of daily extract files: manifest, file dates, newest-n selection.

The manifest has one row per file, so it stays small however many lines the
files hold; it is the only piece of the archive that is ever ranked as a
whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import join_on
from ..session import materialize
from .files import as_plain_path

# Paths that hold files which are not daily extracts: month-end copies, an
# old year, and a file of made-up sample lines.
EXCLUDE_CONTAINS = ("EOM Archive", "/2022/")
EXCLUDE_ENDSWITH = ("Sample Data.csv",)
# The date stamp a daily extract carries at the end of its name.
FILE_DATE_PATTERN = r"_[0-9]{8}\.csv\z"
DEFAULT_NEWEST = 45
# So many file names take a few megabytes.
MANY_FILES = 50_000


def file_date(path) -> F.Column:
    """The date in a trailing ``_yyyyMMdd.csv`` of the file name; null when absent or not a real date."""
    p = F.col(path) if isinstance(path, str) else path
    day = F.concat_ws("-", *(F.substring(p, start, length) for start, length in ((-12, 4), (-8, 2), (-6, 2))))
    return F.when(p.rlike(FILE_DATE_PATTERN), day.try_cast("date"))


def is_excluded(path) -> F.Column:
    p = F.col(path) if isinstance(path, str) else path
    cond = F.lit(False)
    for s in EXCLUDE_CONTAINS:
        cond = cond | p.contains(s)
    for s in EXCLUDE_ENDSWITH:
        cond = cond | p.endswith(s)
    return cond


def is_eligible(path) -> F.Column:
    """The file is a daily extract with a date in its name."""
    return ~is_excluded(path) & file_date(path).isNotNull()


def file_order(path) -> F.Column:
    """Sorts files best first by their path alone: newest date, then path; undated files come last."""
    p = F.col(path) if isinstance(path, str) else path
    age = F.datediff(F.lit("9999-12-31").cast("date"), file_date(p))
    return F.struct(F.coalesce(age, F.lit(1 << 30)).alias("age"), p.alias("path"))


def newest_files(paths: DataFrame, n: int = DEFAULT_NEWEST) -> list[str]:
    """The paths of the newest ``n`` files that are not excluded: at most ``n`` values reach the driver."""
    files = paths.where(~is_excluded("file_path")).select("file_path").distinct()
    return [row[0] for row in files.orderBy(file_order("file_path")).limit(n).collect()]


def with_file_numbers(lines: DataFrame) -> DataFrame:
    """The lines with ``file_no``, 1 for the best file: a number that a hash aggregate can take the minimum of.

    There is one row per file to order.  It is sent to all tasks while there are
    at most MANY_FILES; beyond that the planner chooses the join.
    """
    names = lines.select("file_path").distinct()
    files = materialize(names.select("file_path", F.row_number().over(Window.orderBy(file_order("file_path"))).alias("file_no")))
    return _join_files(lines, files)


def with_file_dates(lines: DataFrame) -> DataFrame:
    """The lines of eligible files, with ``file_date``.

    The file names are written first: in one plan with the lines, the filter
    would be applied to the path of every line.
    """
    names = materialize(lines.select("file_path").distinct())
    return _join_files(lines, names.where(is_eligible("file_path")).withColumn("file_date", file_date("file_path")))


def _join_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    return join_on(lines, F.broadcast(files) if files.count() <= MANY_FILES else files, ["file_path"])


def manifest(paths: DataFrame, n: int = DEFAULT_NEWEST) -> DataFrame:
    """Manifest of distinct ``file_path`` values: date, exclusion, rank and newest-``n`` selection.

    Rank orders the files that are not excluded by file date newest first
    (undated last), ties by path.
    """
    files = paths.select("file_path").distinct()
    files = files.withColumns({"file_date": file_date("file_path"),
                               "excluded": is_excluded("file_path")})
    order = Window.partitionBy("excluded").orderBy(F.col("file_date").desc_nulls_last(),
                                                   F.col("file_path").asc())
    ranked = files.withColumn("rank", F.when(~F.col("excluded"), F.row_number().over(order)).cast("int"))
    return ranked.withColumn("selected", F.coalesce(F.col("rank") <= n, F.lit(False))) \
                 .select("file_path", "file_date", "excluded", "rank", "selected")


def list_archive(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Extract files at any depth below ``root``: ``file_path`` relative to it, and ``location`` to read them from.

    No file is opened. Where the root lies and what it is called does not matter.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    full = folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder).toString().rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(as_plain_path(root)).select(F.col("path").alias("location")))
    return files.select(F.substring("location", len(full) + 1, 1 << 30).alias("file_path"), "location")
