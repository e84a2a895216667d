"""Pay category, station and department for timecard lines, and crosswalk maintenance checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .._util import exact_sum
from ..functions.text import clean_text, sorted_join, trim_ws
from ..operators.joins import join_on
from ..operators.rules import ACTUAL_DEPARTMENT_RULES, classify

LINE_COLUMNS = ["employee_id", "work_summary_work_date", "year_month", "work_detail_hours", "dept",
                "job_desc", "hour_type_name", "time_code_name"]


def split_crosswalk(sheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pay-code crosswalk and the category list that one sheet holds side by side.

    Columns one to four are the pay codes and six to eight the categories,
    with a blank column between.  The two lists differ in length and have
    nothing to do with each other line by line; a row without any value on one
    side is padding there.
    """
    at = sheet.toDF(*(f"c{i}" for i in range(1, len(sheet.columns) + 1)))

    def side(names: dict[str, str]) -> DataFrame:
        return at.select(*(clean_text(F.col(c).cast("string")).alias(name) for c, name in names.items())).dropna("all")

    return (side({"c1": "hour_type_name", "c2": "time_code_name", "c3": "code_key", "c4": "paid_unpaid"}),
            side({"c6": "key", "c7": "category", "c8": "broad_cat"}))


def coded_categories(codes: DataFrame, categories: DataFrame) -> DataFrame:
    """Every row of the crosswalk with the category that its key names, if any."""
    named = join_on(codes, categories.withColumn("key", F.col("key").cast("string")), [("code_key", "key")], "left", null_safe=False)
    return named.select("hour_type_name", "time_code_name", "code_key", "paid_unpaid", "category", "broad_cat")


def pay_code_lookup(pay_codes: DataFrame) -> DataFrame:
    """The crosswalk keyed by trimmed hour type and time code."""
    return pay_codes.select(trim_ws("hour_type_name").alias("__ht"), trim_ws("time_code_name").alias("__tc"),
                            "code_key", "paid_unpaid")


def category_lookup(categories: DataFrame) -> DataFrame:
    return categories.select(F.col("key").cast("string").alias("__key"),
                             F.col("category").alias("as_task_bins"), "broad_cat")


def with_pay_codes(lines: DataFrame, pay_codes: DataFrame, how: str = "left") -> DataFrame:
    """Lines with ``code_key`` and ``paid_unpaid`` matched on the trimmed, case-sensitive pair."""
    keyed = lines.withColumns({"__lht": trim_ws("hour_type_name"), "__ltc": trim_ws("time_code_name")})
    out = join_on(keyed, pay_code_lookup(pay_codes), [("__lht", "__ht"), ("__ltc", "__tc")], how)
    return out.drop("__lht", "__ltc")


def with_categories(lines: DataFrame, categories: DataFrame, how: str = "left") -> DataFrame:
    return join_on(lines, category_lookup(categories), [("code_key", "__key")], how)


def with_stations(lines: DataFrame, stations: DataFrame, how: str = "inner") -> DataFrame:
    """Station and workgroup from the cost centre; a missing cost centre matches no station."""
    st = stations.select(F.col("dept_name"), "station", "workgroup")
    return join_on(lines, st, [("dept", "dept_name")], how, null_safe=False)


def categorize_lines(history: DataFrame, pay_codes: DataFrame, categories: DataFrame,
                     stations: DataFrame, rules=ACTUAL_DEPARTMENT_RULES, keep=()) -> DataFrame:
    """History lines with category, broad category, station, workgroup and department.

    Lines lacking any of them are dropped; a repeated lookup key repeats the
    line.  Columns named in ``keep`` are carried along after the others.
    """
    lines = history.select(*LINE_COLUMNS, *keep)
    coded = with_pay_codes(lines, pay_codes, "inner")
    cat = with_categories(coded, categories, "inner")
    placed = with_stations(cat, stations, "inner")
    dept = placed.withColumn("department", classify(rules))
    return dept.where(F.col("department").isNotNull()).select(
        *LINE_COLUMNS, "code_key", "paid_unpaid", "as_task_bins", "broad_cat", "station", "workgroup",
        "department", *keep)


def uncategorized_pay_codes(history: DataFrame, pay_codes: DataFrame, categories: DataFrame) -> DataFrame:
    """Trimmed pay-code pairs on history lines that reach no category, with lines and hours."""
    lines = history.select(trim_ws("hour_type_name").alias("hour_type_name"),
                           trim_ws("time_code_name").alias("time_code_name"), "work_detail_hours")
    coded = with_pay_codes(lines, pay_codes, "left")
    cat = with_categories(coded, categories, "left")
    lost = cat.where(F.col("as_task_bins").isNull())
    return lost.groupBy("hour_type_name", "time_code_name").agg(
        F.min("code_key").alias("code_key"),
        F.count(F.lit(1)).alias("lines"),
        exact_sum("work_detail_hours").alias("hours"))


def unmapped_departments(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Cost centres on history lines with no station: lines, hours and first and last work date."""
    known = stations.select(F.col("dept_name").alias("dept")).distinct()
    lost = join_on(history, known, ["dept"], "left_anti", null_safe=False)
    return lost.groupBy("dept").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum("work_detail_hours").alias("hours"),
        F.min("work_summary_work_date").alias("first_date"),
        F.max("work_summary_work_date").alias("last_date"))


def job_title_departments(history: DataFrame, raw: DataFrame, rules=ACTUAL_DEPARTMENT_RULES) -> DataFrame:
    """Every trimmed job title of both tables with its department and number of lines.

    Titles are counted first and the rules run once per distinct title.
    """
    titles = (history.select(trim_ws("job_desc").alias("job_desc"))
              .unionByName(raw.select(trim_ws("job_desc").alias("job_desc")))
              .where(F.col("job_desc").isNotNull()))
    counted = titles.groupBy("job_desc").agg(F.count(F.lit(1)).alias("lines"))
    return counted.select("job_desc", classify(rules).alias("department"), "lines")


def pay_code_conflicts(pay_codes: DataFrame, categories: DataFrame) -> DataFrame:
    """Normalised pay-code pairs that collide, or whose every row maps to no category."""
    keys = categories.select(F.col("key").cast("string").alias("__key")).distinct() \
        .withColumn("__has", F.lit(True))
    norm = pay_codes.select(F.upper(trim_ws("hour_type_name")).alias("hour_type_name"),
                            F.upper(trim_ws("time_code_name")).alias("time_code_name"), "code_key")
    flagged = join_on(norm, keys, [("code_key", "__key")], "left", null_safe=False)
    grouped = flagged.groupBy("hour_type_name", "time_code_name").agg(
        F.count(F.lit(1)).alias("rows"),
        sorted_join("code_key").alias("keys"),
        F.count("__has").alias("__mapped"))
    return (grouped.where((F.col("rows") > 1) | (F.col("__mapped") == 0))
            .select("hour_type_name", "time_code_name", "rows", "keys"))


def station_lookup_conflicts(stations: DataFrame) -> DataFrame:
    """Cost centres listed more than once in the station lookup."""
    grouped = stations.groupBy("dept_name").agg(
        F.count(F.lit(1)).alias("rows"),
        sorted_join("station").alias("stations"),
        sorted_join("workgroup").alias("workgroups"))
    return grouped.where(F.col("rows") > 1)
