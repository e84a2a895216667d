"""Rules that small hand-made rows can break: midnight, repeats, missing overtime, file order, splits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from table_comparison import data_dir

from shiftledger.functions.dates import common_clock_time, parse_clock_time
from shiftledger.plans import analytics, history, jobs, reports
from shiftledger.session import configure
from shiftledger.sources.archive import file_date
from shiftledger.sources.tables import Tables

DAY = dt.date(2025, 3, 1)
LINE = ("employee_id long, work_summary_work_date date, station string, department string, year_month string, broad_cat string, "
        "as_task_bins string, work_detail_hours double, work_detail_start_time timestamp_ntz, work_detail_end_time timestamp_ntz")


def line(employee=1, day=DAY, start=(8, 0), hours=4.0, station="AAA", category="Regular Hours"):
    """A made-up worked line; a start hour of 24 or more lies on the next day."""
    begin = dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=start[0], minutes=start[1])
    return (employee, day, station, "Ramp", "2025-03", "Worked Hours", category, hours, begin, begin + dt.timedelta(hours=hours))


def lines_of(spark, *rows):
    return spark.createDataFrame(list(rows), LINE)


def test_hours_and_heads_on_duty_cross_midnight(spark):
    lines = lines_of(spark, line(start=(22, 30), hours=3.0), line(2, start=(23, 0), hours=1.0))
    hours = {tuple(r) for r in analytics.hours_on_duty_by_hour(lines).collect()}
    assert {(r[0], r[1], r[2], round(r[3], 6)) for r in hours} == {
        ("AAA", DAY, 22, 0.5), ("AAA", DAY, 23, 2.0), ("AAA", DAY + dt.timedelta(1), 0, 1.0), ("AAA", DAY + dt.timedelta(1), 1, 0.5)}
    heads = {tuple(r)[:4] for r in analytics.headcount_on_duty(lines).collect()}
    assert ("AAA", DAY, 23, 2) in heads and ("AAA", DAY + dt.timedelta(1), 1, 1) in heads


def test_overlap_counts_shared_minutes(spark):
    rows = analytics.overlapping_detail_lines(lines_of(spark, line(hours=2.0), line(start=(9, 30), hours=2.0), line(2), line(2, start=(12, 0)))).collect()
    assert [(r.employee_id, r.intervals, r.overlap_minutes) for r in rows] == [(1, 2, 30)]


def test_station_without_overtime_has_share_zero_and_a_rank(spark):
    lines = lines_of(spark, line(), line(2, station="BBB", category="Overtime 1.5"))
    assert {(r.station, r.overtime_share, r.rank) for r in analytics.station_overtime_rank(lines).collect()} == {("AAA", 0.0, 2), ("BBB", 1.0, 1)}


def test_regression_with_constant_departures_has_no_slope(spark):
    rows = [("AAA", float(y), 5) for y in (1, 2, 3)] + [("BBB", 2.0 * x + 1, x) for x in (1, 2, 3, 4)]
    found = {r.station: r for r in analytics.departures_hours_regression(spark.createDataFrame(rows, "station string, worked_hours double, departures long")).collect()}
    assert found["BBB"].slope == pytest.approx(2) and found["BBB"].intercept == pytest.approx(1)
    assert "AAA" not in found or found["AAA"].slope is None


def test_merging_never_shuffles_raw_lines_by_file(spark):
    t = Tables(spark, data_dir("sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = history.refresh_history(t.hours_history(), t.hours_snapshots())._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(file_path" not in plan


def test_sample_does_not_depend_on_splits(spark):
    d = data_dir("sf0.01")
    once = sorted(map(str, jobs.audit_sample_lines(spark, d).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert once and once == sorted(map(str, jobs.audit_sample_lines(spark, d).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_forecast_beats_recent_weekday_means(spark):
    d = data_dir("sf0.01")
    key = ["station", "department", "as_task_bins"]
    day = reports.daily_hours(jobs.categorize_lines(spark, d)).groupBy(*key, "work_summary_work_date").agg(F.sum("actual_hours").alias("y")).cache()
    predicted = jobs.daily_hours_forecast_model(spark, d).cache()
    weeks = predicted.select(*key, "work_summary_work_date", F.explode(F.expr("transform(sequence(1, 4), i -> date_sub(work_summary_work_date, 7 * i))")).alias("past"))
    past = weeks.join(day.withColumnRenamed("work_summary_work_date", "past"), [*key, "past"], "left")
    mean = past.groupBy(*key, "work_summary_work_date").agg((F.sum(F.coalesce("y", F.lit(0))) / 4).alias("mean"))
    both = predicted.join(mean, [*key, "work_summary_work_date"]).join(day, [*key, "work_summary_work_date"], "left").withColumn("y", F.coalesce("y", F.lit(0)))
    errors = both.agg(F.sum(F.abs(F.col("predicted_hours") - F.col("y"))), F.sum(F.abs(F.col("mean") - F.col("y")))).first()
    assert errors[0] <= errors[1]


def test_file_date_stands_at_the_very_end_of_the_name(spark):
    paths = ["a/hours_20250228.csv", "a/hours_20250229.csv", "a/hours_20250228.csv\n", "a_20250228.csv/hours.csv", "_20250228.csv"]
    found = spark.createDataFrame([(path,) for path in paths], "path string").select(file_date("path")).collect()
    assert [day for (day,) in found] == [dt.date(2025, 2, 28), None, None, None, dt.date(2025, 2, 28)]


def test_common_clock_times_are_read_as_by_the_general_parser(spark):
    texts = ["Jan  2 2025 12:05AM", "feb 28 2025 12:30pm", "Mar 02 2025 09:15PM", "1/2/2025 7:05", "12/31/2024 23:59"]
    odd = ["Feb 30 2025  6:00AM", "Foo  3 2025  6:00AM", "Jan  2 2025  0:30AM", "Jan  2 2025 13:30PM", "13/1/2025 6:00", "1/2/2025 24:00", "", None]
    rows = spark.createDataFrame([(text,) for text in texts + odd], "text string").select(common_clock_time("text"), parse_clock_time("text")).collect()
    assert all(common == general for common, general in rows)
    assert [common is not None for common, _ in rows] == [True] * len(texts) + [False] * len(odd)


def test_generated_methods_stay_small_enough_to_be_compiled(spark):
    assert int(configure(spark).conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
