"""Jobs that deliver tables: earlier results stay readable, and reruns replace only their own output."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from table_comparison import data_dir

from shiftledger.plans import jobs
from shiftledger.session import table_path
from shiftledger.sources.published import PublishedTable


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_a_result_stays_readable_after_other_jobs(spark, folder):
    first = jobs.refresh_history(spark, folder)
    rows = first.count()
    assert jobs.vanished_days(spark, folder).count() > 0
    assert jobs.refresh_history(spark, folder).count() == rows == first.count()


def test_each_station_gets_one_file_with_its_part_of_the_report(spark, folder):
    written = {r.station: r.rows for r in jobs.export_reports_by_station(spark, folder).collect()}
    report = jobs.daily_report(spark, folder)
    assert written == {r.station: r["count"] for r in report.groupBy("station").count().collect()}
    table = PublishedTable(spark, table_path(spark, "report_by_station", folder, jobs.DEFAULT_AS_OF))
    files = table.read().groupBy("station").agg(F.count_distinct("_metadata.file_path").alias("files"))
    assert {r.files for r in files.collect()} == {1}


def test_a_rerun_replaces_only_the_copy_of_its_date(spark, folder):
    first, second = dt.date(2025, 6, 1), dt.date(2025, 6, 2)
    for day in (first, second, first):
        (row,) = jobs.history_snapshot_write(spark, folder, run_date=day).collect()
        assert row.run_date == day
    copies = PublishedTable(spark, table_path(spark, "history_by_run_date", folder)).read().groupBy("run_date").count()
    assert {tuple(r) for r in copies.collect()} >= {(first, row.rows), (second, row.rows)}


def test_lost_forecasts_are_those_of_days_without_hours(spark, folder):
    """Each lost cell shows 0 in the report, has a forecast for its month, and no hours of any line."""
    lost = jobs.lost_forecast_cells(spark, folder)
    key = ["work_summary_work_date", "station", "department", "as_task_bins"]
    assert lost.count() == lost.select(*key).distinct().count() > 0
    shown = jobs.daily_report(spark, folder).join(lost, key, "left_semi").select("actual_hours", "forecast_hours").distinct()
    assert {tuple(r) for r in shown.collect()} == {(0, 0)}


def test_versions_of_the_archive_read_back(spark, folder):
    versions = jobs.history_versions(spark, folder)
    on = dt.date(2025, 4, 1)
    current = versions.where((F.col("valid_from") <= F.lit(on)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(on))))
    assert jobs.history_known_on(spark, folder, on).count() == current.agg(F.sum("lines")).first()[0] > 0
