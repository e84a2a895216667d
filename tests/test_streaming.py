"""Streaming jobs: several batches, any arrival order and a restart give the batch result."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from table_comparison import assert_same_rows, data_dir, rows_of_spark
from shiftledger.plans import flights, history, jobs
from shiftledger.sources import archive
from shiftledger.sources.published import PublishedTable
from shiftledger.sources.tables import HISTORY_COLUMNS, Tables
from shiftledger.streaming import arrivals
from shiftledger.streaming import departures as dep_stream
from shiftledger.streaming import history as hist_stream


def _split_by_file(raw, folder: str, order: str):
    """Write each extract file's lines as its own Parquet folder; return the folders in landing order."""
    paths = [r[0] for r in raw.select("file_path").distinct().collect()]
    dated = sorted(paths)
    if order == "newest_first":
        dated = dated[::-1]
    out = []
    for i, p in enumerate(dated):
        target = os.path.join(folder, f"batch_{i:04d}")
        out.append((target, raw.where(F.col("file_path") == p)))
    return out


@pytest.fixture(scope="module")
def small(spark):
    t = Tables(spark, data_dir("sf0.001"))
    raw = t.hours_snapshots()
    # Keep the test quick: the files of one month, plus the base history.
    month = raw.where(F.col("file_path").contains("/2025/03/"))
    return t, month


def _landing(spark, parts, source, upto):
    for target, df in parts[:upto]:
        dest = os.path.join(source, os.path.basename(target))
        if not os.path.exists(dest):
            # Two part files, so that one extract's lines can land in different batches.
            df.repartition(2).write.parquet(dest)


@pytest.mark.parametrize("order", ["oldest_first", "newest_first"])
def test_history_stream_equals_full_merge_after_restart(spark, small, order):
    t, month = small
    scratch = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(scratch, "landing")
    os.makedirs(source)
    parts = _split_by_file(month, scratch, order)
    state, ck = os.path.join(scratch, "state"), os.path.join(scratch, "ck")
    half = len(parts) // 2
    _landing(spark, parts, source, half)
    q = hist_stream.start_history_stream(spark, source, t.hours_history(), state, ck, max_files=5)
    q.awaitTermination()
    # A stop, more files landing, and a restart from the same checkpoint.
    _landing(spark, parts, source, len(parts))
    q = hist_stream.start_history_stream(spark, source, t.hours_history(), state, ck, max_files=5)
    q.awaitTermination()
    got = hist_stream.history_table(spark, state)
    want = history.merge_all_snapshots(t.hours_history(), month)
    assert_same_rows(rows_of_spark(got, HISTORY_COLUMNS), rows_of_spark(want, HISTORY_COLUMNS))


def test_replayed_batch_changes_nothing(spark, small):
    t, month = small
    scratch = tempfile.mkdtemp(prefix="stream-replay-")
    state = os.path.join(scratch, "state")
    hist_stream.ensure_state(spark, state, t.hours_history())
    hist_stream.apply_batch(spark, month, 0, state)
    once = rows_of_spark(hist_stream.history_table(spark, state), HISTORY_COLUMNS)
    hist_stream.apply_batch(spark, month, 0, state)
    twice = rows_of_spark(hist_stream.history_table(spark, state), HISTORY_COLUMNS)
    assert_same_rows(twice, once)


def test_stop_before_the_pointer_changes_loses_and_doubles_nothing(spark, small, tmp_path, monkeypatch):
    t, month = small
    state, whole = str(tmp_path / "state"), str(tmp_path / "whole")
    for path in (state, whole):
        hist_stream.ensure_state(spark, path, t.hours_history())
    hist_stream.apply_batch(spark, month, 0, whole)
    before = rows_of_spark(hist_stream.history_table(spark, state), HISTORY_COLUMNS)
    with monkeypatch.context() as stopped:
        def stop(*_):
            raise KeyboardInterrupt
        stopped.setattr(PublishedTable, "_point_to", stop)
        with pytest.raises(KeyboardInterrupt):
            hist_stream.apply_batch(spark, month, 0, state)
    assert_same_rows(rows_of_spark(hist_stream.history_table(spark, state), HISTORY_COLUMNS), before)
    hist_stream.apply_batch(spark, month, 0, state)
    assert_same_rows(rows_of_spark(hist_stream.history_table(spark, state), HISTORY_COLUMNS),
                     rows_of_spark(hist_stream.history_table(spark, whole), HISTORY_COLUMNS))


def test_departures_stream_counts_each_leg_once(spark):
    t = Tables(spark, data_dir("sf0.001"))
    fl = t.flight_history()
    scratch = tempfile.mkdtemp(prefix="stream-dep-")
    source = os.path.join(scratch, "landing")
    # Crew rows of one leg land in different batches: split the rows by crew id parity.
    fl.where(F.pmod("crew_id", F.lit(2)) == 0).write.parquet(os.path.join(source, "a"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    q = dep_stream.start_departures_stream(spark, source, t.stations(), out, ck, max_files=1)
    q.awaitTermination()
    fl.where(F.pmod("crew_id", F.lit(2)) == 1).write.parquet(os.path.join(source, "b"))
    q = dep_stream.start_departures_stream(spark, source, t.stations(), out, ck, max_files=1)
    q.awaitTermination()
    cols = ["work_summary_work_date", "station", "dep_flights_per_day"]
    got = rows_of_spark(PublishedTable(spark, out).read(), cols)
    want = rows_of_spark(flights.daily_departures(fl, t.stations()), cols)
    assert_same_rows(got, want)


def test_streaming_daily_hours_job_matches_batch(spark):
    d = data_dir("sf0.001")
    got = jobs.streaming_daily_hours(spark, d)
    t = Tables(spark, d)
    merged = history.merge_all_snapshots(t.hours_history(), t.hours_snapshots())
    from shiftledger.plans import categorize, reports
    want = reports.daily_hours(categorize.categorize_lines(merged, t.pay_codes(), t.hour_categories(),
                                                           t.stations()))
    cols = want.columns
    assert_same_rows(rows_of_spark(got, cols), rows_of_spark(want, cols))


def test_streams_read_a_table_of_many_part_files(spark, tmp_path):
    """A table stored as a folder gives the same results as one file."""
    d = data_dir("sf0.001")
    t = Tables(spark, d)
    for name in ("hours_history", "stations", "pay_codes", "hour_categories"):
        t.read(name).write.parquet(f"{tmp_path}/{name}.parquet")
    for name in ("hours_snapshots", "flight_history"):
        t.read(name).repartition(5).write.parquet(f"{tmp_path}/{name}.parquet")
    for job, table in ((jobs.streaming_history_merge, jobs.merge_all_snapshots), (jobs.streaming_departures, jobs.daily_departures)):
        want = table(spark, d)
        assert_same_rows(rows_of_spark(job(spark, str(tmp_path)), want.columns), rows_of_spark(want, want.columns))


def test_arrivals_count_the_first_eligible_file_however_it_writes_the_date(spark, tmp_path):
    lines = [("b_20250103.csv", 1, "Jan  2 2025 12:00AM"), ("a_20250104.csv", 1, "01/02/2025 0:00"), ("EOM Archive/c_20250105.csv", 1, "01/02/2025 0:00"),
             ("a_20250104.csv", 2, "soon"), ("a_20250104.csv", None, "01/02/2025 0:00"), ("never_20250106.csv", 3, "01/02/2025 0:00")]
    raw = spark.createDataFrame(lines, "file_path string, employee_id long, work_summary_work_date string")
    landed = spark.createDataFrame([("b_20250103.csv", dt.datetime(2025, 1, 5)), ("a_20250104.csv", dt.datetime(2025, 1, 4)), ("EOM Archive/c_20250105.csv", dt.datetime(2025, 1, 3))],
                                   "file_path string, known_at timestamp_ntz")
    state = PublishedTable(spark, str(tmp_path / "state"))
    arrivals.apply_arrivals(raw, landed, state)
    assert [tuple(r) for r in state.read().collect()] == [(1, dt.date(2025, 1, 2), "2025-01", dt.datetime(2025, 1, 4))]


def test_file_dates_are_worked_out_per_file(spark):
    paths = ["a_20250103.csv", "a_20250103.csv", "a_20250231.csv", "a.csv", "x/2022/a_20250103.csv"]
    dated = archive.with_file_dates(spark.createDataFrame([(p, n) for n, p in enumerate(paths)], "file_path string, n int"))
    assert sorted((r.n, r.file_date) for r in dated.collect()) == [(0, dt.date(2025, 1, 3)), (1, dt.date(2025, 1, 3))]
