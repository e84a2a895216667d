"""Properties: rerunning a refresh adds nothing, the replay equals the run-by-run loop, estimates hold."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from table_comparison import assert_same_rows, data_dir, rows_of_spark
from shiftledger.plans import analytics, history, jobs, model, reports
from shiftledger.sources.archive import file_date
from shiftledger.sources.tables import HISTORY_COLUMNS, Tables


def test_refresh_is_idempotent(spark):
    t = Tables(spark, data_dir("sf0.001"))
    once = history.refresh_history(t.hours_history(), t.hours_snapshots()).cache()
    twice = history.refresh_history(once, t.hours_snapshots())
    assert_same_rows(rows_of_spark(twice, HISTORY_COLUMNS), rows_of_spark(once, HISTORY_COLUMNS))


def test_replay_equals_run_by_run_loop(spark):
    t = Tables(spark, data_dir("sf0.001"))
    raw, base = t.hours_snapshots(), t.hours_history()
    first, last = dt.date(2025, 5, 28), dt.date(2025, 6, 3)
    counts, final = history.replay_runs(spark, base, raw, first, last)
    got = {r["run_date"]: (r["rows"], r["employee_days"], r["added_days"]) for r in counts.collect()}
    h = base
    prev_days = base.select("employee_id", "work_summary_work_date").distinct().count()
    day = first
    while day <= last:
        h = history.refresh_history(h, raw.where(file_date("file_path") <= F.lit(day))).checkpoint()
        days = h.select("employee_id", "work_summary_work_date").distinct().count()
        assert got[day] == (h.count(), days, days - prev_days), day
        prev_days = days
        day += dt.timedelta(days=1)
    assert_same_rows(rows_of_spark(final, HISTORY_COLUMNS), rows_of_spark(h, HISTORY_COLUMNS))


@pytest.fixture(scope="module")
def lines(spark):
    return jobs.categorize_lines(spark, data_dir("sf0.01")).cache()


def test_approximate_distinct_within_five_percent(spark, lines):
    approx = analytics.approx_distinct_employees(lines)
    exact = lines.groupBy("station", "year_month").agg(F.countDistinct("employee_id").alias("n"))
    for r in approx.join(exact, ["station", "year_month"]).collect():
        assert abs(r["employees"] - r["n"]) <= 0.05 * r["n"]


def test_approximate_quantiles_within_rank_error(spark, lines):
    q = {r["station"]: r for r in analytics.approx_shift_length_quantiles(lines).collect()}
    per_day = (lines.groupBy("station", "employee_id", "work_summary_work_date")
               .agg(F.coalesce(F.sum("work_detail_hours"), F.lit(0.0)).alias("h")))
    values = {}
    for r in per_day.collect():
        values.setdefault(r["station"], []).append(r["h"])
    for station, vals in values.items():
        vals.sort()
        n = len(vals)
        assert q[station]["days"] == n
        for qq, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(qq * n)
            ok = [v for i, v in enumerate(vals, start=1) if abs(i - target) <= 0.01 * n + 1]
            assert any(math.isclose(q[station][col], v, abs_tol=1e-6) for v in ok), (station, col)


def test_sample_is_reproducible_and_sized(spark):
    d = data_dir("sf0.01")
    a = jobs.audit_sample_lines(spark, d)
    b = jobs.audit_sample_lines(spark, d)
    cols = a.columns
    assert_same_rows(rows_of_spark(a, cols), rows_of_spark(b, cols))
    n = {r["station"]: r["count"] for r in jobs.categorize_lines(spark, d).groupBy("station").count().collect()}
    k = {r["station"]: r["count"] for r in a.groupBy("station").count().collect()}
    for station, total in n.items():
        assert abs(k.get(station, 0) - total * 0.01) <= 4 * math.sqrt(total * 0.01) + 1


def test_model_beats_same_weekday_baseline(spark, lines):
    day = reports.daily_hours(lines)
    key = ["station", "department", "as_task_bins"]
    pred = model.predict_next_month(day, dt.date(2025, 2, 28), dt.date(2025, 3, 1), dt.date(2025, 3, 31))
    actual = (day.groupBy(*key, "work_summary_work_date")
              .agg(F.sum(F.coalesce("actual_hours", F.lit(0))).alias("y")))
    scored = pred.join(actual, key + ["work_summary_work_date"], "left").fillna(0, ["y"])
    lags = pred.select(*key, "work_summary_work_date",
                       F.explode(F.array(*[F.lit(k) for k in (7, 14, 21, 28)])).alias("k"))
    lags = lags.withColumn("d", F.date_sub("work_summary_work_date", F.col("k")))
    past = lags.join(actual.withColumnRenamed("work_summary_work_date", "d"), key + ["d"], "left").fillna(0, ["y"])
    base = past.groupBy(*key, "work_summary_work_date").agg(F.avg("y").alias("b"))
    r = scored.join(base, key + ["work_summary_work_date"]).agg(
        F.sum(F.abs(F.col("predicted_hours") - F.col("y"))).alias("m"),
        F.sum(F.abs(F.col("b") - F.col("y"))).alias("b")).collect()[0]
    assert r["m"] <= r["b"]
    assert pred.where(F.col("predicted_hours") < 0).count() == 0
