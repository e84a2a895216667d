"""Workforce analytics over categorised lines: per-employee views, intervals, rankings, trends.

Windows here are partitioned by an employee, an employee-day, a station or a
month, always over already aggregated rows, so no window partition holds raw
lines of a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .._util import HOURS_DECIMAL, exact, exact_sum, exact_sum_or_zero
from ..functions.text import sorted_join
from ..operators.intervals import overlap_seconds, split_by_hour
from ..operators.joins import join_on
from ..operators.rules import OVERTIME_CATEGORIES
from ..operators.runs import consecutive_day_runs, value_runs
from ..sources.tables import EMPLOYEE_DAY

WORKED, UNWORKED, TRAINING = "Worked Hours", "Unworked Hours", "Training Hours"


def _sum_where(cond, c="work_detail_hours"):
    return F.sum(F.when(cond, exact(c)))


def employee_daily_hours(lines: DataFrame) -> DataFrame:
    """Per employee-day: worked, unworked and training hours, total, lines and lines without hours."""
    zero = F.lit(0).cast(HOURS_DECIMAL)
    g = lines.groupBy(*EMPLOYEE_DAY).agg(
        F.coalesce(_sum_where(F.col("broad_cat") == WORKED), zero).alias("w"),
        F.coalesce(_sum_where(F.col("broad_cat") == UNWORKED), zero).alias("u"),
        F.coalesce(_sum_where(F.col("broad_cat") == TRAINING), zero).alias("t"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("work_detail_hours").isNull(), 1)).alias("null_hours_lines"))
    return g.select(*EMPLOYEE_DAY,
                    F.col("w").cast("double").alias("worked_hours"),
                    F.col("u").cast("double").alias("unworked_hours"),
                    F.col("t").cast("double").alias("training_hours"),
                    (F.col("w") + F.col("u") + F.col("t")).cast("double").alias("total_hours"),
                    "lines", "null_hours_lines")


def long_shift_alerts(lines: DataFrame, limit: float = 16.0) -> DataFrame:
    """Employee-days with worked hours above ``limit``, with the day's stations."""
    worked = _sum_where(F.col("broad_cat") == WORKED).cast("double")
    days = lines.groupBy(*EMPLOYEE_DAY).agg(worked.alias("worked_hours"), sorted_join("station").alias("stations"))
    return days.where(F.col("worked_hours") > limit)


def overlapping_detail_lines(lines: DataFrame) -> DataFrame:
    """Employee-days whose detail intervals overlap, with the minutes counted twice."""
    iv = lines.where(F.col("work_detail_start_time").isNotNull() & F.col("work_detail_end_time").isNotNull()
                     & (F.col("work_detail_end_time") > F.col("work_detail_start_time")))
    ov = overlap_seconds(iv, EMPLOYEE_DAY, "work_detail_start_time", "work_detail_end_time")
    return (ov.where(F.col("overlap_seconds") > 0)
            .select(*EMPLOYEE_DAY, "intervals",
                    F.floor(F.col("overlap_seconds") / 60).cast("bigint").alias("overlap_minutes")))


def detail_hours_mismatch(history: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """History lines whose recorded hours differ from their clock time by more than ``tolerance``."""
    secs = (F.unix_timestamp(F.col("work_detail_end_time").cast("timestamp")) -
            F.unix_timestamp(F.col("work_detail_start_time").cast("timestamp")))
    clock = (secs / F.lit(3600.0)).alias("clock_hours")
    x = history.where(F.col("work_detail_hours").isNotNull() & F.col("work_detail_start_time").isNotNull()
                      & F.col("work_detail_end_time").isNotNull()).withColumn("clock_hours", clock)
    return (x.where(F.abs(F.col("work_detail_hours") - F.col("clock_hours")) > tolerance)
            .select(*EMPLOYEE_DAY, "hour_type_name", "time_code_name", "work_detail_hours", "clock_hours"))


def _overtime_share(lines: DataFrame, keys) -> DataFrame:
    worked = lines.where(F.col("broad_cat") == WORKED)
    g = worked.groupBy(*keys).agg(
        F.sum(exact("work_detail_hours")).alias("w"),
        F.coalesce(_sum_where(F.col("as_task_bins").isin(*OVERTIME_CATEGORIES)), F.lit(0)).alias("o"))
    return g.select(*keys, F.col("w").cast("double").alias("worked_hours"),
                    F.col("o").cast("double").alias("overtime_hours"),
                    F.when(F.col("w") != 0, F.col("o").cast("double") / F.col("w").cast("double"))
                     .alias("overtime_share"))


def overtime_share_monthly(lines: DataFrame) -> DataFrame:
    """Share of worked hours paid as overtime per station, department and month."""
    return _overtime_share(lines, ["station", "department", "year_month"])


def station_overtime_rank(lines: DataFrame) -> DataFrame:
    """Stations ranked each month by overtime share (ties share a rank); null share, no rank."""
    share = _overtime_share(lines, ["year_month", "station"])
    w = Window.partitionBy("year_month").orderBy(F.col("overtime_share").desc_nulls_last())
    ranked = share.withColumn("rank", F.when(F.col("overtime_share").isNotNull(), F.rank().over(w)).cast("int"))
    return ranked.select("year_month", "station", "worked_hours", "overtime_hours", "overtime_share", "rank")


def employee_monthly_hours(lines: DataFrame) -> DataFrame:
    """Monthly hours, lines and distinct work dates per employee and category."""
    return lines.groupBy("employee_id", "year_month", "as_task_bins").agg(
        exact_sum("work_detail_hours").alias("hours"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("work_summary_work_date").alias("days"))


def paid_unpaid_hours(lines_with_codes: DataFrame) -> DataFrame:
    """Paid, unpaid and unknown hours per station and month."""
    pu = F.col("paid_unpaid")
    zero = F.lit(0).cast(HOURS_DECIMAL)
    g = lines_with_codes.groupBy("station", "year_month").agg(
        F.coalesce(_sum_where(pu == "paid"), zero).alias("p"),
        F.coalesce(_sum_where(pu == "unpaid"), zero).alias("u"),
        F.coalesce(_sum_where(pu.isNull()), zero).alias("k"))
    return g.select("station", "year_month", F.col("p").cast("double").alias("paid_hours"),
                    F.col("u").cast("double").alias("unpaid_hours"),
                    F.col("k").cast("double").alias("unknown_hours"))


def approx_distinct_employees(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct employees per station and month (HyperLogLog++ sketch, mergeable)."""
    return lines.groupBy("station", "year_month").agg(
        F.approx_count_distinct("employee_id", rsd).cast("double").alias("employees"))


def approx_shift_length_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily hours per employee-day at each station."""
    days = lines.groupBy("station", *EMPLOYEE_DAY).agg(exact_sum_or_zero("work_detail_hours").alias("h"))
    q = days.groupBy("station").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("h", [0.5, 0.9], accuracy).alias("q"))
    return q.select("station", "days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def audit_sample_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample of categorised lines.

    Each row is kept when a seeded hash of its line id and lookup matches
    falls under ``fraction``; ``line_id`` names the line's file and row, so the
    sample depends neither on shuffles nor on how the files are split.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "line_id", "station", "workgroup", "code_key", "as_task_bins",
                             "department"), F.lit(1 << 40))
    kept = lines.where(draw < F.lit(int(fraction * (1 << 40))))
    return kept.select(*EMPLOYEE_DAY, "station", "department", "as_task_bins", "work_detail_hours")


def departures_hours_regression(per_departure: DataFrame, min_obs: int = 3) -> DataFrame:
    """Per station, least-squares fit of worked hours on departures."""
    x, y = F.col("departures").cast("double"), F.col("worked_hours").cast("double")
    obs = per_departure.where(F.col("worked_hours").isNotNull() & F.col("departures").isNotNull())
    g = obs.groupBy("station").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"),
        F.covar_pop(x, y).alias("cxy"), F.avg(x).alias("mx"), F.avg(y).alias("my"))
    fit = g.where((F.col("n") >= min_obs) & (F.col("vx") > 0))
    slope = F.col("cxy") / F.col("vx")
    r2 = F.when(F.col("vy") > 0, (F.col("cxy") * F.col("cxy")) / (F.col("vx") * F.col("vy")))
    return fit.select("station", "n", (F.col("my") - slope * F.col("mx")).alias("intercept"),
                      slope.alias("slope"), r2.alias("r2"))


def monthly_hours_rollup(lines: DataFrame) -> DataFrame:
    """Monthly hours at four levels: category, broad category, station and all stations."""
    # The lines are summed once; only these sums are repeated for the levels above.
    cells = lines.groupBy("year_month", "station", "broad_cat", "as_task_bins").agg(
        F.sum(exact("work_detail_hours")).alias("hours"), F.count(F.lit(1)).alias("lines"))
    g = cells.rollup("year_month", "station", "broad_cat", "as_task_bins").agg(
        F.sum("hours").alias("h"), F.sum("lines").alias("lines"),
        F.grouping_id("year_month", "station", "broad_cat", "as_task_bins").alias("gid"))
    level = (F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2)
              .when(F.col("gid") == 3, 1).when(F.col("gid") == 7, 0))
    out = g.withColumn("level", level.cast("int")).where(F.col("level").isNotNull())
    return out.select("year_month", "level", "station", "broad_cat", "as_task_bins",
                      F.col("h").cast("double").alias("hours"), "lines")


def top_overtime_employees(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` employees with the most overtime hours at each station."""
    ot = (lines.where(F.col("as_task_bins").isin(*OVERTIME_CATEGORIES))
          .groupBy("station", "employee_id").agg(F.sum(exact("work_detail_hours")).alias("h")))
    w = Window.partitionBy("station").orderBy(F.col("h").desc_nulls_last(),
                                              F.col("employee_id").asc_nulls_last())
    ranked = ot.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k)
    return ranked.select("station", "position", "employee_id", F.col("h").cast("double").alias("overtime_hours"))


def rolling_sick_rate(lines: DataFrame, days: int = 28) -> DataFrame:
    """Per station and day, the share of the last ``days`` calendar days' hours taken as sick leave."""
    daily = lines.groupBy("station", "work_summary_work_date").agg(
        F.coalesce(F.sum(exact("work_detail_hours")), F.lit(0).cast(HOURS_DECIMAL)).alias("t"),
        F.coalesce(_sum_where(F.col("as_task_bins") == "Sick Leave"), F.lit(0).cast(HOURS_DECIMAL)).alias("s"))
    daynum = F.datediff(F.col("work_summary_work_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("station").orderBy(daynum).rangeBetween(-(days - 1), 0)
    rolled = daily.select("station", "work_summary_work_date",
                          F.sum("s").over(w).alias("s28"), F.sum("t").over(w).alias("t28"))
    return rolled.select("station", "work_summary_work_date",
                         F.col("s28").cast("double").alias("sick_28"),
                         F.col("t28").cast("double").alias("total_28"),
                         F.when(F.col("t28") != 0, F.col("s28").cast("double") / F.col("t28").cast("double"))
                          .alias("sick_rate"))


def year_over_year_hours(lines: DataFrame) -> DataFrame:
    """Monthly hours per cell beside the same month a year earlier."""
    keys = ["station", "department", "as_task_bins"]
    monthly = lines.groupBy(*keys, "year_month").agg(F.sum(exact("work_detail_hours")).alias("h"))
    prior = monthly.select(*keys, F.date_format(F.add_months(F.to_date(F.concat("year_month", F.lit("-01"))), 12),
                                                "yyyy-MM").alias("year_month"), F.col("h").alias("p"))
    both = join_on(monthly, prior, keys + ["year_month"], "left")
    return both.select(*keys, "year_month", F.col("h").cast("double").alias("hours"),
                       F.col("p").cast("double").alias("prior_hours"),
                       F.when(F.col("p") != 0, (F.col("h") - F.col("p")).cast("double") / F.col("p").cast("double"))
                        .alias("change_pct"))


def _worked_intervals(lines: DataFrame) -> DataFrame:
    return lines.where((F.col("broad_cat") == WORKED) & F.col("work_detail_start_time").isNotNull()
                       & F.col("work_detail_end_time").isNotNull()
                       & (F.col("work_detail_end_time") > F.col("work_detail_start_time")))


def hours_on_duty_by_hour(lines: DataFrame) -> DataFrame:
    """Staff-hours on duty per station, calendar date and clock hour."""
    parts = split_by_hour(_worked_intervals(lines), "work_detail_start_time", "work_detail_end_time",
                          ["station"])
    g = parts.groupBy("station", "calendar_date", "hour").agg(F.sum("seconds").alias("s"))
    return (g.where(F.col("s") > 0)
            .select("station", "calendar_date", F.col("hour").cast("int").alias("hour"),
                    (F.col("s") / F.lit(3600.0)).alias("staff_hours")))


def headcount_on_duty(lines: DataFrame) -> DataFrame:
    """Distinct employees on duty per station, calendar date and clock hour."""
    parts = split_by_hour(_worked_intervals(lines), "work_detail_start_time", "work_detail_end_time",
                          ["station", "employee_id"])
    on = parts.where((F.col("seconds") > 0) & F.col("employee_id").isNotNull())
    g = on.groupBy("station", "calendar_date", "hour").agg(F.countDistinct("employee_id").alias("headcount"))
    return g.select("station", "calendar_date", F.col("hour").cast("int").alias("hour"), "headcount")


def consecutive_work_days(lines: DataFrame) -> DataFrame:
    """Per employee, the longest run of consecutive worked calendar days and where it lies."""
    days = (employee_daily_hours(lines).where((F.col("worked_hours") > 0) & F.col("employee_id").isNotNull())
            .select("employee_id", "work_summary_work_date"))
    runs = consecutive_day_runs(days, ["employee_id"], "work_summary_work_date")
    spans = runs.groupBy("employee_id", "run_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("work_summary_work_date").alias("s"),
        F.max("work_summary_work_date").alias("e"))
    best = spans.groupBy("employee_id").agg(
        F.max_by(F.struct("n", "s", "e"), F.struct(F.col("n"), F.datediff(F.lit("9999-12-31").cast("date"),
                                                                          F.col("s")))).alias("b"))
    return best.select("employee_id", F.col("b.n").cast("int").alias("longest_run"),
                       F.col("b.s").alias("run_start"), F.col("b.e").alias("run_end"))


def absence_streaks(lines: DataFrame) -> DataFrame:
    """Runs of consecutive calendar days with sick leave, per employee."""
    sick = (lines.where((F.col("as_task_bins") == "Sick Leave") & F.col("employee_id").isNotNull())
            .groupBy("employee_id", "work_summary_work_date")
            .agg(F.sum(exact("work_detail_hours")).alias("h")))
    runs = consecutive_day_runs(sick, ["employee_id"], "work_summary_work_date")
    return runs.groupBy("employee_id", "run_id").agg(
        F.min("work_summary_work_date").alias("streak_start"),
        F.max("work_summary_work_date").alias("streak_end"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("h").cast("double").alias("sick_hours")).drop("run_id")


def employee_department_history(history: DataFrame) -> DataFrame:
    """Periods of consecutive (date, cost centre) pairs with the same cost centre, per employee."""
    pairs = history.select("employee_id", "work_summary_work_date", "dept").distinct()
    order = [F.col("work_summary_work_date").asc(), F.col("dept").asc_nulls_last()]
    runs = value_runs(pairs, ["employee_id"], order, "dept")
    return runs.groupBy("employee_id", "dept", "run_id").agg(
        F.min("work_summary_work_date").alias("first_date"),
        F.max("work_summary_work_date").alias("last_date"),
        F.count(F.lit(1)).alias("dates")).drop("run_id")


def overtime_spikes(overtime_daily: DataFrame, weeks: int = 8, min_history: int = 4,
                    sigmas: float = 3.0) -> DataFrame:
    """Station-days whose overtime exceeds the mean plus ``sigmas`` sample deviations of the same weekday.

    Each station-day is copied forward to the ``weeks`` same-weekday dates
    it is history for, then joined on (station, date): an equi-join with
    ``weeks`` copies per row, not a self-join of every pair.
    """
    ot = overtime_daily.groupBy("station", "work_summary_work_date").agg(F.sum("actual_hours").alias("ot"))
    lags = F.explode(F.sequence(F.lit(1), F.lit(weeks)))
    fwd = (ot.where(F.col("ot").isNotNull())
           .select("station", F.col("work_summary_work_date").alias("__d"), "ot", lags.alias("k"))
           .select("station", F.date_add(F.col("__d"), F.col("k") * 7).alias("work_summary_work_date"),
                   F.col("ot").alias("past")))
    base = fwd.groupBy("station", "work_summary_work_date").agg(
        F.count(F.lit(1)).alias("n"), F.avg("past").alias("baseline_mean"),
        F.stddev_samp("past").alias("baseline_sd"))
    both = join_on(ot, base, ["station", "work_summary_work_date"], "inner", null_safe=False)
    flagged = both.where((F.col("n") >= min_history) &
                         (F.col("ot") > F.col("baseline_mean") + sigmas * F.col("baseline_sd")))
    return flagged.select("station", "work_summary_work_date", F.col("ot").alias("ot_hours"),
                          "baseline_mean", "baseline_sd")
