"""Runnable jobs: each takes a session and the folder of input tables and returns a DataFrame.

A job reads ``<data_dir>/<table>.parquet``, composes the plans of this
package, writes a table where the job's output is a deliverable (merged
histories, exported reports, quarantine), and returns the result.  Written
tables go under the session's output folder (see ``shiftledger.session``)
at a path fixed by the job and its inputs. A rerun publishes a new state there;
results read from an earlier one stay readable (see ``sources.published``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import to_date, trailing_months_bounds
from ..functions.text import trim_ws
from ..session import checkpoint_dir, configure, materialize, table_path
from ..streaming import arrivals as arrivals_stream
from ..streaming import departures as departures_stream
from ..streaming import history as history_stream
from ..sources.archive import DEFAULT_NEWEST, file_date, manifest, newest_files
from ..sources.files import read_table, write_planning_file
from ..sources.published import PublishedTable
from ..sources.tables import HISTORY_COLUMNS, Tables
from . import analytics, audit, categorize, flights, forecast, history, model, planning, reports, rest, timecards, versions

DEFAULT_AS_OF = dt.date(2025, 6, 15)
REPLAY_FIRST = dt.date(2025, 5, 1)
REPLAY_LAST = dt.date(2025, 7, 1)


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    configure(spark)
    return Tables(spark, data_dir)


def _published(spark: SparkSession, df: DataFrame, name: str, *identity, column: str | None = None) -> DataFrame:
    """``df`` as the new state of the job's table, in parts by ``column`` if it is given, read back."""
    return PublishedTable(spark, table_path(spark, name, *identity)).replace(df, column)


# ---------------------------------------------------------------- timecards


def clean_timecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed timecard lines for every raw line of the extract archive."""
    t = _tables(spark, data_dir)
    return timecards.clean_timecards(t.hours_snapshots())


def snapshot_manifest(spark: SparkSession, data_dir: str, n: int = DEFAULT_NEWEST) -> DataFrame:
    """The archive's files with their dates, exclusions, ranks and the newest-n selection."""
    t = _tables(spark, data_dir)
    return manifest(t.hours_snapshots().select("file_path"), n)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable extract lines with their reason, in a quarantine table; the good lines go to a clean table beside it."""
    t = _tables(spark, data_dir)
    good, bad = timecards.quarantine(t.hours_snapshots(), t.pay_codes())
    _published(spark, good, "accepted_lines", data_dir)
    return _published(spark, bad, "quarantine", data_dir)


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines arriving more than ten days after their work date."""
    t = _tables(spark, data_dir)
    return timecards.late_lines(timecards.eligible_lines(t.hours_snapshots()))


def duplicate_lines_in_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines repeated within one extract file, with their copies."""
    t = _tables(spark, data_dir)
    return timecards.duplicate_lines(t.hours_snapshots())


def snapshot_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee-days whose totals differ between extract files."""
    t = _tables(spark, data_dir)
    return timecards.snapshot_corrections(timecards.eligible_lines(t.hours_snapshots()))


def new_employee_days(spark: SparkSession, data_dir: str, n: int = DEFAULT_NEWEST) -> DataFrame:
    """Employee-days of each selected file that the base history lacks."""
    t = _tables(spark, data_dir)
    raw = t.hours_snapshots()
    lines = timecards.clean_timecards(raw.where(F.col("file_path").isin(newest_files(raw, n))))
    return timecards.new_employee_days(lines, t.hours_history())


# ---------------------------------------------------------------- history


def refreshed_history(spark: SparkSession, data_dir: str, n: int = DEFAULT_NEWEST) -> DataFrame:
    """The base history refreshed from the newest ``n`` files, for jobs that only read it.

    Only the added lines are written; the base is read where it lies.
    """
    t = _tables(spark, data_dir)
    base = t.hours_history()
    added = materialize(history.added_lines(base, history.newest_lines(t.hours_snapshots(), n)))
    return base.select(*HISTORY_COLUMNS).unionByName(added)


def refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newest 45 daily extract files into the base history, written as a new table."""
    t = _tables(spark, data_dir)
    merged = history.refresh_history(t.hours_history(), t.hours_snapshots(), DEFAULT_NEWEST)
    return _published(spark, merged, "refreshed_history", data_dir)


def merge_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history from the base and every eligible dated extract file."""
    t = _tables(spark, data_dir)
    merged = history.merge_all_snapshots(t.hours_history(), t.hours_snapshots())
    return _published(spark, merged, "merged_history", data_dir)


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History from the month-end extracts, written in work-date order."""
    t = _tables(spark, data_dir)
    written = _published(spark, history.backfill_history(t.hours_snapshots()), "backfilled_history", data_dir)
    # Reading files back may pack them in another order; the result is delivered sorted.
    return written.orderBy(F.col("work_summary_work_date").asc_nulls_last(), F.col("employee_id").asc_nulls_last())


def vanished_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee-days in eligible files that a 45-file refresh leaves out."""
    t = _tables(spark, data_dir)
    refreshed = refreshed_history(spark, data_dir)
    return history.vanished_days(t.hours_snapshots(), refreshed)


def history_snapshot_write(spark: SparkSession, data_dir: str, run_date=DEFAULT_AS_OF) -> DataFrame:
    """Store the refreshed history as the partition of ``run_date``; return its row count."""
    run = to_date(run_date)
    refreshed = refreshed_history(spark, data_dir)
    copies = PublishedTable(spark, table_path(spark, "history_by_run_date", data_dir))
    copy = copies.replace_parts(refreshed.withColumn("run_date", F.lit(run)), "run_date")
    return copy.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows"))


def daily_run_replay(spark: SparkSession, data_dir: str, first=REPLAY_FIRST, last=REPLAY_LAST) -> DataFrame:
    """Counts of the history after each daily run, each run building on the previous one."""
    t = _tables(spark, data_dir)
    counts, final = history.replay_runs(spark, t.hours_history(), t.hours_snapshots(),
                                        to_date(first), to_date(last))
    _published(spark, final, "replayed_history", data_dir, first, last)
    return counts


def refresh_from_extract_folder(spark: SparkSession, root: str, base: DataFrame, n: int = DEFAULT_NEWEST) -> DataFrame:
    """Merge the newest extract CSVs below ``root`` into ``base``, written as a new table; the base stays as it is."""
    configure(spark)
    return _published(spark, history.refresh_from_archive(spark, base, root, n), "history_from_folder", root)


def _dated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.dated_days(timecards.eligible_lines(_tables(spark, data_dir).hours_snapshots()))


def history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each employee-day that the extracts reported; the versions' lines go to a table beside it."""
    lines = _dated_days(spark, data_dir)
    found = materialize(versions.history_versions(lines))
    _published(spark, versions.version_lines(lines, found), "version_lines", data_dir)
    return found.drop("file_path")


def history_known_on(spark: SparkSession, data_dir: str, date) -> DataFrame:
    """The timecards as the extracts up to ``date`` reported them, from the table that ``history_versions`` writes."""
    return versions.known_on(PublishedTable(spark, table_path(spark, "version_lines", data_dir)).read(), to_date(date))


def late_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the hours that extracts changed after it closed."""
    return versions.late_correction_impact(_dated_days(spark, data_dir))


# ---------------------------------------------------------------- categorising


def _lines(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    t = _tables(spark, data_dir)
    return categorize.categorize_lines(t.hours_history(), t.pay_codes(), t.hour_categories(), t.stations(),
                                       keep=keep)


def _report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    refreshed = refreshed_history(spark, data_dir)
    return categorize.categorize_lines(refreshed, t.pay_codes(), t.hour_categories(), t.stations())


def categorize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """History lines with category, station, workgroup and department."""
    return _lines(spark, data_dir)


def uncategorized_pay_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay-code pairs on history lines that reach no category."""
    t = _tables(spark, data_dir)
    return categorize.uncategorized_pay_codes(t.hours_history(), t.pay_codes(), t.hour_categories())


def unmapped_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost centres on history lines without a station."""
    t = _tables(spark, data_dir)
    return categorize.unmapped_departments(t.hours_history(), t.stations())


def job_title_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The department every job title gets, with its line count."""
    t = _tables(spark, data_dir)
    return categorize.job_title_departments(t.hours_history(), t.hours_snapshots())


def pay_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crosswalk entries that collide once normalised, or map to no category."""
    t = _tables(spark, data_dir)
    return categorize.pay_code_conflicts(t.pay_codes(), t.hour_categories())


def station_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost centres listed more than once in the station lookup."""
    t = _tables(spark, data_dir)
    return categorize.station_lookup_conflicts(t.stations())


def paid_unpaid_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid, unpaid and unknown hours per station and month."""
    t = _tables(spark, data_dir)
    lines = t.hours_history().select("work_detail_hours", "year_month", "dept", "hour_type_name",
                                     "time_code_name")
    coded = categorize.with_pay_codes(lines, t.pay_codes(), "left")
    placed = categorize.with_stations(coded, t.stations(), "inner")
    return analytics.paid_unpaid_hours(placed)


def load_pay_crosswalk(spark: SparkSession, path: str) -> DataFrame:
    """The pay-code master file as two written tables, and each pay code with its category."""
    configure(spark)
    codes, categories = categorize.split_crosswalk(read_table(spark, path))
    return categorize.coded_categories(_published(spark, codes, "pay_codes", path), _published(spark, categories, "hour_categories", path))


# ---------------------------------------------------------------- forecasts


def forecast_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hours forecast as one row per cell."""
    return forecast.forecast_long(_tables(spark, data_dir).hours_forecast())


def forecast_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast cells the daily forecast ignores, with why."""
    return forecast.forecast_cell_audit(forecast.forecast_long(_tables(spark, data_dir).hours_forecast()))


def forecast_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast keys repeated across rows."""
    return forecast.forecast_duplicate_rows(_tables(spark, data_dir).hours_forecast())


def overtime_forecast_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overtime forecast as Total Overtime rows per job and month."""
    return forecast.overtime_forecast_monthly(_tables(spark, data_dir).overtime_forecast())


def _daily_forecast(t: Tables) -> DataFrame:
    return forecast.daily_forecast(t.hours_forecast(), t.overtime_forecast())


def daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily forecast hours per station, department, month and category."""
    return _daily_forecast(_tables(spark, data_dir))


def daily_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily budgeted hours per station, department, month and category."""
    return forecast.daily_budget(_tables(spark, data_dir).budget_plan())


def budget_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily forecast against daily budget for keys in either."""
    t = _tables(spark, data_dir)
    return forecast.budget_vs_forecast(_daily_forecast(t), forecast.daily_budget(t.budget_plan()))


def forecast_file_draft(spark: SparkSession, data_dir: str, first_month=dt.date(2025, 4, 1)) -> DataFrame:
    """Next year's hours forecast drafted from last year's hours, written as a planning file and read from it."""
    draft = planning.forecast_draft(_lines(spark, data_dir), to_date(first_month))
    path = write_planning_file(draft, table_path(spark, "forecast_draft", data_dir, first_month))
    return read_table(spark, path, draft.schema)


def overtime_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly overtime forecast against actual Total Overtime hours."""
    t = _tables(spark, data_dir)
    actual = reports.total_overtime_daily(reports.daily_hours(_lines(spark, data_dir)))
    return planning.overtime_forecast_accuracy(forecast.overtime_forecast_monthly(t.overtime_forecast()), actual, t.hours_history())


def month_end_projection(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hours to the end of the running month against its budget."""
    t = _tables(spark, data_dir)
    day = _report_day_hours(spark, data_dir)
    both = day.unionByName(reports.total_overtime_daily(day))
    return planning.month_end_projection(both, _daily_forecast(t), forecast.monthly_budget(t.budget_plan()), to_date(as_of))


def budget_variance_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What headcount and what hours per head explain of the gap to the budget."""
    t = _tables(spark, data_dir)
    return planning.budget_variance_drivers(t.budget_plan(), _lines(spark, data_dir), t.hours_history())


def forecast_method_backtest(spark: SparkSession, data_dir: str, first: str = "2024-01", last: str = "2025-03") -> DataFrame:
    """The planners' monthly forecast against repeating last year's month or the month before."""
    t = _tables(spark, data_dir)
    lines = categorize.categorize_lines(t.hours_2023().unionByName(t.hours_history()), t.pay_codes(), t.hour_categories(), t.stations())
    return planning.forecast_method_backtest(lines, forecast.monthly_forecast(t.hours_forecast(), t.overtime_forecast()), first, last)


# ---------------------------------------------------------------- flights


def unique_flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flight leg with crew and captain rows."""
    return flights.unique_flight_legs(_tables(spark, data_dir).flight_history())


def _departures(t: Tables) -> DataFrame:
    return flights.daily_departures(t.flight_history(), t.stations())


def daily_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct captain-flown legs per day and reported station."""
    return _departures(_tables(spark, data_dir))


def _departures_and_work_dates(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dt.date | None, dt.date | None]:
    """Departures per station and clock hour, with the first and last date that has timecards."""
    t = _tables(spark, data_dir)
    span = _lines(spark, data_dir).agg(F.min("work_summary_work_date"), F.max("work_summary_work_date")).first()
    return planning.departures_by_hour(t.flight_history(), t.stations()), *span


def staffing_gap_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff on duty against the departures of the same clock hour."""
    return planning.staffing_gap_by_hour(headcount_on_duty(spark, data_dir), *_departures_and_work_dates(spark, data_dir))


def schedule_shift_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shifts that the flights scheduled after the last timecards need."""
    departures, first, last = _departures_and_work_dates(spark, data_dir)
    return planning.shift_plan(planning.staffing_gap_by_hour(headcount_on_duty(spark, data_dir), departures, first, last), departures, last)


# ---------------------------------------------------------------- reports


def daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual hours per date, category, station and department."""
    return reports.daily_hours(_lines(spark, data_dir))


def total_overtime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily Total Overtime from the truncated overtime categories."""
    return reports.total_overtime_daily(reports.daily_hours(_lines(spark, data_dir)))


def report_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observed date by every category, station and department."""
    t = _tables(spark, data_dir)
    return reports.report_grid(materialize(reports.daily_hours(_lines(spark, data_dir))), t.hour_categories())


def _report_day_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hours over the refreshed history, written once for all that read them."""
    return materialize(reports.daily_hours(_report_lines(spark, data_dir)))


def daily_report_frame(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       day: DataFrame | None = None) -> DataFrame:
    """The daily report over the refreshed history, written as the exported table and read back."""
    t = _tables(spark, data_dir)
    as_of = to_date(as_of)
    day = day if day is not None else _report_day_hours(spark, data_dir)
    report = reports.daily_report(day, t.hour_categories(), _daily_forecast(t), _departures(t), as_of)
    return _published(spark, report, "daily_report", data_dir, as_of)


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month daily actual against forecast, with departures (as of 2025-06-15)."""
    return daily_report_frame(spark, data_dir, DEFAULT_AS_OF)


def budget_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current-year daily actual against budget, long form, written as the exported table."""
    t = _tables(spark, data_dir)
    as_of = to_date(as_of)
    lines = _report_lines(spark, data_dir)
    report = reports.budget_report(lines, t.hour_categories(), forecast.daily_budget(t.budget_plan()), as_of)
    return _published(spark, report, "budget_report", data_dir, as_of)


def workgroup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hours per station, workgroup and category, without CHIEF time codes."""
    t = _tables(spark, data_dir)
    base = t.hours_history()
    tc = trim_ws("time_code_name")
    kept = base.where(tc.isNotNull() & (tc != "CHIEF"))
    coded = categorize.with_pay_codes(kept.select(*HISTORY_COLUMNS), t.pay_codes(), "inner")
    cat = categorize.with_categories(coded, t.hour_categories(), "inner")
    placed = categorize.with_stations(cat, t.stations(), "inner")
    return _published(spark, reports.workgroup_report(placed), "workgroup_report", data_dir)


def mtd_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Month-to-date hours and over-forecast flag, one output per broad category."""
    report = daily_report_frame(spark, data_dir, as_of)
    return _published(spark, reports.mtd_report(report), "mtd_report", data_dir, to_date(as_of), column="broad_cat")


def export_reports_by_station(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write one file per station of the daily report; return stations and rows written."""
    report = daily_report_frame(spark, data_dir, as_of)
    # All rows of a station go to one task, which writes its file; the report grid bounds their number.
    files = _published(spark, report.repartition("station"), "report_by_station", data_dir, to_date(as_of), column="station")
    return files.groupBy("station").agg(F.count(F.lit(1)).alias("rows"))


def monthly_actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly actual and forecast totals of the daily report, with variance."""
    return reports.monthly_actual_vs_forecast(daily_report_frame(spark, data_dir))


def lost_forecast_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cells whose forecast shows 0 only because the day had no hours."""
    t = _tables(spark, data_dir)
    day = _report_day_hours(spark, data_dir)
    report = daily_report_frame(spark, data_dir, day=day)
    return reports.lost_forecast_cells(report, _daily_forecast(t), day, reports.total_overtime_daily(day))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report actual hours against categorised lines per station and month."""
    day = _report_day_hours(spark, data_dir)
    report = daily_report_frame(spark, data_dir, day=day)
    return reports.report_reconciliation(report, day)


def reported_hours_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """What becomes of every line of the refreshed history on its way to the reports."""
    t = _tables(spark, data_dir)
    return audit.reported_hours_coverage(refreshed_history(spark, data_dir), t.pay_codes(), t.hour_categories(), t.stations())


def daily_report_changes(spark: SparkSession, data_dir: str, run=DEFAULT_AS_OF, previous=DEFAULT_AS_OF - dt.timedelta(days=1)) -> DataFrame:
    """Why the daily report of ``run`` differs from that of the ``previous`` run; each run's history is a table of its own."""
    t = _tables(spark, data_dir)

    def history_of(day: dt.date) -> DataFrame:
        known = t.hours_snapshots().where(file_date("file_path") <= F.lit(day))
        return _published(spark, history.refresh_history(t.hours_history(), known, DEFAULT_NEWEST), "history_of_run", data_dir, day)

    lines = lambda both: categorize.categorize_lines(both, t.pay_codes(), t.hour_categories(), t.stations(), keep=("run",))
    return audit.report_changes(history_of(to_date(previous)), history_of(to_date(run)), lines, *trailing_months_bounds(to_date(run)))


def hours_per_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worked hours per captain-flown departure by station and day."""
    t = _tables(spark, data_dir)
    return reports.hours_per_departure(reports.daily_hours(_lines(spark, data_dir)), _departures(t))


# ---------------------------------------------------------------- analytics


def employee_daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worked, unworked and training hours per employee-day."""
    return analytics.employee_daily_hours(_lines(spark, data_dir))


def long_shift_alerts(spark: SparkSession, data_dir: str, limit: float = 16.0) -> DataFrame:
    """Employee-days over the fatigue limit."""
    return analytics.long_shift_alerts(_lines(spark, data_dir), limit)


def overlapping_detail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee-days with overlapping detail intervals."""
    lines = _lines(spark, data_dir, keep=("work_detail_start_time", "work_detail_end_time"))
    return analytics.overlapping_detail_lines(lines)


def detail_hours_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """History lines whose hours disagree with their clock times."""
    return analytics.detail_hours_mismatch(_tables(spark, data_dir).hours_history())


def overtime_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overtime share of worked hours per station, department and month."""
    return analytics.overtime_share_monthly(_lines(spark, data_dir))


def station_overtime_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations ranked each month by overtime share."""
    return analytics.station_overtime_rank(_lines(spark, data_dir))


def employee_monthly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hours per employee and category."""
    return analytics.employee_monthly_hours(_lines(spark, data_dir))


def approx_distinct_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct employees per station and month."""
    return analytics.approx_distinct_employees(_lines(spark, data_dir))


def approx_shift_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of employee-day hours per station."""
    return analytics.approx_shift_length_quantiles(_lines(spark, data_dir))


def audit_sample_lines(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible one-percent sample of categorised lines."""
    t = _tables(spark, data_dir)
    base = t.hours_history().withColumn(
        "line_id", F.xxhash64("_metadata.file_name", "_metadata.row_index"))
    lines = categorize.categorize_lines(base, t.pay_codes(), t.hour_categories(), t.stations(),
                                        keep=("line_id",))
    return analytics.audit_sample_lines(lines, fraction, seed)


def departures_hours_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station least-squares fit of worked hours on departures."""
    return analytics.departures_hours_regression(hours_per_departure(spark, data_dir))


def monthly_hours_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hours with category, broad-category, station and grand totals."""
    return analytics.monthly_hours_rollup(_lines(spark, data_dir))


def top_overtime_employees(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The top overtime employees of each station."""
    return analytics.top_overtime_employees(_lines(spark, data_dir), k)


def rolling_sick_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the last 28 days' hours taken as sick leave, per station and day."""
    return analytics.rolling_sick_rate(_lines(spark, data_dir))


def year_over_year_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hours per cell beside the same month a year before."""
    return analytics.year_over_year_hours(_lines(spark, data_dir))


def hours_on_duty_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff-hours on duty per station, date and clock hour."""
    lines = _lines(spark, data_dir, keep=("work_detail_start_time", "work_detail_end_time"))
    return analytics.hours_on_duty_by_hour(lines)


def short_rest_alerts(spark: SparkSession, data_dir: str, min_rest: float = 10.0) -> DataFrame:
    """Shifts that began with less than ten hours' rest after the employee's previous shift."""
    lines = _lines(spark, data_dir, keep=("work_detail_start_time", "work_detail_end_time"))
    return rest.short_rest_alerts(lines, min_rest)


def headcount_on_duty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct employees on duty per station, date and clock hour."""
    lines = _lines(spark, data_dir, keep=("work_detail_start_time", "work_detail_end_time"))
    return analytics.headcount_on_duty(lines)


def consecutive_work_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive worked days per employee."""
    return analytics.consecutive_work_days(_lines(spark, data_dir))


def absence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive sick days per employee."""
    return analytics.absence_streaks(_lines(spark, data_dir))


def employee_department_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of each employee charging the same cost centre."""
    return analytics.employee_department_history(_tables(spark, data_dir).hours_history())


def employee_station_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose lines go over to another station, since 2023."""
    t = _tables(spark, data_dir)
    return planning.employee_station_moves(t.hours_2023().unionByName(t.hours_history()), t.stations())


def overtime_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days with overtime far above the same weekday's recent level."""
    day = reports.daily_hours(_lines(spark, data_dir))
    return analytics.overtime_spikes(reports.total_overtime_daily(day))


def daily_hours_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted daily hours for March 2025 from history up to February 2025."""
    t = _tables(spark, data_dir)
    day = reports.daily_hours(_lines(spark, data_dir))
    return model.predict_next_month(day, dt.date(2025, 2, 28), dt.date(2025, 3, 1),
                                    dt.date(2025, 3, 31))


# ---------------------------------------------------------------- streaming


def _stream_paths(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    checkpoint_dir(spark)
    return (table_path(spark, name, data_dir),
            table_path(spark, f"stream_checkpoints/{name}", data_dir))


def streaming_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history kept current by streaming the extract lines into it as an upsert per batch."""
    t = _tables(spark, data_dir)
    state, ck = _stream_paths(spark, "streamed_history", data_dir)
    q = history_stream.start_history_stream(spark, t.path("hours_snapshots"), t.hours_history(), state, ck)
    q.awaitTermination()
    return history_stream.history_table(spark, state)


def streaming_daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily actual hours kept current as extract lines stream into the history."""
    t = _tables(spark, data_dir)
    state, ck = _stream_paths(spark, "streamed_history_for_hours", data_dir)
    hours = table_path(spark, "streamed_daily_hours", data_dir)
    lookups = {"pay_codes": t.pay_codes(), "hour_categories": t.hour_categories(), "stations": t.stations()}
    q = history_stream.start_history_stream(spark, t.path("hours_snapshots"), t.hours_history(), state, ck,
                                            hours_path=hours, lookups=lookups)
    q.awaitTermination()
    return history_stream.hours_table(spark, hours)


def streaming_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per station and day kept current from the flight history read as a stream."""
    t = _tables(spark, data_dir)
    out, ck = _stream_paths(spark, "streamed_departures", data_dir)
    q = departures_stream.start_departures_stream(spark, t.path("flight_history"), t.stations(), out, ck)
    q.awaitTermination()
    return PublishedTable(spark, out).read()


def streaming_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per work date, how long it took until its employees' hours were known."""
    t = _tables(spark, data_dir)
    state, ck = _stream_paths(spark, "streamed_arrivals", data_dir)
    q = arrivals_stream.start_arrivals_stream(spark, t.path("hours_snapshots"), t.extract_deliveries(), state, ck)
    q.awaitTermination()
    return arrivals_stream.arrival_lag(PublishedTable(spark, state).read())
