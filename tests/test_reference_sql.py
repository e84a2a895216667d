"""Each job against its reference SQL on the small scale and on the table copy with odd rows."""

from __future__ import annotations

import pytest

from table_comparison import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from shiftledger.plans import jobs
from shiftledger.plans import reference_sql as ref

CASES = {
    "clean_timecards": ref.CLEAN_TIMECARDS_SQL,
    "snapshot_manifest": ref.SNAPSHOT_MANIFEST_SQL,
    "refresh_history": ref.REFRESH_HISTORY_SQL,
    "merge_all_snapshots": ref.MERGE_ALL_SNAPSHOTS_SQL,
    "categorize_lines": ref.CATEGORIZE_LINES_SQL,
    "daily_hours": ref.DAILY_HOURS_SQL,
    "total_overtime_daily": ref.TOTAL_OVERTIME_DAILY_SQL,
    "forecast_long": ref.FORECAST_LONG_SQL,
    "forecast_cell_audit": ref.FORECAST_CELL_AUDIT_SQL,
    "overtime_forecast_monthly": ref.OVERTIME_FORECAST_MONTHLY_SQL,
    "daily_forecast": ref.DAILY_FORECAST_SQL,
    "daily_budget": ref.DAILY_BUDGET_SQL,
    "daily_departures": ref.DAILY_DEPARTURES_SQL,
    "unique_flight_legs": ref.UNIQUE_FLIGHT_LEGS_SQL,
    "report_grid": ref.REPORT_GRID_SQL,
    "daily_report": ref.DAILY_REPORT_SQL,
    "budget_report": ref.BUDGET_REPORT_SQL,
    "workgroup_report": ref.WORKGROUP_REPORT_SQL,
    "late_lines": ref.LATE_LINES_SQL,
    "duplicate_lines_in_files": ref.DUPLICATE_LINES_IN_FILES_SQL,
    "uncategorized_pay_codes": ref.UNCATEGORIZED_PAY_CODES_SQL,
    "unmapped_departments": ref.UNMAPPED_DEPARTMENTS_SQL,
    "employee_daily_hours": ref.EMPLOYEE_DAILY_HOURS_SQL,
    "employee_monthly_hours": ref.EMPLOYEE_MONTHLY_HOURS_SQL,
    "overtime_share_monthly": ref.OVERTIME_SHARE_MONTHLY_SQL,
    "paid_unpaid_hours": ref.PAID_UNPAID_HOURS_SQL,
    "station_lookup_conflicts": ref.STATION_LOOKUP_CONFLICTS_SQL,
    "forecast_duplicate_rows": ref.FORECAST_DUPLICATE_ROWS_SQL,
    "detail_hours_mismatch": ref.DETAIL_HOURS_MISMATCH_SQL,
    "snapshot_corrections": ref.SNAPSHOT_CORRECTIONS_SQL,
    "quarantine_bad_lines": ref.QUARANTINE_BAD_LINES_SQL,
    "new_employee_days": ref.NEW_EMPLOYEE_DAYS_SQL,
    "vanished_days": ref.VANISHED_DAYS_SQL,
    "backfill_history": ref.BACKFILL_HISTORY_SQL,
    "job_title_departments": ref.JOB_TITLE_DEPARTMENTS_SQL,
    "pay_code_conflicts": ref.PAY_CODE_CONFLICTS_SQL,
    "budget_vs_forecast": ref.BUDGET_VS_FORECAST_SQL,
    "hours_per_departure": ref.HOURS_PER_DEPARTURE_SQL,
    "top_overtime_employees": ref.TOP_OVERTIME_EMPLOYEES_SQL,
    "rolling_sick_rate": ref.ROLLING_SICK_RATE_SQL,
    "year_over_year_hours": ref.YEAR_OVER_YEAR_HOURS_SQL,
    "station_overtime_rank": ref.STATION_OVERTIME_RANK_SQL,
    "monthly_hours_rollup": ref.MONTHLY_HOURS_ROLLUP_SQL,
    "long_shift_alerts": ref.LONG_SHIFT_ALERTS_SQL,
    "consecutive_work_days": ref.CONSECUTIVE_WORK_DAYS_SQL,
    "absence_streaks": ref.ABSENCE_STREAKS_SQL,
    "employee_department_history": ref.EMPLOYEE_DEPARTMENT_HISTORY_SQL,
    "monthly_actual_vs_forecast": ref.MONTHLY_ACTUAL_VS_FORECAST_SQL,
    "mtd_report": ref.MTD_REPORT_SQL,
    "streaming_daily_hours": ref.STREAMING_DAILY_HOURS_SQL,
    "overtime_spikes": ref.OVERTIME_SPIKES_SQL,
    "report_reconciliation": ref.REPORT_RECONCILIATION_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    d = data_dir(folder)
    df = getattr(jobs, name)(spark, d)
    cols = df.columns
    actual = rows_of_spark(df, cols)
    expected = rows_of_duck(duck(d), CASES[name], cols)
    assert_same_rows(actual, expected)
