"""Reference SQL (DuckDB dialect) for the plans, over the input tables registered as views.

Each constant is a complete query computing the same result as the plan of
the same name; the tests run both and compare.  The constants are built from
shared common-table-expression bodies, so each rule is written once here.
"""

from __future__ import annotations

AS_OF = "DATE '2025-06-15'"
WINDOW_START = "DATE '2024-07-01'"
WINDOW_END = "DATE '2025-06-30'"


def _with(ctes: list[tuple[str, str]], body: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes) + "\n" + body


def _trim(c: str) -> str:
    return f"trim({c}, ' ' || chr(9) || chr(13) || chr(10))"


def _squish(c: str) -> str:
    return f"trim(regexp_replace({c}, '\\s+', ' ', 'g'))"


_TEXT = ["work_summary_work_date", "work_summary_start_time", "work_summary_end_time",
         "work_detail_start_time", "work_detail_end_time", "project_code", "job_desc",
         "hour_type_name", "time_code_name"]
_TIMES = ["work_summary_start_time", "work_summary_end_time", "work_detail_start_time", "work_detail_end_time"]
HISTORY_COLS = ("employee_id, work_summary_work_date, year_month, work_summary_start_time, work_summary_end_time, "
                "work_detail_start_time, work_detail_end_time, work_detail_hours, dept, project_code, job_desc, "
                "hour_type_name, time_code_name")


def _time(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[A-Za-z]{{3}} [0-9]{{1,2}} [0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}[AaPp][Mm]') "
            f"THEN try_strptime({c}, '%b %d %Y %I:%M%p') "
            f"WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}') "
            f"THEN try_strptime({c}, '%m/%d/%Y %H:%M') END")


_CLEAN_BODY = (
    "SELECT file_path, employee_id, work_detail_hours, dept, "
    + ", ".join(f"{_trim(c)} AS {c}" for c in _TEXT)
    + " FROM hours_snapshots"
)
_BLANK_BODY = (
    "SELECT file_path, employee_id, work_detail_hours, dept, "
    + ", ".join(f"CASE WHEN {c} IN ('', 'NA') THEN NULL ELSE {c} END AS {c}" for c in _TEXT)
    + " FROM ct_trim"
)
_SQUISH_BODY = (
    "SELECT * REPLACE ("
    + f"{_squish('substr(' + _squish('work_summary_work_date') + ', 1, 11)')} AS work_summary_work_date, "
    + ", ".join(f"{_squish(c)} AS {c}" for c in _TIMES)
    + ") FROM ct_blank"
)
_PARSE_BODY = (
    "SELECT file_path, employee_id::BIGINT AS employee_id, "
    "CASE WHEN regexp_full_match(work_summary_work_date, '[A-Za-z]{3} [0-9]{1,2} [0-9]{4}') "
    "THEN try_strptime(work_summary_work_date, '%b %d %Y')::DATE "
    "WHEN regexp_full_match(work_summary_work_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN try_strptime(work_summary_work_date, '%m/%d/%Y')::DATE END AS work_summary_work_date, "
    + ", ".join(f"{_time(c)} AS {c}" for c in _TIMES)
    + ", work_detail_hours::DOUBLE AS work_detail_hours, dept::BIGINT AS dept, "
    "CASE WHEN regexp_full_match(project_code, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(project_code AS DOUBLE) END AS project_code, job_desc, hour_type_name, time_code_name "
    "FROM ct_squish"
)
CLEAN_CTES = [("ct_trim", _CLEAN_BODY), ("ct_blank", _BLANK_BODY), ("ct_squish", _SQUISH_BODY),
              ("ct_parse", _PARSE_BODY),
              ("clean_timecards", "SELECT file_path, employee_id, work_summary_work_date, "
                                  "strftime(work_summary_work_date, '%Y-%m') AS year_month, "
                                  + ", ".join(_TIMES) + ", work_detail_hours, dept, project_code, job_desc, "
                                  "hour_type_name, time_code_name FROM ct_parse")]

CLEAN_TIMECARDS_SQL = _with(CLEAN_CTES, "SELECT * FROM clean_timecards")

_FILE_DIGITS = "regexp_extract(regexp_extract(file_path, '[^/]*$'), '_([0-9]{8})\\.csv$', 1)"
MANIFEST_CTES = [("sm_files", f"""
SELECT file_path,
       CASE WHEN {_FILE_DIGITS} <> '' THEN try_strptime({_FILE_DIGITS}, '%Y%m%d')::DATE END AS file_date,
       (contains(file_path, 'EOM Archive') OR contains(file_path, '/2022/')
        OR ends_with(file_path, 'Sample Data.csv')) AS excluded
FROM (SELECT DISTINCT file_path FROM hours_snapshots)"""),
    ("snapshot_manifest", """
SELECT file_path, file_date, excluded, rank, COALESCE(rank <= 45, false) AS selected FROM (
  SELECT *, CASE WHEN NOT excluded THEN (row_number() OVER (PARTITION BY excluded
         ORDER BY file_date DESC NULLS LAST, file_path))::INTEGER END AS rank FROM sm_files)""")]

SNAPSHOT_MANIFEST_SQL = _with(MANIFEST_CTES, "SELECT * FROM snapshot_manifest")

_DAY_MATCH = ("a.employee_id IS NOT DISTINCT FROM b.employee_id AND "
              "a.work_summary_work_date IS NOT DISTINCT FROM b.work_summary_work_date")


def _merge_ctes(files_sql: str, name: str) -> list[tuple[str, str]]:
    return [
        (f"{name}_files", files_sql),
        (f"{name}_lines", f"SELECT c.*, f.priority FROM clean_timecards c JOIN {name}_files f USING (file_path)"),
        (f"{name}_best", f"""
SELECT employee_id, work_summary_work_date, min(priority) AS best FROM {name}_lines a
WHERE NOT EXISTS (SELECT 1 FROM hours_history b WHERE {_DAY_MATCH})
GROUP BY employee_id, work_summary_work_date"""),
        (name, f"""
SELECT {HISTORY_COLS} FROM hours_history
UNION ALL
SELECT a.employee_id, a.work_summary_work_date, a.year_month, a.work_summary_start_time, a.work_summary_end_time,
       a.work_detail_start_time, a.work_detail_end_time, a.work_detail_hours, a.dept, a.project_code, a.job_desc,
       a.hour_type_name, a.time_code_name
FROM {name}_lines a JOIN {name}_best b ON {_DAY_MATCH} AND a.priority = b.best"""),
    ]


REFRESH_CTES = CLEAN_CTES + MANIFEST_CTES + _merge_ctes(
    "SELECT file_path, rank AS priority FROM snapshot_manifest WHERE selected", "refresh_history")
REFRESH_HISTORY_SQL = _with(REFRESH_CTES, "SELECT * FROM refresh_history")

MERGE_ALL_CTES = CLEAN_CTES + MANIFEST_CTES + _merge_ctes(
    "SELECT file_path, row_number() OVER (ORDER BY file_date DESC, file_path) AS priority "
    "FROM snapshot_manifest WHERE NOT excluded AND file_date IS NOT NULL", "merge_all_snapshots")
MERGE_ALL_SNAPSHOTS_SQL = _with(MERGE_ALL_CTES, "SELECT * FROM merge_all_snapshots")

_DEPARTMENT_RULE = """CASE WHEN job_desc IS NULL THEN NULL
     WHEN contains(job_desc, 'LINE SERVICEMAN') THEN 'LINE SERVICEMAN'
     WHEN contains(job_desc, 'WEIGHT') THEN 'WEIGHT'
     WHEN job_desc IN ('J9-AGENTSPECIALIST', 'Y61-CHIEF MAINLAND CSR', 'J3E2-CUSTOMER SVC CHIEF AGENT',
                       'J5E2-CUSTOMER SVC AGENT') THEN 'GS'
     WHEN contains(job_desc, 'CLEANER') THEN 'CLEANER'
     WHEN contains(job_desc, 'RAMP') THEN 'RAMP' END"""


def _categorize(source: str) -> str:
    return f"""
SELECT * FROM (
SELECT h.employee_id, h.work_summary_work_date, h.year_month, h.work_detail_hours, h.dept, h.job_desc,
       h.hour_type_name, h.time_code_name, p.code_key, p.paid_unpaid, c.category AS as_task_bins, c.broad_cat,
       s.station, s.workgroup, {_DEPARTMENT_RULE.replace('job_desc', 'h.job_desc')} AS department
FROM {source} h
JOIN pay_codes p ON {_trim('h.hour_type_name')} IS NOT DISTINCT FROM {_trim('p.hour_type_name')}
                AND {_trim('h.time_code_name')} IS NOT DISTINCT FROM {_trim('p.time_code_name')}
JOIN hour_categories c ON CAST(c.key AS VARCHAR) = p.code_key
JOIN stations s ON s.dept_name = h.dept) WHERE department IS NOT NULL"""


CATEGORIZE_CTES = [("categorize_lines", _categorize("hours_history"))]
CATEGORIZE_LINES_SQL = _with(CATEGORIZE_CTES, "SELECT * FROM categorize_lines")

_TRUNCATED = ("CASE WHEN count({h}) = count(*) THEN "
              "CAST(trunc(sum(CAST({h} AS DECIMAL(20,6)))) AS BIGINT) END")


def _daily_hours(lines: str) -> str:
    return f"""
SELECT work_summary_work_date, year_month, as_task_bins, broad_cat, station, department,
       {_TRUNCATED.format(h='work_detail_hours')} AS actual_hours
FROM {lines} GROUP BY ALL"""


def _total_overtime(day: str) -> str:
    return f"""
SELECT work_summary_work_date, year_month, broad_cat, station, department, 'Total Overtime' AS as_task_bins,
       CASE WHEN count(actual_hours) = count(*) THEN sum(actual_hours)::BIGINT END AS actual_hours
FROM {day} WHERE as_task_bins IN ('Overtime 1.5', 'Overtime 2.0') GROUP BY ALL"""


DAILY_HOURS_CTES = CATEGORIZE_CTES + [("daily_hours", _daily_hours("categorize_lines"))]
DAILY_HOURS_SQL = _with(DAILY_HOURS_CTES, "SELECT * FROM daily_hours")
TOTAL_OVERTIME_CTES = DAILY_HOURS_CTES + [("total_overtime_daily", _total_overtime("daily_hours"))]
TOTAL_OVERTIME_DAILY_SQL = _with(TOTAL_OVERTIME_CTES, "SELECT * FROM total_overtime_daily")

_MONTH_OF_HEADER = """CASE
  WHEN regexp_full_match(lower(header), 'y?[0-9]{2}[_-][a-z]{3}') THEN
    strptime('1 ' || regexp_extract(lower(header), '([a-z]{3})$', 1) || ' 20' ||
             regexp_extract(lower(header), '([0-9]{2})', 1), '%d %b %Y')::DATE
  WHEN regexp_full_match(lower(header), '[a-z]{3}[_-][0-9]{2}') THEN
    strptime('1 ' || substr(lower(header), 1, 3) || ' 20' || substr(header, 5, 2), '%d %b %Y')::DATE
  WHEN regexp_full_match(lower(header), '[a-z]{3}[_-][0-9]{4}') THEN
    strptime('1 ' || substr(lower(header), 1, 3) || ' ' || substr(header, 5, 4), '%d %b %Y')::DATE END"""

_COUNT_CELL = ("CASE WHEN regexp_full_match(replace({t}, ',', ''), '[0-9]+') "
               "THEN CAST(replace({t}, ',', '') AS BIGINT) END").format(t=_trim("raw_value"))

_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
# Month columns of the hours forecast (2024 written year first, 2025 month first).
HOURS_FORECAST_MONTHS = [f"y24_{m}" for m in _MONTHS] + [f"{m}_25" for m in _MONTHS]
# Month columns of the overtime forecast (2024 with a four-digit year).
OVERTIME_FORECAST_MONTHS = [f"{m}_2024" for m in _MONTHS] + [f"{m}_25" for m in _MONTHS]

FORECAST_LONG_CTES = [
    ("fl_cells", "SELECT station, department, category, header, raw_value FROM hours_forecast "
                 f"UNPIVOT INCLUDE NULLS (raw_value FOR header IN ({', '.join(HOURS_FORECAST_MONTHS)}))"),
    ("fl_dated", f"SELECT *, {_MONTH_OF_HEADER} AS month_start FROM fl_cells"),
    ("forecast_long", f"""
SELECT station, department, category, header, strftime(month_start, '%Y-%m') AS year_month, raw_value,
       {_COUNT_CELL} AS value, day(last_day(month_start))::INTEGER AS days_in_month FROM fl_dated"""),
]
FORECAST_LONG_SQL = _with(FORECAST_LONG_CTES, "SELECT * FROM forecast_long")

FORECAST_CELL_AUDIT_SQL = _with(FORECAST_LONG_CTES, f"""
SELECT station, department, category, header, raw_value,
       CASE WHEN raw_value IS NULL OR {_trim('raw_value')} = '' THEN 'missing' ELSE 'not a whole number' END AS reason
FROM forecast_long WHERE value IS NULL""")

_OT_DEPARTMENT = """CASE WHEN job_key IS NULL THEN NULL
     WHEN job_key = 'XHB900117OPSAG' THEN 'GS'
     WHEN job_desc IS NULL THEN NULL
     WHEN contains(job_desc, 'Line') THEN 'LINE SERVICEMAN'
     WHEN contains(job_desc, 'Weight') THEN 'WEIGHT'
     WHEN contains(job_desc, 'CSR') OR contains(job_desc, 'Customer') OR contains(job_desc, 'Agent/Specialist')
          THEN 'GS'
     WHEN contains(job_desc, 'Cleaner') THEN 'CLEANER'
     WHEN contains(job_desc, 'Ramp') THEN 'RAMP' END"""

OVERTIME_MONTHLY_CTES = [
    ("om_wide", f"SELECT * EXCLUDE (job_desc, job_key), {_OT_DEPARTMENT} AS department FROM overtime_forecast"),
    ("om_cells", "SELECT station, department, header, value FROM om_wide "
                 f"UNPIVOT INCLUDE NULLS (value FOR header IN ({', '.join(OVERTIME_FORECAST_MONTHS)}))"),
    ("overtime_forecast_monthly", f"""
SELECT station, department, strftime(month_start, '%Y-%m') AS year_month, value::DOUBLE AS value,
       day(last_day(month_start))::INTEGER AS days_in_month, 'Total Overtime' AS as_task_bins
FROM (SELECT *, {_MONTH_OF_HEADER} AS month_start FROM om_cells)"""),
]
OVERTIME_FORECAST_MONTHLY_SQL = _with(OVERTIME_MONTHLY_CTES, "SELECT * FROM overtime_forecast_monthly")


def _round_half_even_ratio(num: str, den: str) -> str:
    """Exact half-to-even rounding of ``num / den`` for integers, ``den`` > 0."""
    a = f"abs({num})"
    q = f"({a} // ({den}))"
    r = f"({a} % ({den}))"
    mag = f"(CASE WHEN 2 * {r} > ({den}) THEN {q} + 1 WHEN 2 * {r} < ({den}) THEN {q} ELSE {q} + ({q} % 2) END)"
    return f"(sign({num}) * {mag})"


DAILY_FORECAST_CTES = FORECAST_LONG_CTES + OVERTIME_MONTHLY_CTES + [
    ("df_cells", """
SELECT station,
       CASE department WHEN 'Wt/Bal' THEN 'WEIGHT' WHEN 'LS' THEN 'LINE SERVICEMAN' WHEN 'Cabin' THEN 'CLEANER'
            WHEN 'CSA' THEN 'GS' WHEN 'CSR' THEN 'GS' WHEN 'Ramp' THEN 'RAMP' ELSE department END AS department,
       year_month,
       CASE category WHEN 'Sick Hours' THEN 'Sick Leave' WHEN 'Total Hours' THEN 'Regular Hours'
            WHEN 'Cabin' THEN 'Cleaner' ELSE category END AS as_task_bins,
       value, days_in_month FROM forecast_long
UNION ALL
SELECT station, department, year_month, as_task_bins,
       CASE WHEN value >= 0 AND value = floor(value) AND NOT isnan(value) THEN CAST(value AS BIGINT) END,
       days_in_month FROM overtime_forecast_monthly"""),
    ("df_sums", """
SELECT station, department, year_month, as_task_bins, days_in_month, sum(value)::HUGEINT AS s, count(value) AS n
FROM df_cells WHERE as_task_bins IN ('Regular Hours', 'Sick Leave', 'Training', 'Vacation', 'Total Overtime')
GROUP BY ALL"""),
    ("daily_forecast", f"""
SELECT station, department, year_month, as_task_bins,
       CASE WHEN n > 0 THEN CAST({_round_half_even_ratio('s', 'n * days_in_month')} AS BIGINT) END AS forecast_hours
FROM df_sums"""),
]
DAILY_FORECAST_SQL = _with(DAILY_FORECAST_CTES, "SELECT * FROM daily_forecast")

DAILY_BUDGET_CTES = [
    ("db_wide", """
SELECT station, department, month, days_in_month, total_hours_bud AS "Regular Hours",
       total_sick_hours_bud AS "Sick Leave", total_vac_hours_bud AS "Vacation",
       total_training_hours_bud AS "Training" FROM budget_plan"""),
    ("db_cells", """SELECT * FROM db_wide
UNPIVOT INCLUDE NULLS (value FOR as_task_bins IN ("Regular Hours", "Sick Leave", "Vacation", "Training"))"""),
    ("db_long", """
SELECT station, department, strftime(CASE WHEN regexp_full_match(trim(month), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       THEN try_strptime(trim(month), '%m/%d/%Y') END, '%Y-%m') AS year_month, days_in_month, as_task_bins, value
FROM db_cells WHERE department IS NOT NULL"""),
    ("db_key", """
SELECT station, department, year_month, as_task_bins,
       CASE WHEN count(value) = count(*) THEN CAST(sum(CAST(value AS DECIMAL(20,6))) * 1000000 AS HUGEINT) END AS s
FROM db_long GROUP BY ALL"""),
    ("daily_budget", f"""
SELECT DISTINCT l.station, l.department, l.year_month, l.as_task_bins,
       CAST({_round_half_even_ratio('k.s', 'l.days_in_month * 1000000')} AS BIGINT) AS forecast_hours
FROM db_long l JOIN db_key k ON l.station IS NOT DISTINCT FROM k.station AND l.department = k.department
  AND l.year_month IS NOT DISTINCT FROM k.year_month AND l.as_task_bins = k.as_task_bins"""),
]
DAILY_BUDGET_SQL = _with(DAILY_BUDGET_CTES, "SELECT * FROM daily_budget")

_LEG = ("flight_no, flight_date, departing_city, arrival_city, flight_leg_no, sched_departure_date, "
        "sched_departure_time_raw, sched_arrival_date, sched_arrival_time")
DEPARTURES_CTES = [("daily_departures", f"""
SELECT flight_date AS work_summary_work_date, departing_city AS station, count(*)::BIGINT AS dep_flights_per_day
FROM (SELECT DISTINCT {_LEG} FROM flight_history WHERE flight_date > DATE '2022-12-31' AND position = 'CA')
WHERE departing_city IN (SELECT station FROM stations) GROUP BY 1, 2""")]
DAILY_DEPARTURES_SQL = _with(DEPARTURES_CTES, "SELECT * FROM daily_departures")

UNIQUE_FLIGHT_LEGS_SQL = f"""
SELECT {_LEG}, count(*)::BIGINT AS crew_rows, count(*) FILTER (WHERE position = 'CA')::BIGINT AS captain_rows
FROM flight_history GROUP BY ALL"""


def _grid(day: str) -> str:
    return f"""
SELECT d.work_summary_work_date, c.category AS as_task_bins, c.broad_cat, s.station, p.department
FROM (SELECT DISTINCT work_summary_work_date FROM {day}) d, hour_categories c,
     (SELECT DISTINCT station FROM {day}) s, (SELECT DISTINCT department FROM {day}) p"""


REPORT_GRID_SQL = _with(DAILY_HOURS_CTES + [("report_grid", _grid("daily_hours"))], "SELECT * FROM report_grid")

_CELL_MATCH = " AND ".join(f"g.{k} IS NOT DISTINCT FROM a.{k}" for k in
                           ["work_summary_work_date", "as_task_bins", "broad_cat", "station", "department"])
_FC_MATCH = " AND ".join(f"a.{k} IS NOT DISTINCT FROM f.{k}" for k in
                         ["year_month", "as_task_bins", "station", "department"])
_LABEL = """CASE as_task_bins WHEN 'Regular Hours' THEN 'Regular' WHEN 'Overtime 1.5' THEN 'OT 1.5'
     WHEN 'Overtime 2.0' THEN 'OT 2.0' WHEN 'Total Overtime' THEN 'Total OT' WHEN 'Sick Leave' THEN 'Sick'
     ELSE as_task_bins END"""
_MASKED = ("'All Other', 'Holiday Not Worked', 'Overtime 2.0', 'Overtime 1.5', 'Holiday Worked', "
           "'Trainers', 'Coaches', 'Schedulers'")

DAILY_REPORT_CTES = REFRESH_CTES + DAILY_FORECAST_CTES + DEPARTURES_CTES + [
    ("rp_lines", _categorize("refresh_history")),
    ("rp_day", _daily_hours("rp_lines")),
    ("rp_facts", f"""
SELECT a.*, f.forecast_hours FROM (
  SELECT work_summary_work_date, year_month, as_task_bins, broad_cat, station, department, actual_hours FROM rp_day
  UNION ALL
  SELECT work_summary_work_date, year_month, as_task_bins, broad_cat, station, department, actual_hours
  FROM ({_total_overtime('rp_day')})) a
LEFT JOIN daily_forecast f ON {_FC_MATCH}"""),
    ("rp_cells", f"""
SELECT g.*, strftime(g.work_summary_work_date, '%Y-%m') AS year_month,
       COALESCE(a.actual_hours, 0)::BIGINT AS actual_hours, COALESCE(a.forecast_hours, 0)::BIGINT AS forecast_hours
FROM ({_grid('rp_day')}) g LEFT JOIN rp_facts a ON {_CELL_MATCH}
WHERE g.work_summary_work_date BETWEEN {WINDOW_START} AND {WINDOW_END}"""),
    ("rp_labelled", f"""
SELECT work_summary_work_date, {_LABEL} AS as_task_bins, broad_cat, station, department, year_month, actual_hours,
       CASE WHEN as_task_bins IN ({_MASKED}) THEN NULL ELSE forecast_hours END AS forecast_hours FROM rp_cells"""),
    ("daily_report", f"""
SELECT r.work_summary_work_date, r.as_task_bins, r.broad_cat, r.station, r.department, r.year_month,
       r.actual_hours, CASE WHEN r.as_task_bins = 'Training' AND t.forecast_hours IS NOT NULL
                            THEN t.forecast_hours ELSE r.forecast_hours END AS forecast_hours,
       {AS_OF} AS date_data, d.dep_flights_per_day
FROM rp_labelled r
LEFT JOIN (SELECT * FROM daily_forecast WHERE as_task_bins = 'Training' AND forecast_hours IS NOT NULL) t
  ON r.as_task_bins = 'Training' AND r.station IS NOT DISTINCT FROM t.station
 AND r.department IS NOT DISTINCT FROM t.department AND r.year_month IS NOT DISTINCT FROM t.year_month
LEFT JOIN daily_departures d ON r.work_summary_work_date = d.work_summary_work_date AND r.station = d.station"""),
]
DAILY_REPORT_SQL = _with(DAILY_REPORT_CTES, "SELECT * FROM daily_report")

BUDGET_REPORT_SQL = _with(REFRESH_CTES + DAILY_BUDGET_CTES + [
    ("bp_lines", _categorize("refresh_history")),
    ("bp_day", _daily_hours("bp_lines")),
    ("bp_facts", "SELECT a.*, f.forecast_hours FROM bp_day a LEFT JOIN daily_budget f ON "
                 + _FC_MATCH),
    ("bp_cells", f"""
SELECT g.*, strftime(g.work_summary_work_date, '%Y-%m') AS year_month,
       COALESCE(a.actual_hours, 0)::BIGINT AS actual_hours, COALESCE(a.forecast_hours, 0)::BIGINT AS forecast_hours
FROM ({_grid('bp_day')}) g LEFT JOIN bp_facts a ON {_CELL_MATCH}
WHERE g.work_summary_work_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'"""),
], """
SELECT work_summary_work_date, as_task_bins, broad_cat, station, department, year_month, 'Actual Hours' AS measure,
       actual_hours AS hours FROM bp_cells
UNION ALL
SELECT work_summary_work_date, as_task_bins, broad_cat, station, department, year_month, 'Forecast Hours',
       forecast_hours FROM bp_cells""")

WORKGROUP_REPORT_SQL = f"""
SELECT h.work_summary_work_date, c.category AS as_task_bins, c.broad_cat, s.station, s.workgroup,
       {_TRUNCATED.format(h='h.work_detail_hours')} AS hours
FROM hours_history h
JOIN pay_codes p ON {_trim('h.hour_type_name')} IS NOT DISTINCT FROM {_trim('p.hour_type_name')}
                AND {_trim('h.time_code_name')} IS NOT DISTINCT FROM {_trim('p.time_code_name')}
JOIN hour_categories c ON CAST(c.key AS VARCHAR) = p.code_key
JOIN stations s ON s.dept_name = h.dept
WHERE {_trim('h.time_code_name')} <> 'CHIEF'
GROUP BY ALL"""

_EXACT = "CAST(sum(CAST({h} AS DECIMAL(20,6))) AS DOUBLE)"

LATE_LINES_SQL = _with(CLEAN_CTES + MANIFEST_CTES, """
SELECT c.file_path, m.file_date, c.employee_id, c.work_summary_work_date,
       (m.file_date - c.work_summary_work_date)::INTEGER AS days_late, c.work_detail_hours
FROM clean_timecards c JOIN snapshot_manifest m USING (file_path)
WHERE NOT m.excluded AND m.file_date IS NOT NULL AND c.work_summary_work_date IS NOT NULL
  AND m.file_date - c.work_summary_work_date > 10""")

DUPLICATE_LINES_IN_FILES_SQL = """
SELECT file_path, employee_id, work_summary_work_date, hour_type_name, time_code_name, work_detail_hours,
       count(*)::BIGINT AS copies
FROM hours_snapshots
GROUP BY file_path, employee_id, work_summary_work_date, work_summary_start_time, work_summary_end_time,
         work_detail_start_time, work_detail_end_time, work_detail_hours, dept, project_code, job_desc,
         hour_type_name, time_code_name
HAVING count(*) > 1"""

UNCATEGORIZED_PAY_CODES_SQL = f"""
SELECT ht AS hour_type_name, tc AS time_code_name, min(p.code_key) AS code_key, count(*)::BIGINT AS lines,
       {_EXACT.format(h='h.work_detail_hours')} AS hours
FROM (SELECT *, {_trim('hour_type_name')} AS ht, {_trim('time_code_name')} AS tc FROM hours_history) h
LEFT JOIN pay_codes p ON h.ht IS NOT DISTINCT FROM {_trim('p.hour_type_name')}
                     AND h.tc IS NOT DISTINCT FROM {_trim('p.time_code_name')}
LEFT JOIN hour_categories c ON CAST(c.key AS VARCHAR) = p.code_key
WHERE c.category IS NULL GROUP BY ht, tc"""

UNMAPPED_DEPARTMENTS_SQL = f"""
SELECT dept, count(*)::BIGINT AS lines, {_EXACT.format(h='work_detail_hours')} AS hours,
       min(work_summary_work_date) AS first_date, max(work_summary_work_date) AS last_date
FROM hours_history WHERE dept IS NULL OR dept NOT IN (SELECT dept_name FROM stations) GROUP BY dept"""

EMPLOYEE_DAILY_HOURS_SQL = _with(CATEGORIZE_CTES, """
SELECT employee_id, work_summary_work_date,
  CAST(COALESCE(sum(CAST(work_detail_hours AS DECIMAL(20,6))) FILTER (WHERE broad_cat = 'Worked Hours'), 0) AS DOUBLE) AS worked_hours,
  CAST(COALESCE(sum(CAST(work_detail_hours AS DECIMAL(20,6))) FILTER (WHERE broad_cat = 'Unworked Hours'), 0) AS DOUBLE) AS unworked_hours,
  CAST(COALESCE(sum(CAST(work_detail_hours AS DECIMAL(20,6))) FILTER (WHERE broad_cat = 'Training Hours'), 0) AS DOUBLE) AS training_hours,
  CAST(COALESCE(sum(CAST(work_detail_hours AS DECIMAL(20,6))) FILTER (WHERE broad_cat IN ('Worked Hours', 'Unworked Hours', 'Training Hours')), 0) AS DOUBLE) AS total_hours,
  count(*)::BIGINT AS lines, count(*) FILTER (WHERE work_detail_hours IS NULL)::BIGINT AS null_hours_lines
FROM categorize_lines GROUP BY ALL""")

EMPLOYEE_MONTHLY_HOURS_SQL = _with(CATEGORIZE_CTES, f"""
SELECT employee_id, year_month, as_task_bins, {_EXACT.format(h='work_detail_hours')} AS hours,
       count(*)::BIGINT AS lines, count(DISTINCT work_summary_work_date)::BIGINT AS days
FROM categorize_lines GROUP BY ALL""")

OVERTIME_SHARE_MONTHLY_SQL = _with(CATEGORIZE_CTES, """
SELECT station, department, year_month, CAST(w AS DOUBLE) AS worked_hours, CAST(o AS DOUBLE) AS overtime_hours,
       CASE WHEN w <> 0 THEN CAST(o AS DOUBLE) / CAST(w AS DOUBLE) END AS overtime_share
FROM (SELECT station, department, year_month, sum(CAST(work_detail_hours AS DECIMAL(20,6))) AS w,
             sum(CAST(work_detail_hours AS DECIMAL(20,6))) FILTER (WHERE as_task_bins IN ('Overtime 1.5', 'Overtime 2.0')) AS o
      FROM categorize_lines WHERE broad_cat = 'Worked Hours' GROUP BY ALL)""")

PAID_UNPAID_HOURS_SQL = f"""
SELECT s.station, h.year_month,
  CAST(COALESCE(sum(CAST(h.work_detail_hours AS DECIMAL(20,6))) FILTER (WHERE p.paid_unpaid = 'paid'), 0) AS DOUBLE) AS paid_hours,
  CAST(COALESCE(sum(CAST(h.work_detail_hours AS DECIMAL(20,6))) FILTER (WHERE p.paid_unpaid = 'unpaid'), 0) AS DOUBLE) AS unpaid_hours,
  CAST(COALESCE(sum(CAST(h.work_detail_hours AS DECIMAL(20,6))) FILTER (WHERE p.paid_unpaid IS NULL), 0) AS DOUBLE) AS unknown_hours
FROM hours_history h
LEFT JOIN pay_codes p ON {_trim('h.hour_type_name')} IS NOT DISTINCT FROM {_trim('p.hour_type_name')}
                     AND {_trim('h.time_code_name')} IS NOT DISTINCT FROM {_trim('p.time_code_name')}
JOIN stations s ON s.dept_name = h.dept
GROUP BY ALL"""

STATION_LOOKUP_CONFLICTS_SQL = """
SELECT dept_name, count(*)::BIGINT AS rows, array_to_string(list_sort(list_distinct(list(station))), ',') AS stations,
       array_to_string(list_sort(list_distinct(list(workgroup))), ',') AS workgroups
FROM stations GROUP BY dept_name HAVING count(*) > 1"""

FORECAST_DUPLICATE_ROWS_SQL = """
SELECT station, department, category, count(*)::BIGINT AS rows FROM hours_forecast GROUP BY ALL HAVING count(*) > 1"""

DETAIL_HOURS_MISMATCH_SQL = """
SELECT employee_id, work_summary_work_date, hour_type_name, time_code_name, work_detail_hours, clock_hours FROM (
  SELECT *, epoch(work_detail_end_time - work_detail_start_time) / 3600.0 AS clock_hours FROM hours_history
  WHERE work_detail_hours IS NOT NULL AND work_detail_start_time IS NOT NULL AND work_detail_end_time IS NOT NULL)
WHERE abs(work_detail_hours - clock_hours) > 0.25"""

SNAPSHOT_CORRECTIONS_SQL = _with(CLEAN_CTES + MANIFEST_CTES, """
SELECT employee_id, work_summary_work_date, count(*)::BIGINT AS files, CAST(min(t) AS DOUBLE) AS min_total,
       CAST(max(t) AS DOUBLE) AS max_total, CAST(arg_min(t, (-epoch(file_date), file_path)) AS DOUBLE) AS newest_total
FROM (SELECT c.employee_id, c.work_summary_work_date, c.file_path, m.file_date,
             COALESCE(sum(CAST(c.work_detail_hours AS DECIMAL(20,6))), 0) AS t
      FROM clean_timecards c JOIN snapshot_manifest m USING (file_path)
      WHERE NOT m.excluded AND m.file_date IS NOT NULL AND c.employee_id IS NOT NULL
        AND c.work_summary_work_date IS NOT NULL
      GROUP BY ALL)
GROUP BY employee_id, work_summary_work_date HAVING count(*) >= 2 AND min(t) <> max(t)""")

_KEYED_PAY = f"""hours_history h
LEFT JOIN pay_codes p ON {_trim('h.hour_type_name')} IS NOT DISTINCT FROM {_trim('p.hour_type_name')}
                     AND {_trim('h.time_code_name')} IS NOT DISTINCT FROM {_trim('p.time_code_name')}"""

QUARANTINE_BAD_LINES_SQL = _with([
    ("q_raw", "SELECT *, work_summary_work_date AS raw_work_date, row_number() OVER () AS rid FROM hours_snapshots"),
    ("q_trim", "SELECT rid, raw_work_date, file_path, employee_id, work_detail_hours, dept, "
               + ", ".join(f"{_trim(c)} AS {c}" for c in _TEXT) + " FROM q_raw"),
    ("q_blank", "SELECT rid, raw_work_date, file_path, employee_id, work_detail_hours, dept, "
                + ", ".join(f"CASE WHEN {c} IN ('', 'NA') THEN NULL ELSE {c} END AS {c}" for c in _TEXT)
                + " FROM q_trim"),
    ("q_date", f"""SELECT *, {_squish('substr(' + _squish('work_summary_work_date') + ', 1, 11)')} AS d11 FROM q_blank"""),
    ("q_lines", """SELECT *, CASE WHEN regexp_full_match(d11, '[A-Za-z]{3} [0-9]{1,2} [0-9]{4}')
         THEN try_strptime(d11, '%b %d %Y')::DATE
         WHEN regexp_full_match(d11, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(d11, '%m/%d/%Y')::DATE
         END AS work_date FROM q_date"""),
], f"""
SELECT file_path, employee_id, raw_work_date, hour_type_name, time_code_name,
       CASE WHEN employee_id IS NULL THEN 'no employee' WHEN work_date IS NULL THEN 'bad date'
            WHEN work_detail_hours IS NULL THEN 'no hours' ELSE 'unknown pay code' END AS reason
FROM q_lines l
WHERE employee_id IS NULL OR work_date IS NULL OR work_detail_hours IS NULL
   OR NOT EXISTS (SELECT 1 FROM pay_codes p WHERE {_trim('p.hour_type_name')} = l.hour_type_name
                  AND {_trim('p.time_code_name')} = l.time_code_name)""")

NEW_EMPLOYEE_DAYS_SQL = _with(CLEAN_CTES + MANIFEST_CTES, f"""
SELECT c.file_path, c.employee_id, c.work_summary_work_date, count(*)::BIGINT AS lines,
       CASE WHEN count(c.work_detail_hours) = count(*) THEN {_EXACT.format(h='c.work_detail_hours')} END AS hours
FROM clean_timecards c JOIN snapshot_manifest m USING (file_path)
WHERE m.selected AND NOT EXISTS (SELECT 1 FROM hours_history b
      WHERE b.employee_id IS NOT DISTINCT FROM c.employee_id
        AND b.work_summary_work_date IS NOT DISTINCT FROM c.work_summary_work_date)
GROUP BY ALL""")

VANISHED_DAYS_SQL = _with(REFRESH_CTES, """
SELECT employee_id, work_summary_work_date, arg_min(file_path, (-epoch(file_date), file_path)) AS newest_file,
       count(*)::BIGINT AS files
FROM (SELECT DISTINCT c.employee_id, c.work_summary_work_date, c.file_path, m.file_date
      FROM clean_timecards c JOIN snapshot_manifest m USING (file_path)
      WHERE NOT m.excluded AND m.file_date IS NOT NULL AND c.employee_id IS NOT NULL
        AND c.work_summary_work_date IS NOT NULL) a
WHERE NOT EXISTS (SELECT 1 FROM refresh_history r WHERE r.employee_id = a.employee_id
                  AND r.work_summary_work_date = a.work_summary_work_date)
GROUP BY employee_id, work_summary_work_date""")

BACKFILL_HISTORY_SQL = _with(CLEAN_CTES, f"""
SELECT {HISTORY_COLS} FROM clean_timecards WHERE contains(file_path, 'EOM Archive')""")

JOB_TITLE_DEPARTMENTS_SQL = f"""
SELECT job_desc, {_DEPARTMENT_RULE} AS department, count(*)::BIGINT AS lines FROM (
  SELECT {_trim('job_desc')} AS job_desc FROM hours_history
  UNION ALL SELECT {_trim('job_desc')} FROM hours_snapshots) WHERE job_desc IS NOT NULL GROUP BY job_desc"""

PAY_CODE_CONFLICTS_SQL = f"""
SELECT ht AS hour_type_name, tc AS time_code_name, count(*)::BIGINT AS rows,
       array_to_string(list_sort(list_distinct(list(code_key))), ',') AS keys
FROM (SELECT upper({_trim('hour_type_name')}) AS ht, upper({_trim('time_code_name')}) AS tc, code_key,
             code_key IN (SELECT CAST(key AS VARCHAR) FROM hour_categories) AS mapped FROM pay_codes)
GROUP BY ht, tc HAVING count(*) > 1 OR NOT bool_or(mapped)"""

BUDGET_VS_FORECAST_SQL = _with(DAILY_FORECAST_CTES + DAILY_BUDGET_CTES, """
SELECT COALESCE(f.station, b.station) AS station, COALESCE(f.department, b.department) AS department,
       COALESCE(f.year_month, b.year_month) AS year_month, COALESCE(f.as_task_bins, b.as_task_bins) AS as_task_bins,
       f.forecast_hours, b.forecast_hours AS budget_hours, f.forecast_hours - b.forecast_hours AS difference
FROM (SELECT * FROM daily_forecast WHERE as_task_bins IN ('Regular Hours', 'Sick Leave', 'Training', 'Vacation')) f
FULL OUTER JOIN (SELECT * FROM daily_budget WHERE as_task_bins IN ('Regular Hours', 'Sick Leave', 'Training', 'Vacation')) b
  ON f.station IS NOT DISTINCT FROM b.station AND f.department IS NOT DISTINCT FROM b.department
 AND f.year_month IS NOT DISTINCT FROM b.year_month AND f.as_task_bins IS NOT DISTINCT FROM b.as_task_bins""")

HOURS_PER_DEPARTURE_SQL = _with(DAILY_HOURS_CTES + DEPARTURES_CTES, """
SELECT w.work_summary_work_date, w.station, w.worked_hours, d.dep_flights_per_day AS departures,
       w.worked_hours / d.dep_flights_per_day AS hours_per_departure
FROM (SELECT work_summary_work_date, station, sum(actual_hours)::BIGINT AS worked_hours FROM daily_hours
      WHERE broad_cat = 'Worked Hours' GROUP BY ALL) w
JOIN daily_departures d ON w.work_summary_work_date = d.work_summary_work_date AND w.station = d.station""")

TOP_OVERTIME_EMPLOYEES_SQL = _with(CATEGORIZE_CTES, """
SELECT station, position::INTEGER AS position, employee_id, overtime_hours FROM (
  SELECT station, employee_id, CAST(h AS DOUBLE) AS overtime_hours,
         row_number() OVER (PARTITION BY station ORDER BY h DESC NULLS LAST, employee_id ASC NULLS LAST) AS position
  FROM (SELECT station, employee_id, sum(CAST(work_detail_hours AS DECIMAL(20,6))) AS h FROM categorize_lines
        WHERE as_task_bins IN ('Overtime 1.5', 'Overtime 2.0') GROUP BY ALL)) WHERE position <= 10""")

ROLLING_SICK_RATE_SQL = _with(CATEGORIZE_CTES, """
SELECT a.station, a.work_summary_work_date, CAST(sum(b.s) AS DOUBLE) AS sick_28, CAST(sum(b.t) AS DOUBLE) AS total_28,
       CASE WHEN sum(b.t) <> 0 THEN CAST(sum(b.s) AS DOUBLE) / CAST(sum(b.t) AS DOUBLE) END AS sick_rate
FROM (SELECT station, work_summary_work_date,
             COALESCE(sum(CAST(work_detail_hours AS DECIMAL(20,6))), 0) AS t,
             COALESCE(sum(CAST(work_detail_hours AS DECIMAL(20,6))) FILTER (WHERE as_task_bins = 'Sick Leave'), 0) AS s
      FROM categorize_lines GROUP BY ALL) a
JOIN (SELECT station, work_summary_work_date,
             COALESCE(sum(CAST(work_detail_hours AS DECIMAL(20,6))), 0) AS t,
             COALESCE(sum(CAST(work_detail_hours AS DECIMAL(20,6))) FILTER (WHERE as_task_bins = 'Sick Leave'), 0) AS s
      FROM categorize_lines GROUP BY ALL) b
  ON a.station = b.station AND b.work_summary_work_date BETWEEN a.work_summary_work_date - 27 AND a.work_summary_work_date
GROUP BY a.station, a.work_summary_work_date""")

YEAR_OVER_YEAR_HOURS_SQL = _with(CATEGORIZE_CTES + [("yy", """
SELECT station, department, as_task_bins, year_month, sum(CAST(work_detail_hours AS DECIMAL(20,6))) AS h
FROM categorize_lines GROUP BY ALL""")], """
SELECT a.station, a.department, a.as_task_bins, a.year_month, CAST(a.h AS DOUBLE) AS hours,
       CAST(b.h AS DOUBLE) AS prior_hours,
       CASE WHEN b.h <> 0 THEN CAST(a.h - b.h AS DOUBLE) / CAST(b.h AS DOUBLE) END AS change_pct
FROM yy a LEFT JOIN yy b ON a.station IS NOT DISTINCT FROM b.station AND a.department IS NOT DISTINCT FROM b.department
 AND a.as_task_bins IS NOT DISTINCT FROM b.as_task_bins
 AND b.year_month = strftime(strptime(a.year_month || '-01', '%Y-%m-%d') - INTERVAL 12 MONTH, '%Y-%m')""")

STATION_OVERTIME_RANK_SQL = _with(CATEGORIZE_CTES, """
SELECT year_month, station, worked_hours, overtime_hours, overtime_share,
       CASE WHEN overtime_share IS NOT NULL THEN (rank() OVER (PARTITION BY year_month
            ORDER BY overtime_share DESC NULLS LAST))::INTEGER END AS rank
FROM (SELECT year_month, station, CAST(w AS DOUBLE) AS worked_hours, CAST(o AS DOUBLE) AS overtime_hours,
             CASE WHEN w <> 0 THEN CAST(o AS DOUBLE) / CAST(w AS DOUBLE) END AS overtime_share
      FROM (SELECT year_month, station, sum(CAST(work_detail_hours AS DECIMAL(20,6))) AS w,
                   sum(CAST(work_detail_hours AS DECIMAL(20,6))) FILTER (WHERE as_task_bins IN ('Overtime 1.5', 'Overtime 2.0')) AS o
            FROM categorize_lines WHERE broad_cat = 'Worked Hours' GROUP BY ALL))""")

MONTHLY_HOURS_ROLLUP_SQL = _with(CATEGORIZE_CTES, """
SELECT year_month, 3 - (grouping(station) + grouping(broad_cat) + grouping(as_task_bins))::INTEGER AS level,
       station, broad_cat, as_task_bins, CAST(sum(CAST(work_detail_hours AS DECIMAL(20,6))) AS DOUBLE) AS hours,
       count(*)::BIGINT AS lines
FROM categorize_lines GROUP BY GROUPING SETS ((year_month, station, broad_cat, as_task_bins),
     (year_month, station, broad_cat), (year_month, station), (year_month))""")

LONG_SHIFT_ALERTS_SQL = _with(CATEGORIZE_CTES, """
SELECT employee_id, work_summary_work_date, worked_hours, stations FROM (
  SELECT employee_id, work_summary_work_date,
         CAST(COALESCE(sum(CAST(work_detail_hours AS DECIMAL(20,6))) FILTER (WHERE broad_cat = 'Worked Hours'), 0) AS DOUBLE) AS worked_hours,
         array_to_string(list_sort(list_distinct(list(station))), ',') AS stations
  FROM categorize_lines GROUP BY ALL) WHERE worked_hours > 16""")

_WORKED_DAYS = """
SELECT employee_id, work_summary_work_date FROM categorize_lines WHERE employee_id IS NOT NULL
GROUP BY ALL HAVING COALESCE(sum(CAST(work_detail_hours AS DECIMAL(20,6))) FILTER (WHERE broad_cat = 'Worked Hours'), 0) > 0"""

CONSECUTIVE_WORK_DAYS_SQL = _with(CATEGORIZE_CTES + [
    ("cw_days", _WORKED_DAYS),
    ("cw_runs", """SELECT employee_id, count(*) AS n, min(work_summary_work_date) AS s, max(work_summary_work_date) AS e
FROM (SELECT *, work_summary_work_date - (row_number() OVER (PARTITION BY employee_id
      ORDER BY work_summary_work_date))::INTEGER AS g FROM cw_days) GROUP BY employee_id, g""")], """
SELECT employee_id, arg_max(n, (n, -epoch(s)))::INTEGER AS longest_run, arg_max(s, (n, -epoch(s))) AS run_start,
       arg_max(e, (n, -epoch(s))) AS run_end FROM cw_runs GROUP BY employee_id""")

ABSENCE_STREAKS_SQL = _with(CATEGORIZE_CTES + [("ab_days", """
SELECT employee_id, work_summary_work_date, sum(CAST(work_detail_hours AS DECIMAL(20,6))) AS h FROM categorize_lines
WHERE as_task_bins = 'Sick Leave' AND employee_id IS NOT NULL GROUP BY ALL""")], """
SELECT employee_id, min(work_summary_work_date) AS streak_start, max(work_summary_work_date) AS streak_end,
       count(*)::INTEGER AS days, CAST(sum(h) AS DOUBLE) AS sick_hours
FROM (SELECT *, work_summary_work_date - (row_number() OVER (PARTITION BY employee_id
      ORDER BY work_summary_work_date))::INTEGER AS g FROM ab_days) GROUP BY employee_id, g""")

EMPLOYEE_DEPARTMENT_HISTORY_SQL = """
SELECT employee_id, dept, min(work_summary_work_date) AS first_date, max(work_summary_work_date) AS last_date,
       count(*)::BIGINT AS dates
FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY work_summary_work_date, dept NULLS LAST)
              - row_number() OVER (PARTITION BY employee_id, dept ORDER BY work_summary_work_date) AS g
      FROM (SELECT DISTINCT employee_id, work_summary_work_date, dept FROM hours_history))
GROUP BY employee_id, dept, g"""

MONTHLY_ACTUAL_VS_FORECAST_SQL = _with(DAILY_REPORT_CTES, """
SELECT station, department, as_task_bins, year_month, sum(actual_hours)::BIGINT AS actual,
       sum(forecast_hours)::BIGINT AS forecast, (sum(actual_hours) - sum(forecast_hours))::BIGINT AS variance,
       CASE WHEN sum(forecast_hours) <> 0 THEN (sum(actual_hours) - sum(forecast_hours)) / sum(forecast_hours) END
         AS variance_pct, count(*)::BIGINT AS days
FROM daily_report GROUP BY ALL""")

MTD_REPORT_SQL = _with(DAILY_REPORT_CTES + [("mt_long", """
SELECT work_summary_work_date, as_task_bins, broad_cat, station, department, year_month, date_data,
       dep_flights_per_day, 'Actual Hours' AS measure, actual_hours AS hours FROM daily_report
UNION ALL
SELECT work_summary_work_date, as_task_bins, broad_cat, station, department, year_month, date_data,
       dep_flights_per_day, 'Forecast Hours', forecast_hours FROM daily_report""")], """
SELECT a.*,
  CASE WHEN sum(CASE WHEN hours IS NULL THEN 1 ELSE 0 END) OVER w = 0
       THEN round_even(sum(CAST(hours AS DECIMAL(20,6))) OVER w, 0)::BIGINT END AS mtd,
  CASE WHEN measure = 'Forecast Hours' THEN 'black'
       WHEN hours IS NULL OR f IS NULL THEN NULL WHEN hours > f THEN 'red' ELSE 'black' END AS red_black
FROM (SELECT *, max(CASE WHEN measure = 'Forecast Hours' THEN hours END) OVER (PARTITION BY station, as_task_bins,
             department, broad_cat, work_summary_work_date) AS f FROM mt_long) a
WINDOW w AS (PARTITION BY station, as_task_bins, department, broad_cat, year_month, measure
             ORDER BY work_summary_work_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")

STREAMING_DAILY_HOURS_SQL = _with(MERGE_ALL_CTES + [
    ("sd_lines", _categorize("merge_all_snapshots")), ("sd_day", _daily_hours("sd_lines"))], "SELECT * FROM sd_day")

OVERTIME_SPIKES_SQL = _with(TOTAL_OVERTIME_CTES + [("os_ot", """
SELECT station, work_summary_work_date, sum(actual_hours)::BIGINT AS ot FROM total_overtime_daily GROUP BY ALL""")], """
SELECT a.station, a.work_summary_work_date, a.ot AS ot_hours, avg(b.ot) AS baseline_mean, stddev_samp(b.ot) AS baseline_sd
FROM os_ot a JOIN os_ot b ON a.station = b.station AND b.ot IS NOT NULL
 AND a.work_summary_work_date - b.work_summary_work_date IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY a.station, a.work_summary_work_date, a.ot
HAVING count(*) >= 4 AND a.ot > avg(b.ot) + 3 * stddev_samp(b.ot)""")

REPORT_RECONCILIATION_SQL = _with(DAILY_REPORT_CTES, """
SELECT r.station, r.year_month, r.report_hours, COALESCE(l.line_hours, 0)::BIGINT AS line_hours,
       (r.report_hours - COALESCE(l.line_hours, 0))::BIGINT AS difference
FROM (SELECT station, year_month, sum(actual_hours)::BIGINT AS report_hours FROM daily_report
      WHERE as_task_bins <> 'Total OT' GROUP BY ALL) r
LEFT JOIN (SELECT station, year_month, sum(COALESCE(actual_hours, 0))::BIGINT AS line_hours FROM rp_day
           WHERE work_summary_work_date IN (SELECT work_summary_work_date FROM daily_report) GROUP BY ALL) l
  ON r.station = l.station AND r.year_month = l.year_month""")
