"""Files as people keep them: workbooks with real dates, extract folders, two lists in one sheet."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from shiftledger.operators.reshape import to_long, to_wide
from shiftledger.plans import history
from shiftledger.sources import workbook
from shiftledger.sources.tables import HISTORY_SCHEMA, RAW_EXTRACT_SCHEMA

HEADER = "Employee ID,Work Summary Work Date,Work Detail Hours,Dept"
STYLES = ('<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
          '<numFmts><numFmt numFmtId="170" formatCode="m/d/yy h:mm"/><numFmt numFmtId="171" formatCode="0.0&quot;days&quot;"/></numFmts>'
          '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>')


def _with_styles(content: bytes, styled: dict[str, int]) -> bytes:
    """The workbook with number formats, and a style for each of the given cells."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            text = old.read(name).decode()
            for ref, style in styled.items():
                text = text.replace(f'<c r="{ref}">', f'<c r="{ref}" s="{style}">')
            new.writestr(name, text)
        new.writestr("xl/styles.xml", STYLES)
    return out.getvalue()


def test_workbook_dates_are_read_as_dates_and_numbers_as_numbers():
    plain = workbook.workbook_bytes(["day", "start", "hours", "id"], [[45659, 45659.25, 7.5, 45659]])
    rows = workbook.first_sheet_rows(_with_styles(plain, {"A2": 1, "B2": 2, "C2": 3}))
    assert rows[1] == ["01/02/2025 00:00", "01/02/2025 06:00", "7.5", "45659"]


def test_backfill_reads_dates_stored_as_serial_numbers(spark, tmp_path):
    plain = workbook.workbook_bytes(["Employee ID", "Work Summary Work Date", "Work Detail Start Time"],
                                    [[7, 45659, 45659.25]])
    (tmp_path / "month end.xlsx").write_bytes(_with_styles(plain, {"B2": 1, "C2": 2}))
    row = history.backfill_from_workbooks(spark, str(tmp_path)).first()
    assert (row.employee_id, row.work_summary_work_date) == (7, dt.date(2025, 1, 2))
    assert row.work_detail_start_time == dt.datetime(2025, 1, 2, 6)


def test_backfill_decodes_each_workbook_only_once(spark, tmp_path):
    """The sorted result reads a written table, so no later step opens the workbooks again."""
    (tmp_path / "month end.xlsx").write_bytes(workbook.workbook_bytes(["Employee ID", "Dept"], [[7, None], [8, 10]]))
    lines = history.backfill_from_workbooks(spark, str(tmp_path))
    assert not [name for name in lines.inputFiles() if name.endswith(".xlsx")]
    assert {(r.employee_id, r.dept) for r in lines.collect()} == {(7, None), (8, 10)}


def test_month_end_lines_are_sorted_before_they_are_parsed(spark):
    rows = [("x/EOM Archive/a_20250131.csv", i, text) for i, text in enumerate(["1/3/2025 0:00", None, "Jan  2 2025 12:00AM", "12/28/2024 0:00", "soon"])]
    raw = spark.createDataFrame(rows, "file_path string, employee_id long, work_summary_work_date string")
    raw = raw.selectExpr("*", *(f"cast(null as {f.dataType.simpleString()}) {f.name}" for f in RAW_EXTRACT_SCHEMA.fields if f.name not in raw.columns))
    assert [r.employee_id for r in history.backfill_history(raw).collect()] == [3, 2, 0, 1, 4]


def test_large_groups_go_on_in_further_workbooks(spark, tmp_path, monkeypatch):
    rows = [("a b", i) for i in range(7)] + [("a_b", 7), (None, 8)]
    frame = spark.createDataFrame(rows, "book string, n long")
    monkeypatch.setattr(workbook, "SHEET_ROW_LIMIT", 4)
    # The limit travels with the function only when it is sent by value, as for a module the workers lack.
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(workbook)
    try:
        written = workbook.write_workbooks(frame, str(tmp_path / "out"), "book").collect()
    finally:
        cloudpickle.unregister_pickle_by_value(workbook)
    assert sorted(r.rows for r in written) == [1, 1, 1, 3, 3]
    back = workbook.read_workbooks(spark, str(tmp_path / "out"), ["book", "n"])
    assert {(r.book, int(r.n)) for r in back.collect()} == set(rows)


def test_refresh_from_a_folder_of_extracts(spark, tmp_path):
    """Neither the root's own name nor the headers' case, blanks and order matter."""
    root = tmp_path / "2022" / "a+b [c]"
    for name, lines in {
        "2025/hours_20250110.csv": ["eMPLOYEE id, wORK sUMMARY  wORK dATE ,WORK DETAIL HOURS,dept,Remark", "1,Jan  2 2025 12:00AM,4,10,x"],
        "2022/hours_20250112.csv": [HEADER, "5,Jan  2 2025 12:00AM,7,10"],
        "2025/hours_20250113.csv": [],
        "2025/hours_20250114.txt": [HEADER, "6,Jan  2 2025 12:00AM,7,10"],
        "2025/hours+late_20250111.csv": ["Dept," + HEADER.rsplit(",", 1)[0], "10,1,Jan  2 2025 12:00AM,5", "10,2,01/03/2025 0:00,6"],
        "EOM Archive/hours_20250131.csv": [HEADER, "3,Jan  2 2025 12:00AM,7,10"],
        "2025/hours_20250101.csv": [HEADER, "4,Jan  1 2025 12:00AM,8,10"],
    }.items():
        path = root / "archive" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(line + "\n" for line in lines))
    merged = history.refresh_from_archive(spark, spark.createDataFrame([], HISTORY_SCHEMA), str(root), n=2)
    found = {(r.employee_id, r.work_summary_work_date.day, r.work_detail_hours) for r in merged.collect()}
    assert found == {(1, 2, 5.0), (2, 3, 6.0)}


def test_measures_to_rows_and_back(spark):
    frame = spark.createDataFrame([(1, 2, None), (2, 3, 4)], "id int, actual int, forecast int")
    long = to_long(frame, ["id"], {"actual": "A", "forecast": "F"}, "measure", "hours")
    wide = to_wide(long, ["id"], "measure", "hours", ["A", "F"])
    assert {tuple(r) for r in wide.collect()} == {(1, 2, None), (2, 3, 4)}


def test_workbooks_go_to_a_folder_whose_uri_holds_blanks_and_percent_signs(spark, tmp_path):
    folder = tmp_path / "month end 5%20"
    workbook.write_workbooks(spark.createDataFrame([("a", 1)], "book string, n long"), f"file:{folder}", "book").collect()
    assert len(list(folder.glob("*.xlsx"))) == 1
    assert [r.n for r in workbook.read_workbooks(spark, f"file:{folder}", ["n"]).collect()] == ["1"]
