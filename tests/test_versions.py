"""Versions of employee-days and late corrections, worked out by hand on made-up extract lines."""

from __future__ import annotations

import datetime as dt

import pytest

from shiftledger.plans import history
from shiftledger.sources.tables import HISTORY_SCHEMA, RAW_EXTRACT_SCHEMA

# (file date, employee, work date, hours, time code)
LINES = [
    # Employee 1: two lines, the same in another order, one line twice, and back to the first content.
    ("20250102", 1, "01/01/2025 0:00", 4.0, "A"), ("20250102", 1, "01/01/2025 0:00", None, "B"),
    ("20250103", 1, "01/01/2025 0:00", None, "B"), ("20250103", 1, "01/01/2025 0:00", 4.0, "A"),
    ("20250105", 1, "01/01/2025 0:00", 4.0, "A"), ("20250105", 1, "01/01/2025 0:00", 4.0, "A"), ("20250105", 1, "01/01/2025 0:00", None, "B"),
    ("20250210", 1, "01/01/2025 0:00", 4.0, "A"), ("20250210", 1, "01/01/2025 0:00", None, "B"),
    # Employee 2: hours in another column's place are other content; nothing changes in February.
    ("20250103", 2, "01/02/2025 0:00", None, "A"), ("20250104", 2, "01/02/2025 0:00", None, None), ("20250201", 2, "01/02/2025 0:00", None, None),
    # Employee 3: first seen after the month closed. Employee 4: corrected upwards after it.
    ("20250201", 3, "01/31/2025 0:00", 8.0, "A"),
    ("20250131", 4, "01/31/2025 0:00", 1.5, "A"), ("20250202", 4, "01/31/2025 0:00", 2.25, "A"),
    ("20250202", None, "01/31/2025 0:00", 9.0, "A"), ("20250202", 5, "junk", 9.0, "A"),
]


def test_a_refresh_takes_the_best_file_and_leaves_held_days(spark):
    day = dt.date(2025, 1, 1)
    base = spark.createDataFrame([(1, day, "2025-01", None, None, None, None, 1.0, 10, None, None, None, None),
                                  (None, None, None, None, None, None, None, 2.0, 10, None, None, None, None)], HISTORY_SCHEMA)
    raw = [(path, who, date, None, None, None, None, hours, 10, None, None, None, None) for path, who, date, hours in [
        ("x/hours_20250102.csv", 1, "01/01/2025 0:00", 5.0), ("x/hours_20250102.csv", None, "junk", 5.0),
        ("x/hours_20250102.csv", 2, "01/01/2025 0:00", 6.0), ("a/hours_20250103.csv", 2, "01/01/2025 0:00", 7.0), ("b/hours_20250103.csv", 2, "01/01/2025 0:00", 8.0),
        ("a/hours_20250103.csv", 2, "01/01/2025 0:00", 7.0), ("undated.csv", 3, "01/01/2025 0:00", 9.0)]]
    merged = history.refresh_history(base, spark.createDataFrame(raw, RAW_EXTRACT_SCHEMA))
    assert sorted((r.employee_id or 0, r.work_detail_hours) for r in merged.collect()) == [(0, 2.0), (1, 1.0), (2, 7.0), (2, 7.0), (3, 9.0)]
