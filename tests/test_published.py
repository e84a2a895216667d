"""Published tables: readers keep what they read, and an unfinished write changes nothing."""

from __future__ import annotations

import pytest

from shiftledger.sources.published import PublishedTable

SCHEMA = "month string, n int"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_earlier_reads_stay_valid_after_later_writes(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "t"))
    assert not table.exists()
    first = table.replace(spark.createDataFrame([("a", 1)], SCHEMA))
    also_first = table.read()
    table.replace(spark.createDataFrame([("b", 2), ("b", 2)], SCHEMA))
    assert _rows(first) == _rows(also_first) == [("a", 1)]
    assert _rows(table.read()) == [("b", 2), ("b", 2)]
    assert len(table.superseded()) == 1


def test_parts_are_replaced_together_and_alone(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "t"))
    table.replace_parts(spark.createDataFrame([("x/y=1", 1), (None, 2), ("b", 3)], SCHEMA), "month")
    before = table.read(["x/y=1", "b"])
    table.replace_parts(spark.createDataFrame([(None, 4), ("b", 5), ("c", 6)], SCHEMA), "month")
    assert _rows(table.read()) == [("b", 5), ("c", 6), ("x/y=1", 1), (None, 4)]
    assert _rows(table.read([None])) == [(None, 4)] and _rows(table.read(["none of these"])) == []
    assert _rows(before) == [("b", 3), ("x/y=1", 1)]
    table.replace(spark.createDataFrame([], SCHEMA), "month")
    assert _rows(table.read()) == []


def test_a_write_that_stops_or_meets_another_changes_nothing(spark, tmp_path, monkeypatch):
    table = PublishedTable(spark, str(tmp_path / "t"))
    table.replace(spark.createDataFrame([("a", 1)], SCHEMA))
    state = table._state()
    table.replace(spark.createDataFrame([("a", 2)], SCHEMA))
    monkeypatch.setattr(table, "_state", lambda: state)
    with pytest.raises(RuntimeError, match="another writer"):
        table.replace(spark.createDataFrame([("a", 3)], SCHEMA))
    monkeypatch.undo()
    assert _rows(table.read()) == [("a", 2)]
