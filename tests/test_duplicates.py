"""Rows that match nothing are dropped before they are shuffled, and no others."""

from collections import Counter

from pyspark.sql import functions as F

from shiftledger.operators.joins import likely_matches
from shiftledger.plans.timecards import duplicate_lines
from shiftledger.sources.tables import RAW_EXTRACT_SCHEMA


def test_likely_matches_keep_all_that_match_and_few_others(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("key"))
    wanted = rows.where("id % 20 = 0")
    found = {row.id for row in likely_matches(rows.unionByName(rows), wanted.unionByName(wanted), "key").select("id").collect()}
    assert found >= set(range(0, 20_000, 20)) and len(found) < 1_100
    assert likely_matches(rows, wanted.limit(0), "key").count() == 0


def _line(path, employee, hours, job="RAMP AGENT"):
    values = {"file_path": path, "employee_id": employee, "work_detail_hours": hours, "job_desc": job}
    return tuple(values.get(name) for name in RAW_EXTRACT_SCHEMA.names)


def test_only_repeated_lines_are_shuffled_whole(spark):
    """Made-up lines: nulls and zeros of either sign count as equal, and texts as they are stored."""
    lines = [_line("a", 1, 0.0), _line("a", 1, -0.0), _line("a", None, None), _line("a", None, None), _line("a", None, None)]
    lines += [_line("b", 1, 0.0), _line("a", 2, 1.0), _line("a", 2, 1.0, "ramp agent")] + [_line("c", i, 8.0) for i in range(500)]
    found = duplicate_lines(spark.createDataFrame(lines, RAW_EXTRACT_SCHEMA).repartition(3))
    assert Counter((row.file_path, row.employee_id, row.copies) for row in found.collect()) == {("a", 1, 2): 1, ("a", None, 3): 1}
    steps = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line or "getbit" in line]
    assert "getbit" in steps[1]  # right below the count of whole lines
