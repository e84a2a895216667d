"""Stages of the corpus pipeline on rows whose doc_id is missing or repeated."""

import corpus_pipeline

ITEM = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"


def test_only_the_leaking_row_is_dropped(spark, tmp_path):
    spark.createDataFrame([(7, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"before {ITEM} after"), (None, "a clean text"), (5, f"{ITEM} again"), (5, "another clean text"), (None, None)]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert {tuple(row) for row in kept.collect()} == {rows[1], rows[3], rows[4]}


def test_one_row_of_each_group_of_copies_stays(spark, tmp_path):
    base = [f"word{i}" for i in range(100)]
    copies = [" ".join([*base[:-1], last]) for last in ("red", "green", "blue")]
    rows = [(None, copies[0]), (None, copies[1]), (None, "a text of its own"), (5, "another text that stands alone"), (5, copies[2]), (9, copies[2]), (None, None)]
    kept = corpus_pipeline.keep_one_of_copies(spark, spark.createDataFrame(rows + rows[2:4], "doc_id long, text string"), str(tmp_path)).collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame(rows[2:5] + rows[6:], "doc_id long, text string").collect()))
    unnamed = spark.createDataFrame(rows[:2], "doc_id long, text string")
    assert corpus_pipeline.keep_one_of_copies(spark, unnamed, str(tmp_path)).count() == 1
