"""Turn raw documents into training sequences, stage by stage.

Each stage takes (spark, documents, data folder), works on all documents that
the one before kept, and returns the documents it keeps, with their columns;
the last returns the packed pieces. ``run`` writes every stage's result, so a
lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.decontamination import find_items
from shiftledger.llm.jobs import vocabulary
from shiftledger.llm.near_duplicates import near_duplicates
from shiftledger.llm.packing import pack
from shiftledger.llm.passages import remove_repeated_passages
from shiftledger.llm.quality_classifier import classify, fit
from shiftledger.llm.storage import saved


def row_key() -> Column:
    """Tells rows apart whose doc_id is missing or repeated; only rows with equal doc_id and text share a key."""
    return F.xxhash64("doc_id", "text")


def keep_good(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that are neither unreadable nor abusive; texts without words stay."""
    scorer = fit(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return classify(documents, scorer).where("kept").select("document.*")


def keep_one_of_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, one row: that with the smallest doc_id; a row without doc_id counts as the last."""
    keyed = documents.select(row_key().alias("row_key"), "doc_id", "text")
    groups = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = groups.join(keyed.select("row_key", "doc_id").distinct(), "row_key").groupBy("component_id").agg(F.min(order).alias("first"))
    rows = documents.select(F.struct("*").alias("document"), row_key().alias("row_key"))
    return rows.join(first.select("first.row_key"), "row_key", "left_semi").dropDuplicates(["row_key"]).select("document.*")


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages of 50 words and more that an earlier one holds."""
    cut = remove_repeated_passages(documents, window=50)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*((new[name] if name in new else F.col("document")[name]).alias(name) for name in documents.columns))


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = find_items(documents.select(row_key().alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    rows = documents.select(F.struct("*").alias("document"), row_key().alias("row_key"))
    return rows.join(found.select(F.col("doc_id").alias("row_key")).distinct(), "row_key", "left_anti").select("document.*")


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 2048 tokens: a row with the ids of each document's piece, and its place."""
    pieces = pack(documents, vocabulary("word_bpe_49k.json"))
    return pieces.select("document.doc_id", "sequence_id", "offset", "start", F.col("piece_length").alias("length"), "doc_tokens", "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_copies),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the documents of the folder."""
    result = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        result = saved(stage(spark, result, folder))
    return result
