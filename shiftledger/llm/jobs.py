"""Corpus jobs over the tables of a data folder; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.columns import BLANK
from shiftledger.llm.decontamination import find_items
from shiftledger.llm.near_duplicates import near_duplicates
from shiftledger.llm.packing import pack
from shiftledger.llm.passages import remove_repeated_passages
from shiftledger.llm.personal_data import listed, personal_data
from shiftledger.llm.quality_classifier import classify, fit
from shiftledger.llm.quality_rules import apply_quality_rules
from shiftledger.llm.storage import saved
from shiftledger.llm.substrings import remove_repeated_substrings
from shiftledger.llm.tokens import token_count
from shiftledger.llm.url_filter import Rule, filter_urls
from shiftledger.llm.vector_codes import compress

#: Hosts and paths that editors have judged.
URL_RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that 13-word windows of earlier documents already hold, removed."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace("text", f"{BLANK}+", " "))
    return remove_repeated_passages(documents).select("document.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that 400-byte strings found elsewhere cover, removed."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_substrings(documents).select(
        "document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def document_tokens(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), vocabulary("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return pack(documents, vocabulary("word_bpe_49k.json")).select(
        "document.doc_id", "start", F.col("piece_length").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, with the written rule that decided."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, URL_RULES).select("page.page_id", "host", "path", "rule", "verdict", "template", "purity")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules for each document, and whether it is kept."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return apply_quality_rules(documents).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "boilerplate_chars"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with at least 85 % of their shingles in common, and which one of each is kept."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), percent=85)


def classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is unreadable or abusive, and whether it is kept."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scorer = fit(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return classify(documents, scorer).select("document.doc_id", "unreadable", "abusive", "kept")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents hold, verbatim or with up to a fifth of the words edited."""
    return find_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: how many of each common kind, a digest of their places, and all places."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = documents.select("doc_id", personal_data(F.col("text")).alias("found"))
    kinds = ("email", "ip", "card", "phone")
    count = lambda kind: F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    common = listed(F.filter("found", lambda span: span["kind"].isin(*kinds)))
    return found.select("doc_id", *map(count, kinds), F.sha2(common, 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding as a code of 16 parts, with its error and that of all embeddings with its label."""
    codes, books = compress(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label"))
    coded = saved(codes.select("vector.vec_id", "code", "error", "vector.label"))
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    found = coded.join(totals, F.col("label").eqNullSafe(F.col("of")))
    return found.select("vec_id", "code", "error", "label_error", F.lit(books.digest).alias("codebooks_sha256"))
