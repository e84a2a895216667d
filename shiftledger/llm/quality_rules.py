"""Rules that keep or reject a document by counts over its text and over its host's lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.columns import BLANK, let, without, words
from shiftledger.llm.storage import saved

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


def repeated_words(tokens: Column, width: int = REPEAT_WINDOW) -> Column:
    """How many words lie in windows of ``width`` words that occur twice or more among ``tokens``."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1), at + width) - at))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(windows: Column) -> Column:
        places = F.sort_array(F.transform(windows, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        repeated = lambda rows: F.filter(
            rows, lambda row, i: F.coalesce(row.key == F.get(rows, i - 1).key, F.lit(False)) | F.coalesce(row.key == F.get(rows, i + 1).key, F.lit(False))
        )
        starts = let(places, lambda rows: F.sort_array(F.transform(repeated(rows), lambda row: row.at)))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(starts, covered)).otherwise(0)

    def windows(codes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(codes) - width + 1)
        return F.transform(starts, lambda i: F.xxhash64(F.slice(codes, i, width)))

    codes = F.transform(tokens, lambda word: F.xxhash64(word))
    return let(codes, lambda c: F.when(F.size(c) > width, let(windows(c), count)).otherwise(0))


def _measures(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANK[1:]}"))
    return F.struct(
        F.length(without(text, " \t\n\x0b\f\r")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        let(words(text), lambda found: F.struct(F.size(found).alias("n"), repeated_words(found).alias("repeated"))).alias("words"),
    )


def apply_quality_rules(documents: DataFrame, host: str = "source", line_share: float = 0.1, line_documents: int = 20, depleted: float = 0.7) -> DataFrame:
    """Count what the rules look at in each document and say whether it is kept.

    Returns ``document`` (a struct of the input's columns besides text),
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``text`` without its boilerplate lines, ``boilerplate_chars``, ``base_failed``
    and ``kept``.

    A document fails the base rules with fewer than 20 words or with over 30 %
    of its words in repeated windows. Beyond that, a line counts as boilerplate
    when at least ``line_documents`` documents of its host hold it, which are
    over ``line_share`` of that host's documents; lines are compared in lower
    case, with digits and blanks levelled. A document is rejected when
    boilerplate makes up more than ``depleted`` of its characters in words.

    The counts but ``boilerplate_chars`` are of the whole text. A null text has no
    words, fails and comes back empty; documents without a host share one.
    Repeated rows count as one document and get the same verdict.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    others = F.struct(*[documents[name] for name in documents.columns if name != "text"])
    source = F.coalesce(documents[host].cast("string"), F.lit("")) if host in documents.columns else F.lit("")
    rows = documents.select(
        others.alias("document"),
        F.xxhash64(others, F.col("text")).alias("row_key"),
        source.alias("host"),
        text.cast("string").alias("text"),
    )
    measured = rows.select("document", "row_key", "text", _measures(F.col("text")).alias("m")).select(
        "document", "row_key", "text", F.col("m.words.n").cast("long").alias("n_words"), "m.word_chars", "m.n_symbols", "m.n_dup_lines",
        F.col("m.words.repeated").cast("long").alias("n_repeat_words"),
    )

    level = lambda line: F.lower(F.regexp_replace(F.regexp_replace(line, r"[0-9]+", "0"), f"{BLANK}+", " "))
    chars = lambda line: F.length(without(line, " \t\n\x0b\f\r"))
    key = lambda line: F.xxhash64(F.trim(level(line)))
    line = F.explode(F.transform(F.split("text", "\n"), lambda x: F.struct(key(x).alias("line"), chars(x).alias("chars"))))
    lines = rows.select("row_key", "host", line.alias("x")).where("x.chars > 0").select("row_key", "host", "x.line", "x.chars")
    counted = saved(rows.groupBy("host", "row_key").agg(F.count("*").alias("copies")))
    held = saved(lines.groupBy("host", "line", "row_key").agg(F.max("chars").alias("chars"), F.count("*").alias("times")))
    common = held.groupBy("host", "line").agg(F.count("*").alias("holders")).where(F.col("holders") >= line_documents)
    sizes = counted.groupBy("host").agg(F.count("*").alias("host_documents"))
    common = common.join(sizes, "host").where(F.col("holders") > line_share * F.col("host_documents")).select("host", "line")
    removed = held.join(common, ["host", "line"]).groupBy("row_key")
    removed = removed.agg(F.sum(F.col("chars") * F.col("times")).alias("boilerplate"), F.collect_set("line").alias("common_lines"))
    removed = removed.join(counted.where("copies > 1").select("row_key", "copies"), "row_key", "left")
    removed = removed.select("row_key", (F.col("boilerplate") / F.coalesce("copies", F.lit(1))).cast("long").alias("boilerplate"), "common_lines")

    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    boilerplate = F.coalesce("boilerplate", F.lit(0))
    own_lines = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("common_lines", key(x)))
    cleaned = F.when(F.col("common_lines").isNull(), F.col("text")).otherwise(F.array_join(own_lines, "\n"))
    judged = measured.join(removed, "row_key", "left").withColumns({"text": cleaned, "boilerplate_chars": boilerplate, "base_failed": base_failed})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("boilerplate_chars") <= depleted * F.col("word_chars"))).drop("row_key", "boilerplate", "common_lines")
