"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftledger.llm.storage import saved

#: Ids of so many different words are kept between texts, in each Python process.
KEPT_WORDS = 1 << 19
#: New words that are tokenised in one call.
WORDS_AT_ONCE = 1 << 13


class WordIds(dict):
    """Little-endian 32-bit token ids of each word learnt."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)

    def learn(self, texts: list[list[bytes]]) -> None:
        """Make sure that all words of the texts are known."""
        new = set().union(*texts).difference(self)
        if len(self) + len(new) > KEPT_WORDS:
            self.clear()
            new = set().union(*texts)
        words = list(new)
        for own in (words[i : i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)):
            found = self.tokenizer.encode([word.decode() for word in own], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, dtype="<u4").tobytes()
            ends = 4 * np.searchsorted(np.array(found.word_ids, dtype=np.int64), np.arange(len(own)), side="right")
            self.update(zip(own, (ids[a:b] for a, b in pairwise([0, *ends.tolist()])), strict=True))


@lru_cache(maxsize=2)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def tokenised(documents: DataFrame, vocabulary: str, end_id: int = 1) -> DataFrame:
    """The documents' ids (binary, 32 bits each) with ``end_id`` behind, and where each starts in its partition.

    ``vocabulary`` is the path of a tokenizer file whose tokens never span
    blanks, readable on every executor, so a text's ids are those of its words.
    """
    others = F.struct(*[documents[name] for name in documents.columns if name != "text"])
    rows = documents.select(F.col("text").cast("string").alias("text"), others.alias("document"))
    fields = [("part", T.IntegerType()), ("part_start", T.LongType()), ("doc_tokens", T.LongType()), ("ids", T.BinaryType())]
    schema = T.StructType([rows.schema["document"], *(T.StructField(n, k) for n, k in fields)])
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part, start = _word_ids(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                texts = [(text or b"").split() for text in rows["text"].cast(pa.binary()).to_pylist()]
                ids_of.learn(texts)
                ids = [b"".join(map(ids_of.__getitem__, words)) + end for words in texts]
                sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                parts = pa.array(np.full(len(ids), part, dtype=np.int32))
                yield pa.record_batch([rows["document"], parts, pa.array(starts), pa.array(sizes), pa.array(ids, pa.binary())], names=schema.names)

    return rows.mapInArrow(encode, schema)


def pack(documents: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Lay all documents end to end and cut the line into sequences of ``length`` tokens.

    Returns a row for each piece of a document in a sequence: ``document`` (a
    struct of the input's columns besides text), ``start`` in the document,
    ``piece_length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``ids`` (binary, 32 bits each). Only the last sequence may be short. A null
    or empty text is the end token alone; repeated rows are packed each.

    The ids are written once. Sums over the partitions give each partition its
    place on the line. They are broadcast, being one small row for each
    partition; nothing else needs an order, so no document moves. A document is
    cut once into all its pieces, so a long text costs no more for each token.
    """
    tokens = saved(tokenised(documents, vocabulary, end_id))
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("part_tokens"))
    ahead = F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")
    placed = tokens.join(F.broadcast(totals.select("part", ahead.alias("ahead"))), "part").withColumn("line", F.col("ahead") + F.col("part_start"))
    last = F.col("line") + F.col("doc_tokens") - 1
    sequences = F.sequence(*(F.floor(x / length).cast("long") for x in (F.col("line"), last)))

    def piece(sequence: Column) -> Column:
        begin = F.greatest(F.col("line"), sequence * length)
        start, size = begin - F.col("line"), F.least(last + 1, (sequence + 1) * length) - begin
        ids = F.substring("ids", (start * 4 + 1).cast("int"), (size * 4).cast("int"))
        return F.struct(
            start.alias("start"), size.alias("piece_length"), F.col("doc_tokens"),
            sequence.alias("sequence_id"), (begin - sequence * length).alias("offset"), ids.alias("ids"),
        )

    return placed.select("document", F.inline(F.transform(sequences, piece)))
