"""Remove passages that an earlier document already holds, word by word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shiftledger.llm.exchange import answers, block_count, into_blocks, rows_of, send, send_again, texts_of, unpacked
from shiftledger.llm.hashing import chunks, found_in, window_hashes, word_codes

#: A word with the blanks behind it.
_WORD = re.compile(rb"[^ \t-\r]+[ \t-\r]*")
#: Difference covers: for any two residues of the period, some shift takes both into the set.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}


def _parts(table: pa.Table, window: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For parts of a block: first and last text, word hashes, words before each text, and each word's text."""
    texts = texts_of(table)
    for a, b in chunks(texts):
        codes, before = word_codes(texts[a:b])
        yield a, b, codes, before, np.repeat(np.arange(b - a), np.diff(before))


def _inside(owner: np.ndarray, width: int) -> np.ndarray:
    """Which windows of ``width`` words lie in one text."""
    return owner[: max(0, len(owner) - width + 1)] == owner[width - 1 :]


def remove_repeated_passages(documents: DataFrame, window: int = 13, blocks: int | None = None) -> DataFrame:
    """Remove each word covered by a window of ``window`` words that also starts in a document with a smaller doc_id.

    Returns ``document`` (a struct of the input's columns besides text),
    ``doc_id``, ``n_words``, ``n_removed`` and ``text``, from which the words and the
    blanks behind them are cut. Windows are judged on the input, so the first
    document of those that share a passage keeps it.

    Anchors, which are shorter windows, are hashed only where the word's
    position modulo a period lies in a difference cover. Wherever two
    documents share a whole window, some anchor inside it lies at the same
    distance in both, so only windows around shared anchors are compared.

    A null text has no words and comes back empty. Rows that repeat a doc_id do not count as
    earlier than each other; a row without doc_id counts as the last.
    Windows are compared by 64-bit hashes.
    """
    period = max(p for p in COVERS if p <= max(1, (window + 1) // 2))
    cover, width = np.isin(np.arange(period), COVERS[period]), window - period + 1
    buckets = block_count(documents, blocks)
    docs = into_blocks(documents, buckets)

    def anchors(codes: np.ndarray, before: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = (np.arange(len(codes)) - before[owner]) % period
        at = np.flatnonzero(cover[at[: max(0, len(codes) - width + 1)]] & _inside(owner, width))
        return at, window_hashes(codes, width)[at]

    def all_anchors(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids = table["doc_id"].to_numpy()
        for a, _, codes, before, owner in _parts(table, window):
            at, keys = anchors(codes, before, owner)
            yield keys, ids[a + owner[at]]

    def windows_near_anchors(table: pa.Table, shared: np.ndarray, _: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids = table["doc_id"].to_numpy()
        for a, _, codes, before, owner in _parts(table, window):
            at, keys = anchors(codes, before, owner)
            marks = np.zeros(len(codes) + period + 1, dtype=np.int64)
            marks[at[found_in(shared, keys)[0]] + 1] = 1
            marks = np.cumsum(marks)
            inside = _inside(owner, window)
            at = np.flatnonzero(inside & (marks[period : period + len(inside)] > marks[: len(inside)]))
            yield window_hashes(codes, window)[at], ids[a + owner[at]]

    others = T.StructField("document", docs.schema["document"].dataType)
    fields = [T.StructField(n, k) for n, k in (("doc_id", T.LongType()), ("n_words", T.LongType()), ("n_removed", T.LongType()), ("text", T.StringType()))]
    result = T.StructType([others, *fields])

    def without_repeats(table: pa.Table, got: pa.Table) -> pa.Table:
        table, (shared, first) = rows_of(table), unpacked(got)
        ids, texts = table["doc_id"].to_numpy(), texts_of(table)
        n_words, n_removed, kept = [], [], []
        for a, b, codes, before, owner in _parts(table, window):
            inside = _inside(owner, window)
            hit, at = found_in(shared, window_hashes(codes, window))
            hit &= inside
            hit[hit] = first[at[hit]] < ids[a + owner[: len(hit)][hit]]
            edges = np.zeros(len(codes) + window, dtype=np.int64)
            edges[: len(hit)] += hit
            edges[window : window + len(hit)] -= hit
            keep = np.cumsum(edges)[: len(codes)] == 0
            for i in range(a, b):
                own = keep[before[i - a] : before[i - a + 1]]
                n_words.append(len(own))
                n_removed.append(int(len(own) - own.sum()))
                kept.append(b"".join(compress(_WORD.findall(texts[i]), own.tolist())) if n_removed[-1] else texts[i])
        columns = [table["document"], table["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        return pa.table(columns, names=result.names)

    shared = answers(send(docs, all_anchors, buckets))
    earlier = answers(send_again(docs, shared, windows_near_anchors, buckets))
    return docs.groupBy("block").cogroup(earlier.groupBy("block")).applyInArrow(without_repeats, result)
