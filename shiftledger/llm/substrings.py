"""Remove long byte strings that occur more than once anywhere in the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftledger.llm.exchange import MESSAGE, answers, block_count, into_blocks, packed, rows_of, texts_of, unpacked
from shiftledger.llm.hashing import found_in, mix

#: Length in bytes of the strings that form the first buckets: long enough that texts seldom share one unless they share more.
GRAM = 64
#: Texts are worked on in pieces of so many starting points, so a long text needs no more memory.
PIECE = 1 << 16
_POSITION_BITS = np.uint64(20)


def _refine(buckets: np.ndarray, offset: int) -> np.ndarray:
    """Split the buckets of strings by the bucket of the string that starts ``offset`` bytes later."""
    return mix(buckets[: len(buckets) - offset] * np.uint64(0x9E3779B97F4A7C15) + buckets[offset:])


def _buckets(buckets: np.ndarray, length: int, target: int) -> np.ndarray:
    """Buckets of all strings of ``target`` bytes from those of ``length`` bytes, doubling the length each time."""
    while length < target:
        step = min(length, target - length)
        buckets = _refine(buckets, step)
        length += step
    return buckets


def _leftmost_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value in every window of ``width`` values, the leftmost of equals."""
    tagged = (values >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(values), dtype=np.uint64)
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = tagged
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(back[:count], ahead[width - 1 : width - 1 + count]) & np.uint64((1 << 20) - 1)).astype(np.int64)


class _Runs:
    """The starting points of one piece of text, in runs that share their smallest gram.

    Buckets of whole strings are only worked out for a piece that is asked for them.
    """

    def __init__(self, data: np.ndarray, window: int) -> None:
        self.window, self.width = window, min(GRAM, -(-window // 2))
        self.grams = _buckets(mix(data.astype(np.uint64) + np.uint64(1)), 1, self.width)
        smallest = _leftmost_smallest(self.grams, window - self.width + 1)
        self.size = len(smallest)
        self.first = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
        self.last = np.append(self.first[1:], self.size) - 1
        self.at = smallest[self.first]
        self.gram = mix(self.grams[self.at] >> _POSITION_BITS)

    @cached_property
    def strings(self) -> np.ndarray:
        return _buckets(self.grams, self.width, self.window)

    @cached_property
    def run(self) -> np.ndarray:
        shape = ((self.last - self.first) * (self.window + 1) + self.at - self.first).astype(np.uint64)
        return mix(mix(self.strings[self.first] + shape) + self.strings[self.last] * np.uint64(3))


def _pieces(table: pa.Table, window: int) -> Iterator[tuple[int, int, int, _Runs]]:
    """Every piece of a block's texts: index of the text, first byte in the text, first byte in the block, runs."""
    base = 0
    for i, text in enumerate(texts_of(table)):
        data = np.frombuffer(text, dtype=np.uint8)
        for start in range(0, len(data) - window + 1, PIECE):
            yield i, start, base + start, _Runs(data[start : start + PIECE + window - 1], window)
        base += len(data) + 1


def remove_repeated_substrings(documents: DataFrame, window: int = 400, blocks: int | None = None) -> DataFrame:
    """Remove each byte covered by a ``window``-byte string that also starts anywhere else, same document included.

    Returns ``document`` (a struct of the input's columns besides text),
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary, as a
    cut may split a character). Strings are judged on the input, so all copies
    go. A null text is empty; repeated rows are copies of each other.

    All starting points begin in the bucket of a 64-byte gram: the smallest of
    the string they start. Neighbours in the same bucket form a run, which is
    refined by the buckets of later offsets, each round reusing the last one's
    buckets for twice the length. A run that is alone in its gram's bucket is
    settled and goes no further. The others send a key for the whole run: those
    equal to all others there are settled too. Only runs that differ within a
    bucket are refined to single strings, one run standing for its copies. Bucket identifiers are 64-bit hashes, so they
    agree between machines without a global sort.
    """
    buckets = block_count(documents, blocks)
    docs = into_blocks(documents, buckets)

    def places(key: tuple[pa.Scalar, ...], start: int, at: np.ndarray) -> np.ndarray:
        return (key[0].as_py() << 40) + start + at

    def grams(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return packed(key, ((piece.gram, places(key, start, piece.first)) for _, _, start, piece in _pieces(rows_of(table), window)), buckets)

    def with_shared(table: pa.Table, keys: np.ndarray, of: Callable) -> Iterator[tuple[int, int, int, _Runs, np.ndarray]]:
        """The pieces in which a gram's bucket holds another run, with which of their runs that is."""
        for i, offset, start, piece in _pieces(table, window):
            shared = found_in(keys, of(piece.gram))[0]
            if shared.any():
                yield i, offset, start, piece, shared

    def shared_mark(gram: np.ndarray) -> np.ndarray:
        """The key that tells later rounds that a gram's bucket holds several runs, equal or not."""
        return mix(gram ^ np.uint64(7))

    def runs(key: tuple[pa.Scalar, ...], table: pa.Table, got: pa.Table) -> pa.Table:
        def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for _, _, start, piece, shared in with_shared(rows_of(table), unpacked(got)[0], lambda gram: gram):
                at = places(key, start, piece.first[shared])
                yield piece.run[shared], at
                yield shared_mark(piece.gram[shared]), at
                yield piece.gram[shared], piece.run[shared].view(np.int64)

        return packed(key, found(), buckets)

    def settled(key: tuple, start: int, piece: _Runs, keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which runs are copied as a whole, and which must be refined to single strings."""
        copied, at = found_in(keys, piece.run)
        stands = ~copied
        stands[copied] = owner[at[copied]] == places(key, start, piece.first[copied])
        return copied, stands & found_in(keys, piece.gram)[0]

    def split(got: pa.Table, step: int) -> tuple[np.ndarray, np.ndarray]:
        return unpacked(got.filter(pc.equal(got["step"], step)))

    def covered(first: np.ndarray, last: np.ndarray, chosen: np.ndarray, size: int) -> np.ndarray:
        edges = np.bincount(first[chosen], minlength=size + 1) - np.bincount(last[chosen] + 1, minlength=size + 1)
        return np.cumsum(edges)[:size] > 0

    def strings(key: tuple[pa.Scalar, ...], table: pa.Table, got: pa.Table) -> pa.Table:
        def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            keys, owner = unpacked(got)
            for _, _, start, piece, _ in with_shared(rows_of(table), keys, shared_mark):
                at = np.flatnonzero(covered(piece.first, piece.last, settled(key, start, piece, keys, owner)[1], piece.size))
                yield piece.strings[at], places(key, start, at)

        return packed(key, found(), buckets)

    fields = [("doc_id", T.LongType()), ("n_bytes", T.LongType()), ("n_removed", T.LongType()), ("n_spans", T.LongType()), ("kept", T.BinaryType())]
    result = T.StructType([T.StructField("document", docs.schema["document"].dataType), *(T.StructField(n, k) for n, k in fields)])

    def without_repeats(key: tuple[pa.Scalar, ...], table: pa.Table, got: pa.Table) -> pa.Table:
        table = rows_of(table)
        texts = texts_of(table)
        edges = [None] * len(texts)
        (keys, owner), (repeated, _) = split(got, 1), split(got, 2)
        for i, offset, start, piece, _ in with_shared(table, keys, shared_mark):
            copied, single = settled(key, start, piece, keys, owner)
            starts = covered(piece.first, piece.last, copied, piece.size)
            at = np.flatnonzero(covered(piece.first, piece.last, single & ~copied, piece.size))
            starts[at] = found_in(repeated, piece.strings[at])[0]
            if starts.any():
                if edges[i] is None:
                    edges[i] = np.zeros(len(texts[i]) + 1, dtype=np.int32)
                edges[i][offset : offset + len(starts)] += starts
                edges[i][offset + window : offset + window + len(starts)] -= starts
        n_removed, n_spans, kept = [], [], []
        for text, edge in zip(texts, edges, strict=True):
            gone = np.zeros(len(text), dtype=bool) if edge is None else np.cumsum(edge[:-1]) > 0
            n_removed.append(int(gone.sum()))
            n_spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            kept.append(np.frombuffer(text, dtype=np.uint8)[~gone].tobytes() if n_removed[-1] else text)
        numbers = [pa.array(x, pa.int64()) for x in ([len(t) for t in texts], n_removed, n_spans)]
        return pa.table([table["document"], table["doc_id"], *numbers, pa.array(kept, pa.binary())], names=result.names)

    def ask(got: DataFrame, collect: Callable) -> DataFrame:
        return answers(docs.groupBy("block").cogroup(got.groupBy("block")).applyInArrow(collect, MESSAGE))

    of_runs = ask(answers(docs.groupBy("block").applyInArrow(grams, MESSAGE)), runs)
    both = of_runs.withColumn("step", F.lit(1)).unionByName(ask(of_runs, strings).withColumn("step", F.lit(2)))
    return docs.groupBy("block").cogroup(both.groupBy("block")).applyInArrow(without_repeats, result)
