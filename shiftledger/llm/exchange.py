"""Find keys that several owners hold, without bringing a key's holders together.

Documents are dealt into blocks. Each block sends every distinct key it holds
once, with the smallest and the largest owner it has seen, to the bucket of
that key; the bucket answers each block with those of its keys that more than
one owner holds. A key that a third of all documents hold thus counts once a
block, so no bucket outgrows the others, and messages are packed arrays, a
row for each block and bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE = "bucket int, block int, keys binary, low binary, above binary"
ANSWER = "block int, keys binary, low binary"
NO_ID = (1 << 63) - 1


def into_blocks(documents: DataFrame, blocks: int) -> DataFrame:
    """The documents as (block, doc_id, text, document), where ``document`` holds the columns besides text.

    A row without doc_id counts as the last one. The text helps to choose the
    block, so rows that lack a doc_id or share one are dealt over all blocks.
    """
    others = [documents[name] for name in documents.columns if name != "text"]
    return documents.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"),
        F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.struct(*others).alias("document"),
    )


def block_count(documents: DataFrame, blocks: int | None) -> int:
    """How many blocks and buckets to use: ``spark.sql.shuffle.partitions``, which sizes partitions to the input, unless given."""
    return blocks or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def to_bytes(array: np.ndarray) -> bytes:
    """64-bit numbers with all their first bytes in front, then all second ones and so on, which compresses well."""
    return array.view(np.uint8).reshape(-1, 8).T.tobytes()


def from_bytes(packed_arrays: list[bytes], kind: type) -> np.ndarray:
    """The numbers of several packed arrays in a row."""
    arrays = [np.frombuffer(x, dtype=np.uint8).reshape(8, -1).T for x in packed_arrays]
    return np.ascontiguousarray(np.concatenate([np.zeros((0, 8), dtype=np.uint8), *arrays])).view(kind).ravel()


def rows_of(table: pa.Table) -> pa.Table:
    """The rows of a block in an order that does not depend on how they arrived."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def texts_of(table: pa.Table) -> list[bytes]:
    """The texts as UTF-8; a null text is empty."""
    return [text or b"" for text in table["text"].cast(pa.binary()).to_pylist()]


def messages(block: int, keys: np.ndarray, owners: np.ndarray, buckets: int) -> pa.Table:
    """A block's distinct keys with their smallest owners and the largest ones' distance, cut by bucket."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
    low, high = (f.reduceat(owners, first) if len(keys) else owners for f in (np.minimum, np.maximum))
    keys = keys[first]
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    used = np.flatnonzero(cuts[1:] > cuts[:-1])
    cut = lambda array: pa.array([to_bytes(array[cuts[b] : cuts[b + 1]]) for b in used], pa.binary())
    return pa.table({
        "bucket": pa.array(used, pa.int32()), "block": pa.array(np.full(len(used), block), pa.int32()),
        "keys": cut(keys), "low": cut(low), "above": cut(high - low),
    })


def _answer(table: pa.Table) -> pa.Table:
    """To each block that wrote to this bucket: its keys that have several owners, with the smallest one."""
    unpack = lambda name, kind: from_bytes(table[name].to_pylist(), kind)
    keys, low, above = unpack("keys", np.uint64), unpack("low", np.int64), unpack("above", np.int64)
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    smallest = np.minimum.reduceat(low[order], first)
    several = smallest != np.maximum.reduceat((low + above)[order], first)
    sizes = np.diff(np.append(first, len(keys)))
    shared, owner = np.empty(len(keys), dtype=bool), np.empty(len(keys), dtype=np.int64)
    shared[order], owner[order] = np.repeat(several, sizes), np.repeat(smallest, sizes)
    ends = np.cumsum([len(x) // 8 for x in table["keys"].to_pylist()])
    out = [(a, b, shared[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
    return pa.table({
        "block": table["block"],
        "keys": pa.array([to_bytes(keys[a:b][m]) for a, b, m in out], pa.binary()),
        "low": pa.array([to_bytes(owner[a:b][m]) for a, b, m in out], pa.binary()),
    }).filter(pa.array([bool(m.any()) for _, _, m in out]))


def answers(sent: DataFrame) -> DataFrame:
    """The buckets' answers (block, keys, low) to the messages."""
    return sent.groupBy("bucket").applyInArrow(_answer, ANSWER)


def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All answers to one block: the keys in ascending order and their smallest owners."""
    keys = from_bytes(table["keys"].to_pylist(), np.uint64)
    order = np.argsort(keys)
    return keys[order], from_bytes(table["low"].to_pylist(), np.int64)[order]


def send(blocks: DataFrame, collect: Callable[[pa.Table], Iterator[tuple[np.ndarray, np.ndarray]]], buckets: int) -> DataFrame:
    """Messages with the (keys, owners) that ``collect`` finds in each block."""

    def of_block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return packed(key, collect(rows_of(table)), buckets)

    return blocks.groupBy("block").applyInArrow(of_block, MESSAGE)


def packed(key: tuple[pa.Scalar, ...], found: Iterator[tuple[np.ndarray, np.ndarray]], buckets: int) -> pa.Table:
    """One block's messages from the arrays found in its parts."""
    parts = [(np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)), *found]
    return messages(key[0].as_py(), np.concatenate([k for k, _ in parts]), np.concatenate([o for _, o in parts]), buckets)


def send_again(blocks: DataFrame, answered: DataFrame, collect: Callable, buckets: int) -> DataFrame:
    """Messages with what ``collect`` finds in each block and the answers it got before."""

    def of_block(key: tuple[pa.Scalar, ...], table: pa.Table, got: pa.Table) -> pa.Table:
        return packed(key, collect(rows_of(table), *unpacked(got)), buckets)

    return blocks.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(of_block, MESSAGE)
