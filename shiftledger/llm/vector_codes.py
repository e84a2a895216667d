"""Compress vectors into short codes: each part of a vector becomes the index of its nearest codebook entry.

The codebooks are fitted by Lloyd's rounds over all vectors. A cover tree over
each block of vectors assigns whole subtrees at once, so most vectors are never
compared with the entries one by one. All arithmetic is on integers: results do
not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from shiftledger.llm.storage import saved

#: A component x counts as floor(SCALE * x), within -LIMIT and LIMIT, so that all sums fit 64 bits.
SCALE, LIMIT = 256, 1 << 27
#: Subtrees of so few vectors are not divided further.
LEAF = 32


class CoverTree(NamedTuple):
    """Points in tree order, and nodes whose points and whose children each lie in one range.

    A node's centre is its first point, and all its points lie within its
    radius. Its children's centres are more than half the radius apart.
    """

    order: np.ndarray
    #: A row for each node: first point, end of points, first child, end of children, squared radius.
    nodes: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray) -> CoverTree:
        order = np.arange(len(points), dtype=np.int32)
        radius = lambda members: int(((points[members] - points[members[0]]) ** 2).sum(axis=1).max())
        nodes = [[0, len(points), 0, 0, radius(order)]]
        for node in nodes:  # grows as nodes are divided
            start, end, _, _, square = node
            if not square or end - start <= LEAF:
                continue
            members, node[2] = order[start:end].copy(), len(nodes)
            while len(members):
                distance = ((points[members] - points[members[0]]) ** 2).sum(axis=1)
                near = 4 * distance <= square
                count = np.count_nonzero(near)
                order[start : start + count] = members[near]
                nodes.append([start, start + count, 0, 0, int(distance[near].max())])
                members, start = members[~near], start + count
            node[3] = len(nodes)
        return cls(order, np.array(nodes, dtype=np.int64))

    def nearest(self, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of points in tree order, as rows (start, end), and the nearest entry of all points in each; ties to the lower index.

        A subtree belongs to its centre's nearest entry if every other one is
        farther from the centre by more than twice the radius. Equal entries
        count as their first. Where points remain in doubt, each is compared
        with all entries.
        """
        entries, first = np.unique(entries, axis=0, return_index=True)
        entries, first = entries[by := np.argsort(first)], first[by]
        nodes, spans, owners = self.nodes[:1], [], []
        while len(nodes):
            distances = _distances(points[nodes[:, 0]], entries)
            best = distances.argmin(axis=1)
            roots = np.sqrt(distances)
            gap = np.partition(roots, 1, axis=1)[:, 1] - roots.min(axis=1) if len(entries) > 1 else np.inf
            # The margin covers the rounding of square roots; it can only send a node on to the exact comparison.
            settled = (nodes[:, 4] == 0) | (gap > 2 * np.sqrt(nodes[:, 4]) + 0.001)
            spans.append(nodes[settled, :2])
            owners.append(best[settled])
            doubtful = nodes[~settled]
            leaves = doubtful[:, 3] == 0
            single = _ranges(doubtful[leaves, 0], doubtful[leaves, 1])
            spans.append(np.stack([single, single + 1], axis=1))
            owners.append(_distances(points[single], entries).argmin(axis=1))
            nodes = self.nodes[_ranges(doubtful[~leaves, 2], doubtful[~leaves, 3])]
        return np.concatenate(spans), first[np.concatenate(owners)]


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each entry."""
    return sum((points[:, i, None] - entries[None, :, i]) ** 2 for i in range(points.shape[1]))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


class Codebooks(NamedTuple):
    """For each part of the vectors, its entries: an array of parts, entries and components."""

    entries: np.ndarray

    @property
    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers, by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def whole_numbers(values: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(values.astype(np.float64) * SCALE), -LIMIT, LIMIT).astype(np.int64)


def _usable(vectors: DataFrame, parts: int) -> DataFrame:
    """Vectors without missing or infinite components that can be cut into equal parts, beside the struct of their other columns."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = vectors.select(F.struct(*(vectors[c] for c in vectors.columns if c != "embedding")).alias("vector"), "embedding")
    return found.where(finite & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0))


def _trees(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """One row for each block of vectors: their other columns, and each part's points and tree."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            numbers = whole_numbers(batch["embedding"].flatten().to_numpy(zero_copy_only=False)).reshape(len(batch), parts, width)
            trees = [CoverTree.over(numbers[:, part]) for part in range(parts)]
            points = [numbers[tree.order, part].astype(np.int32).tobytes() for part, tree in enumerate(trees)]
            whole = pa.array([0, len(batch)], pa.int32())
            yield pa.record_batch({
                "vectors": pa.ListArray.from_arrays(whole, batch["vector"]),
                "points": pa.array([points], pa.list_(pa.binary())),
                "orders": pa.array([[tree.order.tobytes() for tree in trees]], pa.list_(pa.binary())),
                "nodes": pa.array([[tree.nodes.tobytes() for tree in trees]], pa.list_(pa.binary())),
            })

    arrays = [StructField(name, ArrayType(BinaryType())) for name in ("points", "orders", "nodes")]
    return vectors.mapInArrow(build, StructType([StructField("vectors", ArrayType(vectors.schema["vector"].dataType)), *arrays]))


def _read(batch: pa.RecordBatch, width: int) -> Iterator[list[tuple[np.ndarray, CoverTree]]]:
    """For each block of the batch, each part's points in tree order and their tree."""
    for row in batch.select(["points", "orders", "nodes"]).to_pylist():
        yield [
            (np.frombuffer(points, np.int32).reshape(-1, width).astype(np.int64), CoverTree(np.frombuffer(order, np.int32), np.frombuffer(nodes, np.int64).reshape(-1, 5)))
            for points, order, nodes in zip(row["points"], row["orders"], row["nodes"], strict=True)
        ]


def _improved(trees: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry replaced by the mean of the parts nearest to it, rounded down; unused entries stay.

    Tasks send one row for each entry, whatever their number of vectors, so the
    driver receives as many rows as the codebooks have entries.
    """
    parts, size, width = books.entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, size, width), np.int64), np.zeros((parts, size), np.int64)
        for batch in batches:
            for block in _read(batch, width):
                for part, (points, tree) in enumerate(block):
                    spans, owners = tree.nearest(points, books.entries[part])
                    before = np.zeros((len(points) + 1, width), np.int64)
                    np.cumsum(points, axis=0, out=before[1:])
                    np.add.at(sums[part], owners, before[spans[:, 1]] - before[spans[:, 0]])
                    np.add.at(counts[part], owners, spans[:, 1] - spans[:, 0])
        used = np.flatnonzero(counts)
        columns = {"entry": used, "n": counts.ravel()[used]} | {f"s{i}": sums[..., i].ravel()[used] for i in range(width)}
        yield pa.record_batch({name: pa.array(values, pa.int64()) for name, values in columns.items()})

    names = [f"s{i}" for i in range(width)]
    found = trees.mapInArrow(add, ", ".join(f"{name} long" for name in ["entry", "n", *names])).groupBy("entry").agg(*(F.sum(c).alias(c) for c in ["n", *names]))
    entries = books.entries.reshape(-1, width).copy()
    for entry, n, *sums in found.collect():
        entries[entry] = [total // n for total in sums]
    return Codebooks(entries.reshape(books.entries.shape))


def _coded(trees: DataFrame, books: Codebooks) -> DataFrame:
    """Each vector's other columns, with its ``code`` and ``error``."""
    parts, _, width = books.entries.shape
    row = trees.schema["vectors"].dataType.elementType

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(_read(batch, width)):
                vectors = batch["vectors"].slice(i, 1).flatten()
                codes, errors = np.zeros((len(vectors), parts), np.uint8), np.zeros(len(vectors), np.int64)
                for part, (points, tree) in enumerate(block):
                    spans, owners = tree.nearest(points, books.entries[part])
                    places = _ranges(spans[:, 0], spans[:, 1])
                    chosen = np.repeat(owners, spans[:, 1] - spans[:, 0])
                    codes[tree.order[places], part] = chosen
                    errors[tree.order[places]] += ((points[places] - books.entries[part][chosen]) ** 2).sum(axis=1)
                digits = codes.tobytes().hex()
                texts = [digits[at : at + 2 * parts] for at in range(0, len(digits), 2 * parts)]
                yield pa.record_batch({"vector": vectors, "code": pa.array(texts, pa.string()), "error": pa.array(errors)})

    return trees.mapInArrow(assign, StructType([StructField("vector", row), StructField("code", StringType()), StructField("error", LongType())]))


def compress(vectors: DataFrame, parts: int = 16, size: int = 64, rounds: int = 2) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors, and the codebooks that turn them back into vectors.

    Takes ``vec_id``, ``embedding`` and any other columns, which come back as
    the struct ``vector`` beside ``code`` (two hex digits a part) and ``error``
    (squared distance to the decoded vector). Vectors that are null, that hold
    null or infinite components or whose length differs from that of the first
    are dropped. The codebooks start from the ``size`` smallest vec_ids, at most
    256 (missing ones last, ties by components). No usable vectors give no codes
    and empty codebooks. Components beyond 2**19 count as 2**19.
    """
    whole = _usable(vectors, parts)
    seeds = whole.orderBy(F.col("vector.vec_id").asc_nulls_last(), "embedding").limit(size).select("embedding").collect()
    length = len(seeds[0][0]) if seeds else parts
    width = length // parts
    first = whole_numbers(np.array([seed for (seed,) in seeds if len(seed) == length]).reshape(-1, parts, width))
    books = Codebooks(first.transpose(1, 0, 2))
    trees = saved(_trees(whole.where(F.size("embedding") == length), parts, width))
    for _ in range(rounds if seeds else 0):
        books = _improved(trees, books)
    return _coded(trees, books), books
