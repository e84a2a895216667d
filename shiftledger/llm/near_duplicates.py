"""Group documents that share most of their five-word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.llm.components import connected
from shiftledger.llm.exchange import NO_ID
from shiftledger.llm.hashing import chunks, mix, window_hashes, word_codes
from shiftledger.llm.storage import saved
from shiftledger.operators.joins import likely_matches

SHINGLE = 5
#: Values of a signature, and how many orders it is sorted in.
VALUES, ORDERS = 20, 10
#: How many rows ahead in an order are compared.
REACH = 3
#: Candidates agree in so many values; at a similarity of 0.8, one in 10**8 pairs does not.
AGREEING = 6
#: Shingles are counted in so many bins, only to put rare ones first; results do not depend on it.
BINS = 1 << 18
_FACTORS = np.random.Generator(np.random.PCG64(6)).integers(0, 1 << 62, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, as ascending hashes."""
    texts = [text.lower() for text in texts]
    for a, b in chunks(texts):
        codes, before = word_codes(texts[a:b])
        shingles = window_hashes(codes, SHINGLE)
        for first, last in zip(before[:-1], before[1:], strict=True):
            if last - first >= SHINGLE:
                yield np.unique(shingles[first : last - SHINGLE + 1])
            else:
                yield window_hashes(codes[first:last], last - first) if last > first else shingles[:0]


def _set_key(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(np.add.reduce(mix(shingles ^ np.uint64(5)), dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def _signature(shingles: np.ndarray) -> bytes:
    """The smallest hash of the set under each of VALUES hash functions."""
    lowest = [np.min(shingles * factor) for factor in _FACTORS]
    return (mix(np.array(lowest)) >> np.uint64(32)).astype(">u4").tobytes()


def signatures(documents: DataFrame) -> DataFrame:
    """doc_id, ``row_key``, ``n_shingles``, ``set_key`` and ``signature`` (null for an empty set) of every document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets([text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "row_key": batch["row_key"], "n_shingles": pa.array(map(len, sets), pa.int64()), "set_key": pa.array(map(_set_key, sets), pa.int64()),
                "signature": pa.array([_signature(s) if len(s) else None for s in sets], pa.binary()),
            })

    return documents.mapInArrow(sign, "doc_id long, row_key long, n_shingles long, set_key long, signature binary")


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows up to REACH apart whose keys start alike, and the partition's first and last rows for its own neighbours."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("tree", pa.int32()), ("key", pa.binary())])
    edge = lambda rows: pa.record_batch([rows["node"], pa.nulls(len(rows), pa.int64()), rows["tree"], rows["key"]], schema=schema)
    tail = None
    for batch in batches:
        if tail is None:
            yield edge(batch.slice(0, REACH))
            rows = pa.Table.from_batches([batch])
        else:
            rows = pa.concat_tables([tail, pa.Table.from_batches([batch])])
        held = 0 if tail is None else len(tail)
        keys = np.frombuffer(b"".join(rows["key"].to_pylist()), dtype=">u4").reshape(-1, VALUES)
        trees, nodes = rows["tree"].to_numpy(), rows["node"].to_numpy()
        for step in range(1, REACH + 1):
            met = (trees[step:] == trees[:-step]) & (keys[step:, 0] == keys[:-step, 0])
            met[: max(0, held - step)] = False
            near = met & ((keys[step:] == keys[:-step]).sum(axis=1) >= AGREEING)
            a, b = nodes[:-step][near], nodes[step:][near]
            yield pa.record_batch([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int32()), pa.nulls(len(a), pa.binary())], schema=schema)
        tail = rows.slice(max(0, len(rows) - REACH)).combine_chunks()
    if tail is not None:
        for rest in tail.to_batches():
            yield edge(rest)


def candidates(nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes that stand close in some order of their signatures: most links, but not all.

    Takes ``node`` and ``signature``. Every order sorts all signatures from
    another value on, so similar sets share long prefixes and meet: crowded
    regions are told apart by deeper values, sparse ones by the first. The
    orders are cut into ranges of rows, not of keys, so a crowded region spans
    tasks; neighbours across a cut are matched in a last step.
    """
    shift = lambda tree: 4 * tree * (VALUES // ORDERS)
    key = lambda tree: F.concat(F.substring("signature", shift(tree) + 1, 4 * VALUES), F.substring("signature", 1, shift(tree)))
    orders = F.array(*(F.struct(F.lit(tree).alias("tree"), key(tree).alias("key")) for tree in range(ORDERS)))
    rows = nodes.select("node", F.explode(orders).alias("o")).select("o.tree", "o.key", "node")
    schema = "a long, b long, tree int, key binary"
    found = saved(rows.repartitionByRange("tree", "key", "node").sortWithinPartitions("tree", "key", "node").mapInArrow(_neighbours, schema))
    cuts = found.where("b is null").select("tree", "key", F.col("a").alias("node")).distinct()
    across = cuts.coalesce(1).sortWithinPartitions("tree", "key", "node").mapInArrow(_neighbours, schema)
    pairs = found.unionByName(across).where("b is not null and a <> b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def deciding_shingles(documents: DataFrame, percent: int) -> DataFrame:
    """The shingles that can decide a similarity and that several sets hold: ``shingle``, ``node``, ``size`` and ``rest``.

    If the shingles of all sets are put in one order, two sets with ``percent`` %
    of their union in common share one of the first 100 - ``percent`` % of each.
    The order is by how many texts hold a shingle, so what many texts share comes
    last and those first ones are few sets' own. ``size`` is the set's size, and
    ``rest`` how many of its shingles come from this one on.
    """
    texts = lambda batch: [text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]
    bins = lambda shingles: (mix(shingles) % np.uint64(BINS)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, dtype=np.int64)
        for batch in batches:
            for shingles in shingle_sets(texts(batch)):
                np.add.at(total, bins(shingles), 1)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bin": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    counted = documents.select("text").mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(BINS, dtype=np.int64)
    held[counted["bin"].to_numpy()] = counted["n"].to_numpy()

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            chosen, nodes, sizes = [np.zeros(0, dtype=np.uint64)], [], []
            for shingles in shingle_sets(texts(batch)):
                node = _set_key(shingles)
                if len(shingles) and node not in seen:
                    seen.add(node)
                    deciding = len(shingles) - -(-percent * len(shingles) // 100) + 1
                    chosen.append(shingles[np.lexsort((shingles, held[bins(shingles)]))[:deciding]])
                    nodes.append(node)
                    sizes.append(len(shingles))
            counts = [len(c) for c in chosen[1:]]
            size = np.repeat(np.array(sizes, dtype=np.int64), counts)
            rest = size - np.concatenate([np.zeros(0, dtype=np.int64), *map(np.arange, counts)])
            yield pa.record_batch({
                "shingle": pa.array(np.concatenate(chosen).view(np.int64)), "node": pa.array(np.repeat(np.array(nodes, dtype=np.int64), counts)),
                "size": pa.array(size), "rest": pa.array(rest, pa.int64()),
            })

    return held_by_several(documents.select("text").mapInArrow(first, "shingle long, node long, size long, rest long"), "node").distinct()


def held_by_several(holders: DataFrame, owner: str) -> DataFrame:
    """The rows of those shingles that occur with different values of ``owner``; rows are shuffled once, by shingle."""
    shingle = Window.partitionBy("shingle")
    spread = holders.withColumns({"low": F.min(owner).over(shingle), "high": F.max(owner).over(shingle)})
    return spread.where("low < high").drop("low", "high")


def between_components(holders: DataFrame, roots: DataFrame) -> DataFrame:
    """The ``holders`` of those shingles that occur in several components, with their ``root``."""
    return held_by_several(holders.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "root")


def _enough(percent: int, one: str, other: str) -> Column:
    """What two sets, or the best of two groups of sets, hold from a shared shingle on can make them similar enough."""
    return (100 + percent) * F.least(f"{one}.rest", f"{other}.rest") >= percent * (F.col(f"{one}.size") + F.col(f"{other}.size"))


def pairs_in_turn(holders: DataFrame, percent: int) -> DataFrame:
    """One node of each component that holds a shingle, paired with those of the next REACH components.

    The pairs grow with the holders and not with their square. They join most of
    what belongs together, so that few components are left to compare in full.
    """
    one = holders.groupBy("shingle", "root").agg(F.min(F.struct("node", "size", "rest")).alias("x"))
    turn = Window.partitionBy("shingle").orderBy("x")
    following = F.array(*(F.lead("x", step).over(turn) for step in range(1, REACH + 1)))
    pairs = one.select("x", following.alias("next")).select("x", F.explode("next").alias("y"))
    return pairs.where(_enough(percent, "x", "y")).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def pairs_across(holders: DataFrame, percent: int) -> DataFrame:
    """All pairs of nodes from different components that can be similar enough, by the shingles they share.

    None is left out: the first shingle, in the common order, that two similar
    sets share leaves enough of both to make up what they must have in common.
    In the smaller set it comes even earlier than in the larger one. Components
    are matched before their nodes, so nodes of one component never meet.
    """
    rows = lambda name: holders.select("shingle", F.col("root").alias(f"{name}_root"), F.struct("node", "size", "rest").alias(name))
    smaller, larger = rows("x").where((100 + percent) * F.col("x.rest") >= 2 * percent * F.col("x.size")), rows("y")
    best = lambda rows, name: rows.groupBy("shingle", f"{name}_root").agg(F.struct(F.min(f"{name}.size").alias("size"), F.max(f"{name}.rest").alias("rest")).alias(name))
    met = best(smaller, "x").join(best(larger, "y"), "shingle").where((F.col("x_root") != F.col("y_root")) & _enough(percent, "x", "y"))
    both = met.select("shingle", "x_root", "y_root").join(smaller, ["shingle", "x_root"]).join(larger, ["shingle", "y_root"])
    close = both.where((F.col("x.size") <= F.col("y.size")) & _enough(percent, "x", "y"))
    return close.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def full_sets(wanted: DataFrame, nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """The whole shingle set of every ``node`` in ``wanted``: ``node`` and ``shingles``.

    Only texts that are likely wanted are shuffled for the join. Repeated rows are
    dropped where it has brought them together, so their larger sets stay in place.
    """
    named = saved(wanted.distinct().join(nodes.select("node", "row_key"), "node"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets([text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]))
            own = pa.array([_set_key(s) == node for s, node in zip(found, batch["node"].to_pylist(), strict=True)], pa.bool_())
            yield pa.record_batch({"node": batch["node"], "shingles": pa.array([s.tobytes() for s in found], pa.binary())}).filter(own)

    texts = likely_matches(documents.select("row_key", "text"), named, "row_key").join(named, "row_key").dropDuplicates(["row_key", "node", "text"])
    return texts.select("node", "text").mapInArrow(sets, "node long, shingles binary")


def confirmed(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have at least ``percent`` % of their union in common."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for one, other in zip(batch["one"], batch["other"], strict=True):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (one, other))
                common = len(np.intersect1d(x, y, assume_unique=True)) if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)) else 0
                alike.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.record_batch({"a": batch["a"], "b": batch["b"]}).filter(pa.array(alike, pa.bool_()))

    pairs = saved(pairs)
    full = saved(full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")), nodes, documents))
    one = pairs.join(full.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a")
    both = one.join(full.select(F.col("node").alias("b"), F.col("shingles").alias("other")), "b")
    return saved(both.select("a", "b", "one", "other").mapInArrow(compare, "a long, b long"))


def linked(nodes: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The nodes that links join to others, as ``node`` and ``root``.

    Neighbours by signature give most links. Every link that is missing then runs
    between two components, and its ends share a shingle that can decide.
    """
    roots = saved(connected(confirmed(candidates(nodes), nodes, documents, percent)))
    holders = saved(deciding_shingles(documents, percent))
    for pairs in (pairs_in_turn, pairs_across):
        holders = saved(between_components(holders.select("shingle", "node", "size", "rest"), roots))
        more = confirmed(pairs(holders, percent), nodes, documents, percent)
        if not more.isEmpty():
            roots = saved(connected(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more)))
    return roots


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Which documents are near copies: doc_id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of distinct five-word shingles, with
    A-Z in lower case, have at least ``percent`` % of their union in common. A
    component is what links reach; its smallest doc_id names it and is kept.
    A text with fewer words is one shingle. A text without words, or null,
    is linked with nothing. Rows that repeat a doc_id each get a row; a row
    without doc_id counts as the last, and stays if it is alone.

    Equal sets are one node from the start. Links between nodes are sought
    among neighbours in several orders of their signatures, then between the
    components so found by the shingles that decide, and confirmed on the full
    sets. That second search leaves no link out.
    """
    rows = documents.select(
        F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row_key"), F.col("text").cast("string").alias("text")
    )
    signed = saved(signatures(rows))
    nodes = signed.where("signature is not null").groupBy(F.col("set_key").alias("node"))
    nodes = saved(nodes.agg(F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"), F.first("signature").alias("signature")))
    roots = linked(nodes, rows, percent)
    placed = nodes.join(roots, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    lowest = placed.groupBy("root").agg(F.min("doc_id").alias("component"))
    named = placed.join(lowest, "root").select(F.col("node").alias("set_key"), "component")
    alone = F.col("signature").isNull()
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("component"))
    public = lambda doc_id: F.when(doc_id < NO_ID, doc_id)
    judged = signed.join(named, "set_key", "left").withColumn("component", component)
    return judged.select(
        public(F.col("doc_id")).alias("doc_id"), "n_shingles", public(F.col("component")).alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept")
    )
