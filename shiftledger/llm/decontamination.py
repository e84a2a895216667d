"""Find benchmark items in documents, also where some words were changed."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.exchange import NO_ID
from shiftledger.llm.hashing import chunks, found_in, mix, window_hashes, word_codes

#: Items that are sought in one pass over the documents.
ITEMS_AT_ONCE = 20_000
#: Random walks for each window, and positions sampled from each.
WALKS, SAMPLED = 12, 2
_TO_BLANK = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain(text: str | None) -> bytes:
    """Lower case, with everything in ASCII but letters and digits as blanks."""
    return (text or "").lower().encode().translate(_TO_BLANK)


def walk_keys(windows: np.ndarray) -> np.ndarray:
    """Hash keys (a row for each window, a column for each walk) under which windows a few edits apart often meet.

    A walk reads a window in three times as many steps as it has words. At each
    step it notes the word it stands on, then stays or moves on by a random bit
    that depends on the step and the word. After an edit, two walks soon fall
    into step again, so the edit distance becomes a number of differing notes;
    a key is a sample of the notes. Windows are rows of word hashes, equally long.
    """
    count, length = windows.shape
    steps, rows = 3 * length, np.arange(count)[:, None]
    padded = np.concatenate([windows, np.zeros((count, 1), dtype=np.uint64)], axis=1)
    keys, at = np.zeros((count, WALKS), dtype=np.uint64), np.zeros((count, WALKS), dtype=np.int64)
    noted = np.zeros((steps, WALKS), dtype=bool)
    for walk in range(WALKS):
        noted[np.random.Generator(np.random.PCG64([walk, length])).choice(steps, SAMPLED, replace=False), walk] = True
    for step in range(steps):
        word = padded[rows, at]
        if noted[step].any():
            keys[:, noted[step]] = mix(keys[:, noted[step]] + word[:, noted[step]])
        coins = mix(np.arange(step * WALKS + 1, (step + 1) * WALKS + 1, dtype=np.uint64))
        at = np.minimum(at + (((word ^ coins) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(63)).astype(np.int64), length)
    return keys


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between the item and any stretch of the text, and where the best stretch ends."""
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for i, word in enumerate(item):
        changed = row + 1
        changed[1:] = np.minimum(changed[1:], row[:-1] + (text != word))
        changed[0] = i + 1
        row = np.minimum.accumulate(changed - places) + places
    return int(row.min()), int(row.argmin())


class _Items:
    """Benchmark items, with the pieces of which one survives any allowed number of edits."""

    def __init__(self, items: list[tuple[int, str | None]], percent: int) -> None:
        self.ids, self.words, self.edits = [], [], []
        pieces: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for item_id, text in items:
            words = word_codes([plain(text)])[0]
            if len(words):
                edits = len(words) * (100 - percent) // 100
                width = len(words) // (edits + 1)
                for start in range(0, (edits + 1) * width, width):
                    pieces[width].append((int(window_hashes(words[start : start + width], width)[0]), len(self.ids), start))
                self.ids.append(item_id)
                self.words.append(words)
                self.edits.append(edits)
        self.keys = [walk_keys(words[None])[0] for words in self.words]
        self.sizes = np.array([len(words) for words in self.words], dtype=np.int64)
        self.pieces = {}
        for width, found in pieces.items():
            found.sort()
            hashes = np.array([h for h, _, _ in found], dtype=np.uint64)
            self.pieces[width] = hashes, np.array([i for _, i, _ in found]), np.array([s for _, _, s in found])

    def windows(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item-sized windows of the text that hold a piece of an item where the item has it: items and starts."""
        items, starts = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for width, (hashes, item, offset) in self.pieces.items():
            own = window_hashes(codes, width)
            at = np.flatnonzero(found_in(hashes, own)[0])
            low = np.searchsorted(hashes, own[at])
            sizes = np.searchsorted(hashes, own[at], side="right") - low
            piece = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            items.append(item[piece])
            starts.append(np.repeat(at, sizes) - offset[piece])
        return np.concatenate(items), np.concatenate(starts)


def _matches(items: _Items, texts: list[bytes]) -> dict[tuple[int, int], tuple[int, int]]:
    """For each (text, item) found among the texts: the fewest edits, and the word where that match ends."""
    found = []
    for a, b in chunks(texts):
        codes, before = word_codes(texts[a:b])
        for item, start in np.unique(np.stack(items.windows(codes), axis=1), axis=0).tolist():
            text = int(np.searchsorted(before, min(max(start + items.sizes[item] // 2, 0), len(codes) - 1), side="right")) - 1
            slack, first = items.edits[item], int(before[text])
            low, high = max(start - slack, first), min(start + int(items.sizes[item]) + slack, int(before[text + 1]))
            found.append((item, a + text, low - first, start - low, codes[low:high].copy()))
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for length in {int(items.sizes[f[0]]) for f in found}:
        own = [f for f in found if items.sizes[f[0]] == length]
        for part in (own[i : i + 4096] for i in range(0, len(own), 4096)):
            windows = np.zeros((len(part), length), dtype=np.uint64)
            for row, (_, _, _, skip, words) in zip(windows, part, strict=True):
                inside = words[max(skip, 0) :][:length]
                row[: len(inside)] = inside
            met = (walk_keys(windows) == np.array([items.keys[f[0]] for f in part])).any(axis=1)
            for item, text, low, _, words in (part[i] for i in np.flatnonzero(met)):
                edits, end = edit_distance(items.words[item], words)
                if edits <= items.edits[item]:
                    best[text, item] = min(best.get((text, item), (edits, NO_ID)), (edits, low + end))
    return best


def find_items(documents: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """Every benchmark item that a document holds: ``doc_id``, ``item_id``, ``edits`` and ``end_word``.

    An item is found where a stretch of the document turns into it with edits
    (a word put in, left out or changed) to at most 100 - ``percent`` % of its
    words. Case and punctuation do not count. Each document and item give one
    row, for the match with the fewest edits.

    One of an item's pieces survives so few edits unchanged, which tells the
    item-sized windows worth a look. They and the items are embedded by random
    walks; windows that share a sampled key with their item are compared word by
    word. Null texts and items without words match nothing. A document without
    doc_id is reported with a null. The benchmark is sent to the tasks in
    blocks of ITEMS_AT_ONCE items, with one pass over the documents for each.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    blocks = -(-items.count() // ITEMS_AT_ONCE) or 1

    def of_block(block: int) -> DataFrame:
        own = [tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sought = _Items(own, percent)
            for batch in batches:
                ids, found = batch["doc_id"].to_pylist(), _matches(sought, [plain(text) for text in batch["text"].to_pylist()])
                out = [(ids[text], sought.ids[item], edits, end) for (text, item), (edits, end) in found.items()]
                columns = zip(*out, strict=True) if out else [[]] * 4
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "edits", "end_word"])

        return rows.mapInArrow(search, "doc_id long, item_id long, edits long, end_word long")

    return reduce(DataFrame.unionByName, map(of_block, range(blocks)))
