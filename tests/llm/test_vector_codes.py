"""Vector codes against Lloyd's rounds in plain arrays."""

from collections import Counter

import numpy as np
import pytest

from shiftledger.llm.vector_codes import CoverTree, compress

SCHEMA = "vec_id long, embedding array<float>, vector string"


def plain_codes(vectors: np.ndarray, parts: int, size: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    cut = vectors.reshape(len(vectors), parts, -1).transpose(1, 0, 2)
    books = cut[:, :size].copy()
    for _ in range(rounds + 1):
        distances = ((cut[:, :, None] - books[:, None]) ** 2).sum(axis=-1)
        codes, last = distances.argmin(axis=-1), books.copy()
        for part in range(parts):
            for entry in set(codes[part].tolist()):
                books[part, entry] = cut[part][codes[part] == entry].sum(axis=0) // np.count_nonzero(codes[part] == entry)
    return codes.T, distances.min(axis=-1).sum(axis=0), last


def test_subtrees_lie_within_their_radius_and_centres_apart():
    points = np.random.default_rng(1).integers(-60, 60, (3000, 3))
    tree = CoverTree.over(points)
    assert sorted(tree.order) == list(range(3000)) and len(tree.nodes) > 50
    placed = points[tree.order]
    for start, end, child, last, square in tree.nodes:
        assert ((placed[start:end] - placed[start]) ** 2).sum(axis=1).max() == square
        if last:
            centres = placed[tree.nodes[child:last, 0]]
            apart = ((centres[:, None] - centres[None]) ** 2).sum(axis=-1)
            assert (4 * apart[~np.eye(len(centres), dtype=bool)] > square).all()
            assert tree.nodes[child, 0] == start and tree.nodes[last - 1, 1] == end


@pytest.mark.parametrize("spread", [0.02, 0.3, 4.0])
def test_codes_equal_plain_rounds(spark, spread):
    chance = np.random.default_rng(5)
    vectors = chance.normal(0, spread, (2500, 8)).astype(np.float32)
    vectors[100:900] = vectors[7]
    vectors[3] = vectors[5]
    rows = [(i, vector.tolist(), "x") for i, vector in enumerate(vectors)]
    unusable = [(-1, None, "x"), (-2, [None] * 8, "x"), (-3, [float("nan")] * 8, "x"), (-4, [float("-inf")] + [0.0] * 7, "x"), (-5, [], "x"), (9999, [1.0] * 4, "x")]
    frame = spark.createDataFrame(rows[::-1] + unusable, SCHEMA).repartition(5)
    codes, books = compress(frame, parts=4, size=16, rounds=2)
    want, errors, entries = plain_codes(np.floor(vectors.astype(np.float64) * 256).astype(np.int64), 4, 16, 2)
    assert (books.entries == entries).all()
    found = {(row.vector.vec_id, row.code, row.error) for row in codes.collect()}
    assert found == {(i, bytes(code.tolist()).hex(), error) for i, (code, error) in enumerate(zip(want, errors.tolist()))}


def test_repeated_rows_huge_components_and_empty_tables(spark):
    rows = [(1, [1e30, -1e30], "a"), (1, [1e30, -1e30], "a"), (None, [0.0, 0.5], None)]
    codes, _ = compress(spark.createDataFrame(rows, SCHEMA), parts=2, size=64)
    assert Counter((row.vector.vec_id, row.vector.vector, row.error) for row in codes.collect()) == {(1, "a", 0): 2, (None, None, 0): 1}
    codes, books = compress(spark.createDataFrame([], SCHEMA), parts=2)
    assert codes.count() == 0 and books.entries.size == 0
