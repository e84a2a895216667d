"""The manifest against a tree built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shiftledger.llm.manifest import folded, leaf_digest, manifest, proof_digest

SCHEMA = "doc_id long, source string, text string, path string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values) -> str:
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in values))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over the leaves, and each leaf's steps to it."""
    paths, nodes, below = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        for start in range(0, len(nodes), 3):
            run = nodes[start : start + 3]
            for i in range(len(run)):
                for leaf in below[start + i]:
                    paths[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
        below = [sum(below[i : i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def made_up_rows(sizes: dict) -> list[tuple]:
    """Invented rows of sources with so many rows each."""
    return [(i * 7 % 1000, source, None if i % 5 == 0 else f"né {i}", "p") for source, size in sizes.items() for i in range(size)]


@pytest.mark.parametrize("sizes", [{"b": 100, None: 4, "a": 1, "é": 28, "": 10}, {"b": 1}, {"a": 1, "b": 1}, {None: 82}, {f"s{i}": 1 + i % 4 for i in range(30)}])
def test_manifest_equals_plain_tree(spark, sizes):
    rows = made_up_rows(sizes)
    rows += [row for row in rows if row[1] == "b"][:1] * 3  # repeated rows
    frame = spark.createDataFrame(rows[::-1], SCHEMA).repartition(4)
    keyed = frame.withColumns({"leaf": leaf_digest([F.col("doc_id"), F.col("source"), F.col("text")]), "changed": leaf_digest([F.col("doc_id")])})
    found = manifest(keyed, "source", "doc_id").select(
        "row.doc_id", "row.source", "subroot", "root", proof_digest(F.col("path")), folded(F.col("row.leaf"), F.col("path")), folded(F.col("row.changed"), F.col("path"))
    )
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], plain_leaf(*row[:3])))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [plain_tree([leaf for _, leaf in sorted(groups[name])]) for name in names]
    root, upper = plain_tree([subroot for subroot, _ in trees])
    expected = []
    for name, (subroot, paths), above in zip(names, trees, upper):
        for (doc_id, _), path in zip(sorted(groups[name]), paths):
            broken = plain_leaf(doc_id)
            for left, right in path + above:
                broken = digest(left, broken, right)
            expected.append((doc_id, name, subroot, root, digest(*(left + right for left, right in path + above)), root, broken))
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_empty_tables_give_no_rows(spark):
    frame = spark.createDataFrame([], SCHEMA).withColumn("leaf", F.lit("00"))
    assert manifest(frame, "source", "doc_id").count() == 0


def test_leaves_tell_nulls_and_neighbouring_values_apart(spark):
    rows = spark.createDataFrame([(None, "ab"), ("-", "ab"), ("a", "b"), ("", "ab")], "x string, y string")
    assert rows.select(leaf_digest([F.col("x"), F.col("y")])).distinct().count() == 4
