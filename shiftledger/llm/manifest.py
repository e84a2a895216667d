"""A signed list of a dataset's rows: one digest names the whole, and a short proof ties each row to it.

Every row is a leaf. The leaves of a group (such as a source) are hashed in
runs of three until one digest is left, the groups' digests likewise. With the
root and its own proof, a row can be checked without any other row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.llm.storage import saved

#: So many nodes are hashed into the one above them.
RUN = 3


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two rows read alike; a null is ``-``."""
    sized = lambda text: F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
    return F.sha2(F.concat(*(F.coalesce(sized(value.cast("string")), F.lit("-")) for value in values)), 256)


def _digest(parts: Column) -> Column:
    """SHA-256 over the hexadecimal text of an array of digests, as bytes."""
    return F.unhex(F.sha2(F.array_join(F.transform(parts, lambda part: F.lower(F.hex(part))), ""), 256))


def _numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """The rows with their ``position`` in their group and the group's ``size``.

    Rows are sorted over all tasks and written, so that a group of any size is
    spread over files; a row's position is its place in its file after the
    group's rows in earlier files.
    """
    table = saved(rows.orderBy(group, *order))
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    placed = table.select("*", F.struct(part.alias("part"), F.col("_metadata.file_name").alias("name")).alias("file"), F.col("_metadata.row_index").alias("line"))
    shares = placed.groupBy(F.col(group).alias("of"), F.col("file").alias("in")).agg(F.count("*").alias("n"), F.min("line").alias("first"))
    whole = Window.partitionBy("of")
    before = F.sum("n").over(whole.orderBy("in")) - F.col("n") - F.col("first")
    shares = shares.select("of", "in", before.alias("before"), F.sum("n").over(whole).alias("size"))
    found = placed.join(shares, F.col(group).eqNullSafe(F.col("of")) & (F.col("file") == F.col("in")))
    return found.select(*rows.columns, (F.col("line") + F.col("before")).alias("position"), "size")


def _runs(leaves: DataFrame) -> list[DataFrame]:
    """For each level of the trees from the leaves up: every run's ``children``, and the node above them.

    A node is known by tree, level and position. The number of levels grows
    with the logarithm of the largest tree; each is written before the next.
    """
    levels: list[DataFrame] = []
    nodes = leaves.select("tree", "position", "size", "digest")
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        largest = -(-largest // RUN)
        above = nodes.where("size > 1").groupBy("tree", F.floor(F.col("position") / RUN).alias("position"), F.ceil(F.col("size") / RUN).alias("size"))
        runs = above.agg(F.array_sort(F.collect_list(F.struct("position", "digest"))).alias("children"))
        levels.append(saved(runs.select("tree", F.lit(len(levels) + 1).alias("level"), "position", "size", "children", _digest(F.col("children.digest")).alias("digest"))))
        nodes = levels[-1]
    return levels


def _steps(runs: DataFrame) -> DataFrame:
    """For each child of a run, the way to the node above it: the digests to its left and right."""
    join = lambda nodes: F.aggregate(nodes, F.lit(b""), lambda found, node: F.concat(found, node["digest"]))
    step = F.struct(
        join(F.filter("children", lambda node: node["position"] < F.col("child.position"))).alias("left"),
        join(F.filter("children", lambda node: node["position"] > F.col("child.position"))).alias("right"),
    )
    children = runs.select("tree", "level", "children", F.explode("children").alias("child"))
    return children.select("tree", (F.col("level") - 1).alias("level"), F.col("child.position").alias("position"), F.array(step).alias("path"))


def _paths(leaves: DataFrame) -> DataFrame:
    """``path`` of each leaf (tree, position) of several trees: the digests beside it on every level up to the root, and ``root``.

    Nodes above the leaves hold the steps towards an ancestor. Joined with that
    ancestor's own row, they reach twice as far, until all reach their root; the
    leaves then take the path of the node above them. So the joins grow with the
    logarithm of a tree's height, and a proof is never walked level by level.
    """
    levels = _runs(leaves)
    lone = leaves.where("size = 1").select("tree", "position", F.array().cast("array<struct<left: binary, right: binary>>").alias("path"), F.col("digest").alias("root"))
    if not levels:
        return lone
    roots = lone.select("tree", "root")
    for runs in levels:
        roots = roots.unionByName(runs.where("size = 1").select("tree", F.col("digest").alias("root")))
    upper = leaves.sparkSession.createDataFrame([], _steps(levels[0]).schema)
    for runs in levels[1:]:
        upper = upper.unionByName(_steps(runs))
    reach = 1
    while reach < len(levels) - 1:
        upper = saved(upper)
        ancestors = upper.where(F.col("level") > reach).select(
            F.col("tree").alias("of"), (F.col("level") - reach).alias("below"), F.col("position").alias("ancestor"), F.col("path").alias("further")
        )
        meets = F.col("tree").eqNullSafe(F.col("of")) & (F.col("level") == F.col("below")) & (F.floor(F.col("position") / RUN**reach) == F.col("ancestor"))
        upper = upper.join(ancestors, meets, "left").select("tree", "level", "position", F.concat("path", F.coalesce("further", F.array())).alias("path"))
        reach *= 2
    above = upper.where("level = 1").select(F.col("tree").alias("of"), F.col("position").alias("parent"), F.col("path").alias("further"))
    first = _steps(levels[0])
    meets = F.col("tree").eqNullSafe(F.col("of")) & (F.floor(F.col("position") / RUN) == F.col("parent"))
    whole = first.join(above, meets, "left").select("tree", "position", F.concat("path", F.coalesce("further", F.array())).alias("path"))
    named = whole.join(roots.select(F.col("tree").alias("of"), "root"), F.col("tree").eqNullSafe(F.col("of")))
    return named.select("tree", "position", "path", "root").unionByName(lone)


def manifest(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Every row's place in the manifest: its columns as the struct ``row``, with ``path``, ``subroot`` and ``root``.

    Takes a column ``leaf`` (see :func:`leaf_digest`), the groups' column and
    the one that orders a group's rows. Groups are ordered by name. Rows without
    a group form one, which comes first; so do rows without an order in their
    group. Rows with equal order follow each other by leaf, so repeated rows
    change neither the result nor the root's dependence on rows alone. An empty
    table has no root and gives no rows.
    """
    keyed = rows.select(F.struct(*(rows[c] for c in rows.columns)).alias("row"), rows[group].alias("tree"), rows[order].alias("rank"), F.unhex(rows["leaf"]).alias("digest"))
    leaves = saved(_numbered(saved(keyed), "tree", ["rank", "digest"]))
    paths = _paths(leaves).withColumnsRenamed({"tree": "of", "position": "place"})
    below = leaves.join(paths, F.col("tree").eqNullSafe(F.col("of")) & (F.col("position") == F.col("place"))).select("row", "tree", "path", F.col("root").alias("subroot"))
    below = saved(below)
    groups = below.select("tree", "subroot").distinct().select(F.lit(0).alias("all"), F.col("tree").alias("group"), F.col("subroot").alias("digest"))
    tops = saved(_numbered(groups, "all", ["group"]).withColumnRenamed("all", "tree"))
    upper = _paths(tops).select(F.col("position").alias("place"), F.col("path").alias("further"), "root")
    upper = tops.join(upper, F.col("position") == F.col("place")).select("group", "further", "root")
    text = lambda digest: F.lower(F.hex(digest))
    found = below.join(upper, F.col("tree").eqNullSafe(F.col("group")))
    return found.select("row", F.concat("path", "further").alias("path"), text(F.col("subroot")).alias("subroot"), text(F.col("root")).alias("root"))


def proof_digest(path: Column) -> Column:
    """SHA-256 over all digests of a path, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.lower(F.hex(F.concat(step["left"], step["right"])))), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to; another than the manifest's if the row was changed."""
    text = lambda digest: F.lower(F.hex(digest))
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(text(step["left"]), below, text(step["right"])), 256))
