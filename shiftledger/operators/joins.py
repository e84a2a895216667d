"""Join operators built on one key-matching helper.

Keys match null to null by default, as the timekeeping pipeline expects.
Spark plans a null-safe equality as an ordinary equi-join (on the value and
its null flag), so these joins still hash- or sort-merge-join, and adaptive
execution can still split a skewed key.

Lookup tables are joined without a broadcast hint: the planner broadcasts a
side only when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``,
and adaptive execution re-checks with the size measured at run time, so a
lookup that grows falls back to a shuffle join instead of exhausting memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Masks of 64 bits each that ``likely_matches`` sends to the tasks, at most.
MASKS = 1 << 18


def _pairs(keys):
    return [(k, k) if isinstance(k, str) else tuple(k) for k in keys]


def join_on(left: DataFrame, right: DataFrame, keys, how: str = "inner",
            null_safe: bool = True) -> DataFrame:
    """Join on ``keys`` (names, or ``(left, right)`` name pairs), dropping the right keys.

    With ``null_safe`` a missing key matches a missing key.
    """
    pairs = _pairs(keys)
    renames = {r: f"__rk{i}" for i, (_, r) in enumerate(pairs)}
    right2 = right.withColumnsRenamed(renames)
    conds = []
    for lk, rk in pairs:
        lc, rc = F.col(lk), F.col(renames[rk])
        conds.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    cond: Column = reduce(lambda a, b: a & b, conds)
    out = left.join(right2, cond, how)
    if how not in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        out = out.drop(*renames.values())
    return out


def new_rows(df: DataFrame, known: DataFrame, keys) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``known`` (null matching null)."""
    return join_on(df, known.select(*[r for _, r in _pairs(keys)]), keys, "left_anti")


def likely_matches(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key``, a 64-bit hash, may occur in ``wanted``: all that do, and a few others.

    Each wanted key sets one of 64 * MASKS bits, which take a few megabytes however
    many keys there are. So rows that match nothing can be dropped where they are
    read, before a join or an aggregate shuffles them.
    """
    place = {"__mask_no": F.pmod(key, F.lit(MASKS)), "__bit": F.pmod(F.shiftright(key, 32), F.lit(64)).cast("int")}
    masks = wanted.select(key).withColumns(place).groupBy("__mask_no").agg(F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__mask"))
    marked = df.withColumns(place).join(F.broadcast(masks), "__mask_no")
    return marked.where(F.getbit("__mask", F.col("__bit")) == 1).select(*df.columns)


def keep_best_source(lines: DataFrame, keys, priority: str, markers: DataFrame | None = None) -> DataFrame:
    """All lines of the best (lowest ``priority``) source of each key, repeats kept.

    ``markers`` optionally adds key/priority pairs that compete without
    contributing lines (a base table that always wins).  The per-key minimum
    is a combinable aggregate, so only one row per key and map task crosses
    the network before the lines are matched back; a hot key is split by the
    adaptive skew-join handling instead of landing in one window partition.
    """
    cand = lines.select(*keys, priority)
    if markers is not None:
        cand = cand.unionByName(markers.select(*keys, priority))
    best = cand.groupBy(*keys).agg(F.min(priority).alias("__best"))
    joined = join_on(lines, best, keys, "inner")
    return joined.where(F.col(priority) == F.col("__best")).drop("__best")


def grid(*dims: DataFrame) -> DataFrame:
    """Every combination of the rows of small dimension tables.

    The result size is the product of the dimension sizes (dates × categories
    × stations × departments for a report), fixed by the calendar and the
    lookups rather than by the number of fact rows.
    """
    return reduce(lambda a, b: a.crossJoin(b), dims)


def complete(grid_df: DataFrame, facts: DataFrame, keys, fill: dict) -> DataFrame:
    """Left-join facts onto a grid and fill the missing measures."""
    out = join_on(grid_df, facts, keys, "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in fill.items()})


def patch(df: DataFrame, override: DataFrame, keys, column: str, override_column: str,
          where: Column | None = None) -> DataFrame:
    """Replace ``column`` by a present override value (optionally only where ``where`` holds)."""
    out = join_on(df, override.select(*[r for _, r in _pairs(keys)], override_column), keys, "left")
    replace = F.col(override_column).isNotNull()
    if where is not None:
        replace = replace & where
    return out.withColumn(column, F.when(replace, F.col(override_column)).otherwise(F.col(column))) \
              .drop(override_column)
