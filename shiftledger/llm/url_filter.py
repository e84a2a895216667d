"""Allow or block pages by their address: written rules first, then what the rules show about page templates."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.storage import saved


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, on paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Name of the longest rule that fits, or null."""
    fits = lambda rule: ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
    longest = sorted(rules, key=lambda rule: -len(rule.name))
    return F.coalesce(*(F.when(fits(rule), F.lit(rule.name)) for rule in longest), F.lit(None).cast("string"))


def templates(paths: DataFrame, depth: int, few: int) -> DataFrame:
    """Add ``template``: the path with variable segments as ``*``, level by level down each host's tree.

    A segment with a digit is variable. So are all segments below a node where
    they seldom recur: where the different ones outnumber the square root of the
    node's paths, ``few`` of them aside. Levels beyond ``depth`` are one ``**``.
    Each level is written before the next, which reads it twice, and so are its
    nodes, so that a host with very many paths can be joined in parts.
    """
    segment = lambda i: F.coalesce(F.get(F.col("segments"), F.lit(i)), F.lit(""))
    tree = paths.withColumns({"segments": F.filter(F.split("path", "/"), lambda x: x != ""), "template": F.lit("")})
    for i in range(depth):
        plain = tree.withColumn("segment", F.when(segment(i).rlike("[0-9]"), "*").otherwise(segment(i)))
        children = F.greatest(F.approx_count_distinct("segment", 0.02) - few, F.lit(0))
        nodes = saved(plain.groupBy("host", "template").agg((children * children > F.count("*")).alias("variable")))
        variable = F.col("variable") & (F.col("segment") != "")
        named = F.when(F.col("segment") == "", F.col("template")).otherwise(F.concat("template", F.lit("/"), F.when(variable, "*").otherwise(F.col("segment"))))
        tree = saved(plain.join(nodes, ["host", "template"]).withColumn("template", named).drop("variable", "segment"))
    return tree.withColumn("template", F.when(F.size("segments") > depth, F.concat("template", F.lit("/**"))).otherwise(F.col("template"))).drop("segments")


def branch_purity(branches: DataFrame, prior: float, weight: float) -> DataFrame:
    """``purity`` of each branch (host, template, ``allowed``, ``blocked``): its own, or that of the similar branches it is merged with.

    Branches of a host that differ in their first segment only are similar if
    their counts could come from one share of allowed pages: the usual test at
    5 % against all of them together. A branch without judged pages is not
    merged, so that nothing is blocked for what its neighbours are.
    """
    pure = lambda allowed, blocked: (allowed + prior * weight) / (allowed + blocked + weight)
    shaped = branches.withColumn("shape", F.regexp_replace("template", r"^/[^/]+", "/*"))
    total = lambda frame: frame.groupBy("host", "shape").agg(F.sum("allowed").alias("all_allowed"), F.sum("blocked").alias("all_blocked"))
    judged = F.col("allowed") + F.col("blocked")
    share = pure(F.col("all_allowed"), F.col("all_blocked"))
    alike = (judged > 0) & (F.pow(F.col("allowed") - judged * share, F.lit(2)) <= 3.84 * judged * share * (1 - share))
    tested = shaped.join(saved(total(shaped)), ["host", "shape"]).withColumn("alike", alike).drop("all_allowed", "all_blocked")
    tested = saved(tested)
    merged = tested.join(saved(total(tested.where("alike"))), ["host", "shape"], "left")
    purity = F.when(F.col("alike"), share).otherwise(pure(F.col("allowed"), F.col("blocked")))
    return merged.select("host", "template", purity.alias("purity"))


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], url: str = "url", depth: int = 4, few: int = 10, prior: float = 0.7, weight: float = 2.0, purity: float = 0.5
) -> DataFrame:
    """Judge every page: ``page`` (a struct of the input's columns), ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict``.

    The longest fitting rule decides. Pages without a rule follow their
    template, the path with its variable segments generalised. A template's
    purity is its share of allowed pages among those that a rule judges, drawn
    towards ``prior`` as if by ``weight`` more pages; templates under ``purity``
    are blocked. Statistically similar branches of a host are merged first (see
    :func:`branch_purity`), so few judged pages do not decide against many.

    ``rules`` is a written list, which becomes part of the plan. A null address,
    or one without ``://``, has an empty host and path and is allowed. Repeated
    rows count each; an empty table gives no rows.
    """
    host, path = host_and_path(F.col(url))
    judged = pages.select(F.struct(*[pages[c] for c in pages.columns]).alias("page"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = {name: {r.name for r in rules if r.verdict == name} for name in ("allow", "block")}
    is_one = lambda name: F.coalesce(F.col("rule").isin(*verdicts[name]), F.lit(False)) if verdicts[name] else F.lit(False)

    counts = judged.groupBy("host", "path").agg(F.count_if(is_one("allow")).alias("allowed"), F.count_if(is_one("block")).alias("blocked"))
    counts = saved(counts)
    placed = templates(counts, depth, few)
    branches = saved(placed.groupBy("host", "template").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")))
    scored = saved(branch_purity(branches, prior, weight))
    by_path = placed.select("host", "path", "template").join(scored, ["host", "template"])
    verdict = F.when(is_one("allow"), "allow").when(is_one("block"), "block").when(F.col("purity") < purity, "block").otherwise("allow")
    return judged.join(by_path, ["host", "path"]).withColumn("verdict", verdict).select("page", "host", "path", "rule", "template", "purity", "verdict")
