"""Judges page addresses by rules and by a tree of path templates.

The tree has the hosts at its root and path segments below.  Segments that
vary from page to page become wildcards, sibling branches with like shares of
blocked pages are merged, and a template is rejected when nearly all its
labelled pages are blocked.  It is built from counts per distinct path shape,
not from single pages.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.storage import materialize

#: Levels of the tree: path segments get one each, what follows the last but one shares the last.
DEPTH = 5
#: A segment is variable if a node has more children than this, with few pages each.
CHILDREN, PAGES_EACH = 16, 4


def split_url(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule ``(verdict, host, path)`` that fits, as a struct of rule and verdict.

    A rule fits its host and the subdomains, where the path starts as its own.
    """
    fits = [F.when(((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path),
                   F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, host, path in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def path_templates(shapes: DataFrame) -> DataFrame:
    """Template of every ``(host, shape)``, from counts ``pages, labelled, blocked``.

    Branches with and without labelled pages never share a template, so what a
    rule says about one section of a site is not carried over to the others.
    """
    tree = shapes.withColumn("_parts", F.split("shape", "/")).withColumn("template", F.lit(""))
    for level in range(1, DEPTH + 1):
        part = F.get("_parts", F.lit(level))
        if level == DEPTH:
            part = F.when(part.isNotNull(), F.array_join(F.slice("_parts", level + 1, F.size("_parts")), "/"))
        tree = tree.withColumn("_part", part)
        branches = tree.where("_part IS NOT NULL").groupBy("host", "template", "_part").agg(
            *[F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")])
        node = Window.partitionBy("host", "template", F.col("labelled") > 0)
        many = (F.count(F.lit(1)).over(node) > CHILDREN) & (
            F.sum("pages").over(node) < PAGES_EACH * F.count(F.lit(1)).over(node))
        # Siblings in the order of their shares merge while neighbours differ by less than two standard errors.
        rate = (F.col("blocked") + 1) / (F.col("labelled") + 2)
        order = node.orderBy("_rate", "_part")
        near = F.sqrt(F.col("_rate") * (1 - F.col("_rate")) * (1 / (F.col("labelled") + 2) + 1 / (F.col("_n") + 2)))
        apart = F.coalesce((F.col("labelled") == 0) | (F.col("_n") == 0) | (
            F.col("_rate") - F.col("_last") > 2 * near), F.lit(True))
        merged = branches.withColumns({"_many": many, "_rate": rate}).withColumns({
            "_last": F.lag("_rate").over(order), "_n": F.lag("labelled").over(order)}).withColumn(
            "_group", F.sum(apart.cast("int")).over(order))
        same = Window.partitionBy("host", "template", F.col("labelled") > 0, "_group")
        wild = F.when(F.col("labelled") > 0, "*labelled*").otherwise("*")
        named = merged.withColumn("_name", F.when(F.col("_many"), wild).otherwise(F.min("_part").over(same)))
        tree = tree.join(named.select("host", "template", "_part", "_name"), ["host", "template", "_part"], "left")
        tree = tree.withColumn("template", F.when(F.col("_name").isNull(), F.col("template")).otherwise(
            F.concat("template", F.lit("/"), "_name"))).drop("_part", "_name")
        tree = materialize(tree, "templates")  # each level reads the last one twice; stored, plans stay small
    return tree.drop("_parts")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], reject: float = 0.8) -> DataFrame:
    """``(page_id, host, path, rule, verdict, template)`` for every page.

    A fitting rule decides.  Pages with one are also the only labelled examples,
    so the tree decides about pages that share a template with some of them,
    such as the address of a blocked section without its last slash:
    where the smoothed share of blocked pages, ``(blocked + 1) / (labelled +
    2)``, of a template reaches ``reject``, its other pages are blocked too.
    All others are allowed, null and malformed addresses included.
    """
    host, path = split_url(F.col("url"))
    # Segments with a digit are page numbers, dates or keys; a slash at the end makes no difference.
    shape = F.regexp_replace(F.regexp_replace("path", "/+$", ""), r"(?<=/)[^/]*[0-9][^/]*", "*")
    read = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = materialize(read.withColumn("_rule", matching_rule(rules)).withColumn("shape", shape), "urls")
    shapes = materialize(known.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("pages"), F.count("_rule.verdict").alias("labelled"),
        F.count_if(F.col("_rule.verdict") == "block").alias("blocked")), "shapes")
    tree = path_templates(shapes)
    bad = tree.groupBy("host", "template").agg(
        ((F.sum("blocked") + 1) / (F.sum("labelled") + 2) >= reject).alias("_bad"))
    verdicts = materialize(tree.join(bad, ["host", "template"]).select("host", "shape", "template", "_bad"), "templates")
    return known.join(verdicts, ["host", "shape"]).select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce(
            "_rule.verdict", F.when(F.col("_bad"), "block").otherwise("allow")).alias("verdict"), "template")
