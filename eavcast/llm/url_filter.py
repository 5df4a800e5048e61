"""Verdicts on urls: rules for hosts and paths, and templates learnt from the urls that rules decide.

Each host's paths form a tree.  Where a node has many different children, the
segment is variable and becomes a wildcard, so a host's urls fall into a few
templates.  At every level of the tree, branches whose share of blocked urls
doesn't differ significantly from their siblings' are judged together with them,
so a branch without labelled urls is judged by the nearest ones around it, up to
the whole host.  A template is rejected when its share of blocked urls among
those that rules decide is high, smoothed towards one half: a few labelled urls
don't decide, and a host without any is left alone.

Results on odd input: a null url, or one without ``://``, has an empty host and
path and no rule; urls of any length are read whole; repeated rows each get
their verdict; an empty table gives an empty result.  Other columns are kept
unless a result has the same name, which takes its place.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULTS = ["host", "path", "rule", "verdict", "template", "blocked_share"]


def split_url(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """``urls`` with ``host`` (A-Z in lower case) and ``path``."""
    rest = F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return urls.select(*[F.col(f"`{c}`") for c in urls.columns if c not in RESULTS],
                       host.alias("host"), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))


def apply_rules(urls: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``urls`` with ``rule`` and ``label``, the longest fitting rule and its verdict; null where none fits.

    A rule is a host with a path, such as ``example.com/en/``; it fits the
    host's subdomains too, and every path that starts with its own.
    """
    rule, label = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, text in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        rule, label = F.when(fits, text).otherwise(rule), F.when(fits, verdict).otherwise(label)
    return urls.withColumns({"rule": rule, "label": label})


def path_templates(paths: DataFrame, min_children: int, max_repeats: float) -> DataFrame:
    """The ``template`` of each distinct (host, path) with its number of urls ``n``.

    A node's segment is variable when the node has ``min_children`` different
    children or more and each occurs ``max_repeats`` times or less on average.
    """
    segments = paths.select("host", "path", "n", F.posexplode(F.split("path", "/")).alias("depth", "segment")).withColumn(
        # Numbers above a node don't tell it from its siblings.
        "above", F.regexp_replace(F.expr("substring_index(path, '/', depth)"), r"\d+", "#"))
    children = segments.groupBy("host", "depth", "above", "segment").agg(F.sum("n").alias("n"))
    variable = (children.groupBy("host", "depth", "above").agg(F.count("*").alias("children"), F.sum("n").alias("n"))
                .where((F.col("children") >= min_children) & (F.col("n") <= max_repeats * F.col("children")))
                .select("host", "depth", "above", F.lit("*").alias("wildcard")))
    general = segments.join(variable, ["host", "depth", "above"], "left").withColumn("part", F.coalesce("wildcard", "segment"))
    return general.groupBy("host", "path").agg(F.sort_array(F.collect_list(F.struct("depth", "part"))).alias("parts")).select(
        "host", "path", F.array_join("parts.part", "/").alias("template"))


def shares_by_template(counts: DataFrame, smoothing: float) -> DataFrame:
    """``blocked_share`` of each (host, template) from its numbers of ``labelled`` and ``blocked`` urls and those of like branches."""
    sums = [F.sum(c).alias(c) for c in ("labelled", "blocked")]
    # Depth 1 is the whole host; the last one is the template without those that continue it.
    branches = counts.withColumn("depth", F.explode(F.expr("sequence(1, size(split(template, '/')) + 1)"))).withColumn(
        "branch", F.expr("substring_index(template, '/', depth)"))
    nodes = branches.groupBy("host", "depth", "branch").agg(*sums).withColumn("parent", F.expr("substring_index(branch, '/', depth - 1)"))
    families = nodes.select("host", (F.col("depth") + 1).alias("depth"), F.col("branch").alias("parent"),
                            F.col("labelled").alias("all_labelled"), F.col("blocked").alias("all_blocked"))
    # Siblings are merged unless a test of two proportions tells them apart.
    pooled = F.col("all_blocked") / F.greatest("all_labelled", F.lit(1))
    spread = F.sqrt(pooled * (1 - pooled) / F.greatest("labelled", F.lit(1)))
    alike = F.abs(F.col("blocked") - pooled * F.col("labelled")) <= 1.96 * spread * F.col("labelled")
    apart = nodes.join(families, ["host", "depth", "parent"], "left").where((F.col("depth") == 1) | ~alike).select(
        "host", "depth", "branch", F.struct("depth", "labelled", "blocked").alias("own"))
    nearest = branches.select("host", "template", "depth", "branch").join(apart, ["host", "depth", "branch"]).groupBy(
        "host", "template").agg(F.max("own").alias("own"))
    return nearest.select("host", "template", ((F.col("own.blocked") + smoothing / 2) / (F.col("own.labelled") + smoothing)).alias("blocked_share"))


def url_filter(urls: DataFrame, rules: list[tuple[str, str]], *, url_col: str = "url", min_children: int = 8,
               max_repeats: float = 50.0, smoothing: float = 10.0, max_blocked: float = 0.8) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``template``, ``blocked_share`` and ``verdict``.

    The verdict is the rule's where one fits.  Elsewhere it is ``block`` when
    the template's smoothed share of blocked urls exceeds ``max_blocked``.
    ``smoothing`` is how many labelled urls, half of them blocked, are added to each share.
    """
    known = apply_rules(split_url(urls, url_col), rules)
    paths = known.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.count("label").alias("labelled"), F.count_if(F.col("label") == "block").alias("blocked"))
    templates = path_templates(paths, min_children, max_repeats)
    by_host = paths.join(templates, ["host", "path"]).groupBy("host", "template").agg(
        *[F.sum(c).alias(c) for c in ("labelled", "blocked")])
    of_path = templates.join(shares_by_template(by_host, smoothing), ["host", "template"]).select("host", "path", "template", "blocked_share")
    verdict = F.coalesce("label", F.when(F.col("blocked_share") > max_blocked, "block").otherwise("allow"))
    return known.join(of_path, ["host", "path"], "left").withColumn("verdict", verdict).drop("label")
