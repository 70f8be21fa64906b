"""URL filter: written rules first, then what the links between hosts say.

A rule such as ``example.com/en/`` fits its host and all subdomains where the path
starts with the rule's; the longest rule decides.  Hosts that no rule decides are
judged by the link graph.  Trust flows along links from hosts whose pages are
allowed: what good hosts link to is mostly good.  Distrust flows against links from
hosts whose pages are blocked: those who link to bad hosts are mostly bad.  Both are
personalised PageRank.  A seed's weight is the share of a host's pages that its rules
allow or block, so a host with a few blocked pages is no bad host.  A host is blocked
if its distrust exceeds both ``threshold`` and its trust.

Everything runs in DataFrame functions.  Links are counted per pair of hosts before
any shuffle, and rules are matched without one.  Each round moves only what is still on its way and is written to the shared
folder; rounds end when little is left.  Pages meet their host's verdict in one join.

Defined results: a null URL or one without ``://`` has an empty host and path, fits no
rule and is allowed, as is every host that neither trust nor distrust reaches.  Repeated rows
are judged each on their own.  Null HTML has no links.  Relative links and links to the own
host do not count.  An empty table gives an empty result.  Other columns are not read.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

FOLLOWED = 0.85       # share of a host's trust that its links pass on
REMAINDER = 0.01      # rounds end when less than this share of the seeds' weight is on its way
THRESHOLD = 0.5

# Hosts of absolute and scheme-relative links.
_LINKED = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> Column:
    """The longest rule that fits, as ``(size, rule, verdict)``; null if none does.

    ``rules`` are pairs of rule and verdict, a list short enough to be written by hand.
    """
    written = F.array(*(F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"),
                                 F.lit("." + rule.partition("/")[0]).alias("domain"), F.lit("/" + rule.partition("/")[2]).alias("path"))
                        for rule, verdict in rules))
    return F.array_max(F.filter(written, lambda r: F.endswith(F.concat(F.lit("."), host), r["domain"]) & F.startswith(path, r["path"])))


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, links)``: how many links the pages of one host have to another.

    ``pages`` holds ``(host, html)``.
    """
    found = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_LINKED), 1)
    return (pages.where(F.col("host") != "").select(F.col("host").alias("source"), F.explode(found).alias("target"))
            .withColumn("target", lower_ascii(F.col("target"))).where("source <> target")
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))


def spread(seeds: DataFrame, links: DataFrame, work_dir: str) -> DataFrame:
    """``(host, kind, score)``: the seeds' weights after they have followed the links.

    ``seeds`` holds ``(host, kind, weight)``.  Kind ``trust`` runs from source to target,
    ``distrust`` from target to source.  A host passes on the share :data:`FOLLOWED` of
    what reaches it, divided by its numbers of links.
    """
    spark = seeds.sparkSession
    ways = (links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "links")
            .unionByName(links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"),
                                      F.col("source").alias("next"), "links")))
    total = ways.groupBy("kind", "host").agg(F.sum("links").alias("total"))
    ways.join(total, ["kind", "host"]).withColumn("share", F.col("links") / F.col("total") * FOLLOWED) \
        .select("kind", "host", "next", "share").write.parquet(f"{work_dir}/ways")
    ways = spark.read.parquet(f"{work_dir}/ways")
    moving, step, first = seeds.select("host", "kind", F.col("weight").cast("double").alias("score")), 0, None
    while True:
        left = Observation()
        moving.observe(left, F.coalesce(F.sum("score"), F.lit(0.0)).alias("weight")) \
            .write.parquet(f"{work_dir}/moved/step={step}")
        first = left.get["weight"] if first is None else first
        if left.get["weight"] <= REMAINDER * first:
            break
        moving = (spark.read.parquet(f"{work_dir}/moved/step={step}").join(ways, ["kind", "host"])
                  .groupBy("next", "kind").agg(F.sum(F.col("score") * F.col("share")).alias("score"))
                  .select(F.col("next").alias("host"), "kind", "score"))
        step += 1
    moved = spark.read.schema("host string, kind string, score double").parquet(f"{work_dir}/moved")
    return moved.groupBy("host", "kind").agg(F.sum("score").alias("score"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], work_dir: str, id_col: str = "page_id",
               url_col: str = "url", html_col: str = "html", threshold: float = THRESHOLD) -> DataFrame:
    """Every page's ``host``, ``path``, the ``rule`` that fits (or null) and its ``verdict``, with both scores.

    ``verdict`` is ``allow`` or ``block``: the rule's, or else that of the host's links.
    """
    spark = pages.sparkSession
    urls = pages.select(F.col(id_col).alias(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    host_links(pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))) \
        .write.parquet(f"{work_dir}/links")
    links = spark.read.parquet(f"{work_dir}/links")
    ruled = urls.withColumn("_rule", longest_rule(rules, F.col("host"), F.col("path")))
    shares = ruled.groupBy("host").agg(F.avg(F.col("_rule.verdict").eqNullSafe("allow").cast("double")).alias("trust"),
                                       F.avg(F.col("_rule.verdict").eqNullSafe("block").cast("double")).alias("distrust"))
    seeds = shares.unpivot("host", ["trust", "distrust"], "kind", "weight").where("weight > 0 and host <> ''")
    scores = spread(seeds, links, work_dir).groupBy("host").agg(
        *(F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
          for kind in ("trust", "distrust")))
    bad = (F.col("distrust") > threshold) & (F.col("distrust") > F.col("trust"))
    return ruled.join(scores, "host", "left").select(
        id_col, "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(bad, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
