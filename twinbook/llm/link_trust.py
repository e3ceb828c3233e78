"""Filtering web pages by URL rules and, where no rule speaks, by who links to whom.

Trust starts at hosts that the rules allow and follows links.  Distrust starts at
hosts that the rules block and follows links backwards, to those who recommend
them.  Both are personalised PageRank over the links between hosts.  A host is
blocked if it has more distrust than trust and than an average host.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, log
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinbook.llm.common import read_table, stored


class Rule(NamedTuple):
    """A verdict on the pages of a host and its subdomains whose path starts with ``path``."""
    verdict: str
    host: str
    path: str


#: The share of its rank that a host passes on.
PASSED_ON = 0.85
#: Total change of all ranks below which they are final, as a share of an average host's rank.
SETTLED = 1e-4


def host_of(url: Column) -> Column:
    """The host of an absolute URL, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """The path of an absolute URL; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits ``host`` and ``path``, or null."""
    fitting = [F.when(((F.col("host") == r.host) | F.col("host").endswith("." + r.host))
                      & F.col("path").startswith(r.path),
                      F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
               for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r))]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule: string, verdict: string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, weight) of the links between different hosts; a source's weights sum to 1."""
    links = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?((?:[a-z]+:)?//[^"'\s>]+)"""), F.lit(1))
    pairs = (pages.select("host", F.explode(links).alias("link"))
             .select(F.col("host").alias("source"), host_of(F.regexp_replace("link", "^//", "http://")).alias("target"))
             .where("source <> '' and target <> '' and source <> target")
             .groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")))
    total = pairs.groupBy("source").agg(F.sum("n").alias("total"))
    return pairs.join(total, "source").select("source", "target", (F.col("n") / F.col("total")).alias("weight"))


def spread_rank(links: DataFrame, seeds: DataFrame, settled: float) -> DataFrame:
    """(host, rank): personalised PageRank over ``links`` from ``seeds`` (host, share; shares sum to 1).

    Rounds go on until all ranks together change by less than ``settled``.  Round n
    changes them by 2 * PASSED_ON ** n at most, which bounds the number of rounds.
    """
    rank, unlinked = seeds.select("host", F.col("share").alias("rank")), links.isEmpty()
    for _ in range(ceil(log(settled / 2, PASSED_ON))):
        passed = (links.join(rank, F.col("source") == F.col("host"))
                  .groupBy(F.col("target").alias("host")).agg((PASSED_ON * F.sum(F.col("weight") * F.col("rank"))).alias("rank")))
        start = seeds.select("host", ((1 - PASSED_ON) * F.col("share")).alias("rank"))
        moved = stored(passed.union(start).groupBy("host").agg(F.sum("rank").alias("rank")), "ranks")
        change = (moved.union(rank.select("host", -F.col("rank"))).groupBy("host").agg(F.sum("rank").alias("by"))
                  .agg(F.sum(F.abs("by"))).first()[0])
        rank = moved
        if not change or change < settled or unlinked:
            break
    return rank


def judge_pages(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """All columns of ``pages`` but its HTML, with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides.  Other pages follow their host: it is
    blocked by distrust as above, else allowed.  A host is a seed if one verdict
    of the rules covers most of its pages.  Pages without a host, and hosts that
    no link reaches, are allowed.  Columns named like results are replaced.
    """
    keep = [c for c in pages.columns if c not in ("html", "host", "path", "rule", "verdict")]
    pages = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    ruled = pages.withColumn("fitting rule", longest_rule(rules))
    verdict = F.col("`fitting rule`.verdict")
    hosts = stored(ruled.groupBy("host").agg(
        *[(2 * F.count(F.when(verdict == v, 1)) > F.count(F.lit(1))).alias(v) for v in ("allow", "block")]), "hosts")
    links = stored(host_links(pages), "links")
    back = links.groupBy("target").agg(F.sum("weight").alias("total")).join(links, "target").select(
        F.col("target").alias("source"), F.col("source").alias("target"), (F.col("weight") / F.col("total")).alias("weight"))
    back = stored(back, "links-back")
    sizes = hosts.where("host <> ''").agg(F.count(F.lit(1)), F.count_if("allow"), F.count_if("block")).first()

    def ranks(edges: DataFrame, seed: str, count: int) -> DataFrame:
        seeds = hosts.where(f"host <> '' and {seed}").select("host", F.lit(1.0 / max(count, 1)).alias("share"))
        return spread_rank(edges, seeds, SETTLED / max(sizes[0], 1)).withColumnRenamed("rank", f"from_{seed}")

    trust, distrust = ranks(links, "allow", sizes[1]), ranks(back, "block", sizes[2])
    average = (distrust.agg(F.sum("from_block")).first()[0] or 0.0) / max(sizes[0], 1)
    bad = (distrust.join(trust, "host", "left")
           .where((F.col("from_block") > F.coalesce("from_allow", F.lit(0.0)))
                  & (F.col("from_block") > average))
           .select(F.col("host").alias("distrusted host")))
    return ruled.join(stored(bad, "distrusted"), F.col("host") == F.col("distrusted host"), "left").select(
        *[F.col(f"`{c}`") for c in keep], "host", "path", F.col("`fitting rule`.rule").alias("rule"),
        F.coalesce(verdict, F.when(F.col("distrusted host").isNotNull(), "block").otherwise("allow")).alias("verdict"))


#: English pages of one host family, and Spanish and French pages of a whole domain, are unwanted.
SITE_RULES = (Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
              Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, and by which rule."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return judge_pages(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")
