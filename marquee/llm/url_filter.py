"""URL filtering: rules for hosts and paths, and for all other pages the standing of their host in the link graph.

Rules seed the graph: a host starts with as much trust as the share of its pages that
rules allow, and as much distrust as the share that they block.  Trust flows along links, to
what trusted hosts link to; distrust flows against them, to who links to
blocked hosts.  Both are personalised PageRanks, not scaled to a sum of one, so a
host's standing does not depend on how many others there are.  A host is
blocked if its distrust exceeds its trust by more than what a host without links holds
when half of its pages are blocked.

Links are those of ``a`` and ``area`` tags to other hosts.  A host and the next one above it
in the domain count as linking to each other, if both have pages.  Links to
hosts without pages carry trust to nobody and are left out.

A null url, or one without ``://``, has an empty host and path and fits no rule; such pages
form one host.  A null or empty page has no links.  Repeated pages count each time.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import shared_dir

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
LINK = r"""(?i)<a(?:rea)?\s[^>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
FOLLOWED, TOLERANCE, BLOCK = 0.7, 0.01, 1000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a url."""
    at = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule, as ``(rule, verdict)``, whose host is the page's or above it and whose path starts the page's; else null."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r)):
        at, start = rule.split("/", 1)
        fits = ((host == at) | host.endswith(f".{at}")) & path.startswith(f"/{start}")
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found, F.lit(None))


def host_links(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """``(source, target, n)``: pages of one host with a link to another."""
    named = F.transform(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)), lambda host: F.translate(host, UPPER, LOWER))
    links = pages.select(F.col("host").alias("source"), F.explode(F.array_distinct(named)).alias("target"))
    links = links.where("source <> target").groupBy("source", "target").agg(F.count("*").alias("n"))
    above = hosts.select(F.col("host").alias("source"), F.regexp_replace("host", r"^[^.]*\.?", "").alias("target"), F.lit(1).alias("n"))
    above = above.where("target <> ''")
    links = links.union(above).union(above.select("target", "source", "n"))
    for end in ("source", "target"):
        links = links.join(hosts.select(F.col("host").alias(end)), end, "left_semi")
    return links.groupBy("source", "target").agg(F.sum("n").alias("n"))


def shares(links: DataFrame) -> DataFrame:
    """Links as ``(kind, host, to)``, where ``to`` lists up to about a thousand hosts and each one's share of what ``host`` passes on.

    Trust follows links and distrust goes against them.  A host with more
    links has several rows, so no task meets all links of one host.
    """
    ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("at"), "n").union(
        links.select(F.lit("distrust"), "target", "source", "n"))
    sums = ways.groupBy("kind", "host").agg(F.sum("n").alias("all"), F.ceil(F.count("*") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("at"), F.col("blocks")).alias("block")
    return (ways.join(sums, ["kind", "host"]).groupBy("kind", "host", block)
            .agg(F.collect_list(F.struct("at", (F.col("n") / F.col("all")).alias("share"))).alias("to")).drop("block"))


def propagate(seeds: DataFrame, ways: DataFrame) -> DataFrame:
    """Rank ``(kind, host, rank)`` that seeds ``(kind, host, seed)`` reach over the links, until a hundredth of all rank is on its way."""
    moving = seeds.select("kind", "host", (F.col("seed") * (1 - FOLLOWED)).alias("rank"))
    found, limit = [moving], (moving.agg(F.sum("rank")).first()[0] or 0) * TOLERANCE
    while not ways.isEmpty():
        passed = moving.join(ways, ["kind", "host"]).select("kind", F.inline("to"), "rank")
        moving = (passed.groupBy("kind", F.col("at").alias("host"))
                  .agg(F.sum(F.col("rank") * F.col("share") * FOLLOWED).alias("rank")).checkpoint())
        found.append(moving)
        if (moving.agg(F.sum("rank")).first()[0] or 0) <= limit:
            break
    return reduce(DataFrame.union, found).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page, and its host's ``trust`` and ``distrust``."""
    shared_dir(pages.sparkSession)
    host, path = split_url(F.col("url"))
    pages = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    judged = pages.select("page_id", "host", "path", fitting_rule(F.col("host"), F.col("path"), rules).alias("own"))
    part = lambda verdict: (F.count_if(F.col("own.verdict") == verdict) / F.count("*"))
    hosts = judged.groupBy("host").agg(part("allow").alias("trust"), part("block").alias("distrust")).checkpoint()
    seeds = hosts.unpivot("host", ["trust", "distrust"], "kind", "seed").where("seed > 0")
    ranks = propagate(seeds.checkpoint(), shares(host_links(pages, hosts)).checkpoint())
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    standing = ranks.groupBy("host").agg(of("trust"), of("distrust"))
    known = judged.join(standing, "host", "left")
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    by_links = F.when(distrust - trust > (1 - FOLLOWED) / 2, "block").otherwise("allow")
    return known.select("page_id", "host", "path", F.col("own.rule").alias("rule"), F.coalesce("own.verdict", by_links).alias("verdict"),
                        trust.alias("trust"), distrust.alias("distrust"))
