"""Judging URLs by host and path rules, and other hosts by their links.

Rules decide where they fit.  For the remaining URLs, trust flows from hosts
whose URLs the rules allow along links, and distrust flows against the links
from hosts whose URLs they block: who links to a blocked host shares the
blame, whether the table has pages of that host or not.  Both are personalised
PageRanks over the graph of hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/ ? #``, with A-Z lower-cased, or ''."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``? #``, or ''."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_verdict(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """struct(rule, verdict) of the longest fitting rule, or null.

    A rule ``host/path`` fits the host and its subdomains where the URL's path
    starts with the rule's path.
    """
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = (((host == rule_host) | host.endswith("." + rule_host))
                & path.startswith(slash + rest))
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))
                        ).otherwise(chosen)
    return chosen


def _linked_urls(html: Column) -> Column:
    """The links of a page that name a host, as ``x://host/path``."""
    return F.transform(F.regexp_extract_all(html, F.lit(_LINK), 1),
                       lambda link: F.concat(F.lit("x:"), F.regexp_replace(link, "^(?i:https?:)", "")))


def host_links(pages: DataFrame) -> DataFrame:
    """source, target, links: how many pages of a host link to another host."""
    targets = F.explode(F.array_distinct(F.transform(_linked_urls(F.col("html")), url_host)))
    return (pages.select(url_host(F.col("url")).alias("source"), targets.alias("target"))
             .where("source != '' and target != '' and source != target")
             .groupBy("source", "target").agg(F.count("*").alias("links")))


def linked_urls(pages: DataFrame) -> DataFrame:
    """host and path of each different URL that pages of other hosts link to."""
    links = pages.select(url_host(F.col("url")).alias("source"), F.explode(_linked_urls(F.col("html"))).alias("link"))
    return (links.select("source", url_host(F.col("link")).alias("host"), url_path(F.col("link")).alias("path"))
            .where("source != '' and host != '' and source != host").select("host", "path").distinct())


def spread_rank(links: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 12) -> DataFrame:
    """Personalised PageRank: host, rank.

    ``links`` has source, target and links (a positive count); ``seeds`` has a
    row for each host with its seed share, which sum to 1.  In every round a host
    passes ``damping`` of its rank along its links and the seeds get the rest.
    """
    out = links.groupBy("source").agg(F.sum("links").alias("all_links"))
    edges = links.join(out, "source").select(
        "source", "target", (F.col("links") / F.col("all_links")).alias("part")).checkpoint()
    rank = seeds.select("host", F.col("seed").alias("rank"))
    for done in range(1, rounds + 1):
        passed = (edges.join(rank, edges["source"] == rank["host"])
                  .select(F.col("target").alias("host"), (F.col("rank") * F.col("part") * damping).alias("rank")))
        given = seeds.select("host", (F.col("seed") * (1 - damping)).alias("rank"))
        rank = passed.unionByName(given).groupBy("host").agg(F.sum("rank").alias("rank"))
        if done % 3 == 0:
            rank = rank.checkpoint()
    return rank


def judge_urls(pages: DataFrame, rules: dict[str, str], most_distrust: float = 1.0,
               least_distrust: float = 0.25) -> DataFrame:
    """Judge every page: page_id, host, path, rule, verdict, trust, distrust.

    ``pages`` has page_id, url and html; ``rules`` maps ``host/path`` to allow or
    block.  Without a fitting rule a page is blocked if its host's distrust
    exceeds ``most_distrust`` times its trust and ``least_distrust`` times the average
    rank of a host, and allowed otherwise.  A null URL or one without ``://`` has an empty host and
    path and is allowed; a null html has no links.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "found", rule_verdict(F.col("host"), F.col("path"), rules))
    # A host is a seed if rules allow, or block, more than half of its pages and of
    # the URLs that others link to.
    linked = linked_urls(pages).withColumn("found", rule_verdict(F.col("host"), F.col("path"), rules))
    known = judged.select("host", "path", "found").unionByName(linked)

    def most(verdict: str) -> Column:
        share = F.avg((F.coalesce("found.verdict", F.lit("")) == verdict).cast("int"))
        return F.when(share > 0.5, share).otherwise(0.0).alias(verdict)

    hosts = known.where("host != ''").groupBy("host").agg(most("allow"), most("block")).checkpoint()
    sums = hosts.agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"),
                     F.count("*").alias("hosts")).first()

    links = host_links(pages).checkpoint()
    backward = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")

    def rank(edges: DataFrame, verdict: str) -> DataFrame:
        seeds = hosts.where(F.col(verdict) > 0).select(
            "host", (F.col(verdict) / F.lit(float(sums[verdict] or 1))).alias("seed"))
        return spread_rank(edges, seeds)

    scores = (hosts.select("host")
              .join(rank(links, "allow").withColumnRenamed("rank", "trust"), "host", "left")
              .join(rank(backward, "block").withColumnRenamed("rank", "distrust"), "host", "left")
              .na.fill(0.0, ["trust", "distrust"])).checkpoint()
    average = 1.0 / max(1, sums["hosts"])
    distrusted = ((F.col("distrust") > F.col("trust") * most_distrust) & (F.col("distrust") > least_distrust * average))
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), F.when(distrusted, "block").otherwise("allow")).alias("verdict"),
        "trust", "distrust")
