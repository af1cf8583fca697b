"""URL filters by rules, and by trust and distrust that spread over the link graph.

Rules decide the pages that they fit. They also make hosts known: hosts with
allowed pages are trusted seeds, hosts with blocked pages distrusted ones.
Personalised PageRank carries trust along links and distrust against them (who
links to a bad host is suspect), and a host whose distrust outweighs its trust is
blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from .frames import stored

DAMPING = 0.85
TOLERANCE = 0.01
"""Trust and distrust spread until no more than this share of the seeds' weight is still on its way."""

LONGEST_NAME = 253
"""Characters of the longest domain name; what is longer has no domain above it."""


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with all its subdomains, from a path on; written like ``net/es/``."""

    allow: bool
    place: str

    @property
    def host(self) -> str:
        return self.place.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.place.partition("/")[2]


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty without one."""
    return F.coalesce(_lower(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def path_of(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The place of the longest rule that fits, or null."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.place)):
        under = (host == rule.host) | host.endswith("." + rule.host)
        fitting = F.when(under & path.startswith(rule.path), rule.place).otherwise(fitting)
    return fitting


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and how many there are.

    Besides the pages' own links, every host is linked with the domain above it,
    that one with the next, and so on up to two labels, in both directions, since
    one owner answers for all of them.
    """
    source = host_of(url_col)
    hrefs = F.regexp_extract_all(html_col, F.lit(r"""(?i)href\s*=\s*["']?([a-z]+://[^"'\s>]+)"""), 1)
    linked = pages.select(source.alias("source"), F.explode(hrefs).alias("href")).select("source", host_of("href").alias("target"))
    links = linked.groupBy("source", "target").agg(F.count("*").alias("links"))
    hosts = pages.select(source.alias("host")).union(links.select("target")).distinct()
    labels = F.split("host", r"\.")
    level = F.explode(F.sequence(F.lit(1), F.size(labels) - 2)).alias("level")
    named = hosts.where((F.length("host") <= LONGEST_NAME) & (F.size(labels) > 2) & ~F.array_contains(labels, "")).select(labels.alias("labels"), level)
    domain = lambda at: F.array_join(F.slice("labels", at, F.size("labels")), ".")
    family = named.select(domain(F.col("level")).alias("host"), domain(F.col("level") + 1).alias("above")).distinct()
    one = F.lit(1).cast("long")
    kin = family.select("host", "above", one).union(family.select("above", "host", one))
    return (
        links.union(kin).where("source <> target and source <> '' and target <> ''")
        .groupBy("source", "target").agg(F.sum("links").alias("links"))
    )


def _weighed(ranks: DataFrame) -> tuple[DataFrame, float]:
    """``ranks`` stored, and the sum of their ``mass``, taken while they are written."""
    seen = Observation()
    table = stored(ranks.observe(seen, F.sum("mass").alias("mass")), "host-ranks")
    return table, seen.get["mass"] or 0.0


def spread(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank of trust and distrust: ``host``, ``trust`` and ``distrust``.

    ``seeds`` has a ``host`` and its starting ``trust`` and ``distrust``. Trust
    moves from the source of a link to its target, distrust the other way. Each
    step carries on what the last one moved, which shrinks by ``damping`` at least,
    until it is at most ``tolerance`` of what the seeds gave. Hosts that nothing
    reaches are left out.
    """
    ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "links").union(
        links.select(F.lit("distrust"), "target", "source", "links")
    )
    leaving = stored(ways.groupBy("kind", "host").agg(F.sum("links").alias("all_links")), "host-leaving")
    steps = stored(
        ways.join(leaving, ["kind", "host"]).select("kind", "host", "next", (damping * F.col("links") / F.col("all_links")).alias("share")),
        "host-links",
    )
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "mass")).where("mass > 0")
    moved, weight = _weighed(start.select("kind", "host", ((1 - damping) * F.col("mass")).alias("mass")))
    rank, enough = moved, tolerance * weight
    while weight > enough:
        along = moved.join(steps, ["kind", "host"]).select("kind", F.col("next").alias("host"), (F.col("mass") * F.col("share")).alias("mass"))
        moved, weight = _weighed(along.groupBy("kind", "host").agg(F.sum("mass").alias("mass")))
        rank = rank.union(moved)
    mass = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("mass")).otherwise(0.0)).alias(kind)
    return rank.groupBy("host").agg(mass("trust"), mass("distrust"))


def judge(
    pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Every page's ``id``, ``host``, ``path``, ``rule``, its host's ``trust`` and ``distrust``, and the ``verdict``.

    The longest fitting rule decides. Other pages are blocked when their host has
    more distrust than trust. Seeds weigh by the share of a host's pages that
    rules allow or block, so a host with a third of all pages weighs no more than
    others. A url that is null or names no host has an empty host and path and is
    allowed, as nothing speaks against it. Other columns are ignored.
    """
    split = pages.select(F.col(id_col).alias("id"), host_of(url_col).alias("host"), path_of(url_col).alias("path"))
    ruled = split.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    allowing = [r.place for r in rules if r.allow]
    allowed = F.when(F.col("rule").isNotNull(), F.col("rule").isin(allowing))
    seeds = ruled.where("host <> ''").groupBy("host").agg(
        (F.count_if(allowed) / F.count("*")).alias("trust"), (F.count_if(~allowed) / F.count("*")).alias("distrust")
    )
    ranks = stored(spread(host_links(pages, url_col, html_col), seeds), "host-trust")
    known = ruled.join(ranks, "host", "left").withColumns({c: F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust")})
    verdict = F.when(F.coalesce(allowed, F.col("distrust") <= F.col("trust")), "allow").otherwise("block")
    return known.select("id", "host", "path", "rule", "trust", "distrust", verdict.alias("verdict"))
