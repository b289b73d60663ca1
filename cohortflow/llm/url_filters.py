"""URL filters: written rules first, then what the links between hosts say.

A rule allows or blocks a host, its subdomains and everything under a path.  Pages that no
rule fits are judged by their host.  Trust starts at hosts whose pages the rules allow and
follows their links (personalised PageRank).  Distrust starts at hosts whose pages they
block and follows links backwards, to the hosts that point there.  All of it is DataFrame
expressions, joins and sums.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.session import broadcast_if_small, checkpointed

# The host of an absolute link, with or without a scheme.
LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """``site`` is a host and a path, such as ``example.net/en/``."""

    site: str
    verdict: str  # allow or block

    @property
    def host(self) -> str:
        return self.site.partition("/")[0]

    @property
    def path(self) -> str:
        return self.site[len(self.host) :]


@dataclass(frozen=True)
class Propagation:
    """A host passes on ``damping`` of its score, split over its links.

    A host without links has the share of its pages that the rules block as its distrust, and
    that of allowed ones as its trust.  From ``limit`` on, distrust less trust blocks it.
    """

    damping: float = 0.85
    limit: float = 0.5
    tolerance: float = 1e-3
    max_steps: int = 60


def _lowered(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Adds ``host`` (small letters) and ``path``; both are empty for a null or a url without ``://``."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    rest = F.when(F.locate("://", url) > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return pages.withColumns({"host": _lowered(host), "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def _fitting_rule(rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of ``site`` and ``verdict``."""
    found = F.lit(None).cast("struct<site:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.site)):
        inside = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        this = F.struct(F.lit(rule.site).alias("site"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(inside & F.col("path").startswith(rule.path), this).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``weight``: a row for each pair of hosts with links between them.

    ``weight`` is how many pages of ``source`` link to ``target``.  Links within a host don't count.
    """
    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1)), _lowered))
    return (
        pages.where("host != '' and html is not null")
        .select(F.col("host").alias("source"), F.explode(targets).alias("target"))
        .where("source != target")
        .groupBy("source", "target").agg(F.count("*").alias("weight"))
    )


def propagated(seeds: DataFrame, links: DataFrame, how: Propagation = Propagation()) -> DataFrame:
    """``host`` and ``score``: each host's own ``seed`` and what reaches it over ``links``.

    score(h) = seed(h) + damping * sum of score(g) * the part of g's links that lead to h, which
    is personalised PageRank but for a constant factor.  Only what is new moves in a step, so
    the work shrinks with the steps.
    """
    parts = links.join(links.groupBy("source").agg(F.sum("weight").alias("all")), "source").select(
        "source", F.col("target").alias("host"), (F.lit(how.damping) * F.col("weight") / F.col("all")).alias("part")
    )
    parts = checkpointed(parts)
    moving = scores = checkpointed(seeds.where("seed > 0").select("host", F.col("seed").alias("score")))
    for _ in range(how.max_steps):
        passed = moving.withColumnRenamed("host", "source").join(parts, "source")
        moving = checkpointed(
            passed.groupBy("host").agg(F.sum(F.col("score") * F.col("part")).alias("score")).where(F.col("score") > how.tolerance)
        )
        if moving.isEmpty():
            break
        scores = scores.union(moving)
    return scores.groupBy("host").agg(F.sum("score").alias("score"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], how: Propagation = Propagation()) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` of every row.

    ``rule`` is the longest fitting one, or null; then the host's scores decide.  A host that
    neither rules nor links say anything about is allowed, as is an empty one.  Null html has
    no links; repeated rows are judged alike; other columns are ignored.
    """
    parts = with_url_parts(pages.select("page_id", "url", F.col("html").cast("string")))
    ruled = parts.withColumn("found", _fitting_rule(rules)).select("page_id", "host", "path", "found.site", "found.verdict")
    share = lambda verdict: (F.count_if(F.col("verdict") == verdict) / F.count("*"))
    hosts = checkpointed(
        ruled.where("host != ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked"))
    )
    links = checkpointed(host_links(parts))
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    trust = propagated(hosts.select("host", F.col("allowed").alias("seed")), links, how)
    distrust = propagated(hosts.select("host", F.col("blocked").alias("seed")), back, how)
    scores = trust.withColumnRenamed("score", "trust").join(distrust.withColumnRenamed("score", "distrust"), "host", "full")
    # Links may lead to hosts without a page here.
    known = checkpointed(scores.join(hosts.select("host"), "host", "left_semi"))
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    judged = F.when(distrust - trust >= how.limit, "block").otherwise("allow")
    return ruled.join(broadcast_if_small(known), "host", "left").select(
        "page_id", "host", "path", F.col("site").alias("rule"), F.coalesce("verdict", judged).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"),
    )
