"""Allow or block pages by rules, and hosts without a rule by their links to judged ones.

Trust starts at hosts with pages that a rule allows and follows links; distrust starts at hosts with blocked
pages and follows links backwards, to those who link there.  Both are personalised PageRank over
host-to-host links.  A host with more distrust than trust is blocked.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.tables import stored, with_values

#: (host and path, verdict); a rule holds for the host's subdomains too.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
#: Share of a host's score that follows its links; the rest returns to the seeds.
FOLLOWED = 0.85
#: Scores have settled when they change by less than this share of all that the seeds give.
SETTLED = 1e-4

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINKED_HOST = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fitting_rule(host: Column, path: Column, rules) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``; NULL if none does."""

    def case(rest: Column, item: tuple[str, str]) -> Column:
        rule, verdict = item
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        return F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(rest)

    none = F.lit(None).cast("struct<rule: string, verdict: string>")
    return reduce(case, sorted(rules, key=lambda r: len(r[0])), none)


def host_scores(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """``kind`` (trust or distrust), ``host`` and ``score`` after following links until scores settle and no more hosts are reached.

    ``seeds`` has each host's share of either kind, ``links`` the ``source``, ``target`` and number ``n`` of links.
    """
    both = links.select(F.lit("trust").alias("kind"), "source", "target", "n").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "n"))
    out = both.groupBy("kind", "source").agg(F.sum("n").alias("out"))
    steps = stored(both.join(out, ["kind", "source"]).select("kind", "source", "target", (F.col("n") / F.col("out")).alias("share")),
                   "host-links")
    start = seeds.select("kind", "host", (F.col("share") * (1 - FOLLOWED)).alias("part"), F.lit(0.0).alias("last"))
    scores = stored(seeds.select("kind", "host", F.col("share").alias("score"), F.lit(0.0).alias("change")), "host-scores")
    given, reached = seeds.agg(F.sum("share"), F.count(F.lit(1))).first()
    while given:
        moved = scores.join(steps, (scores["kind"] == steps["kind"]) & (scores["host"] == steps["source"])).select(
            scores["kind"], F.col("target").alias("host"), (F.col("score") * F.col("share") * FOLLOWED).alias("part"), F.lit(0.0).alias("last"))
        last = scores.select("kind", "host", F.lit(0.0).alias("part"), F.col("score").alias("last"))
        total = start.unionByName(moved).unionByName(last).groupBy("kind", "host").agg(
            F.sum("part").alias("score"), F.sum("last").alias("last"))
        scores = stored(total.select("kind", "host", "score", F.abs(F.col("score") - F.col("last")).alias("change")), "host-scores")
        change, hosts = scores.agg(F.sum("change"), F.count(F.lit(1))).first()
        if change < SETTLED * given and hosts == reached:
            break
        reached = hosts
    return scores


def judge_pages(pages: DataFrame, rules=RULES) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, the ``rule`` that decides and the ``verdict``.

    A NULL url, or one without ``://``, has an empty host and path; no rule or link reaches it, and it is allowed,
    as is any host with neither trust nor distrust.
    """
    parsed = pages.select(
        "page_id", _lower(F.coalesce(F.regexp_extract("url", _URL, 1), F.lit(""))).alias("host"),
        F.coalesce(F.regexp_extract("url", _URL, 2), F.lit("")).alias("path"), "html")
    judged = parsed.withColumn("by_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    hosts = judged.where("host <> ''").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("by_rule.verdict") == "allow").alias("trust"),
        F.count_if(F.col("by_rule.verdict") == "block").alias("distrust"))
    shares = hosts.select("host", F.explode(F.create_map(*[
        x for kind in ("trust", "distrust") for x in (F.lit(kind), F.col(kind) / F.col("n"))])).alias("kind", "share")).where("share > 0")
    links = parsed.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINKED_HOST), F.lit(1))).alias("target")).select(
        "source", _lower(F.col("target")).alias("target")).where("source <> '' AND source <> target").groupBy("source", "target").agg(
        F.count(F.lit(1)).alias("n"))
    scores = host_scores(stored(shares, "host-seeds"), links)
    blocked = stored(scores.groupBy("host").agg(F.sum(F.when(F.col("kind") == "trust", F.col("score")).otherwise(-F.col("score"))).alias("balance")),
                     "host-verdicts").where("balance < 0")
    return with_values(judged.drop("html"), blocked, "host", F.xxhash64("page_id", "path")).select(
        "page_id", "host", "path", "by_rule.rule",
        F.coalesce("by_rule.verdict", F.when(F.col("balance") < 0, "block").otherwise("allow")).alias("verdict"))
