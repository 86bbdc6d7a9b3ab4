"""URL filter: listed rules first, then trust and distrust spread over host links.

Trust starts at hosts with allowed pages and follows their links.  Distrust
starts at hosts with blocked pages and follows links backwards, to the hosts
that point there.  Both are personalised PageRanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.workspace import save_table

ALLOW, BLOCK = "allow", "block"
#: Part of a host's score that its links pass on.
DAMPING = 0.85
#: Steps end once no new host is reached and at most this part of all seeds still moves.
TOLERANCE = 1e-6
#: A host is blocked if its distrust is more than this many times its trust.
DISTRUST_RATIO = 1.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ? or #; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _spread(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Personalised PageRank of both kinds: kind, host, score.

    ``seeds`` has kind, host, score; ``edges`` has kind, source, target and the
    share of the source's score that goes along the edge.
    """
    # A step passes on what the one before it moved; the part that stays adds to the score.
    scores = seeds.select("kind", "host", F.col("score").alias("moving"), ((1 - DAMPING) * F.col("score")).alias("score"))
    reached, everything = seeds.agg(F.count("*"), F.coalesce(F.sum("score"), F.lit(0.0))).first()
    while True:
        passed = (scores.where("moving > 0").withColumnRenamed("host", "source").join(edges, ["kind", "source"])
                  .select("kind", F.col("target").alias("host"), (DAMPING * F.col("moving") * F.col("share")).alias("moving")))
        scores = save_table(
            passed.withColumn("score", (1 - DAMPING) * F.col("moving"))
            .unionByName(scores.select("kind", "host", F.lit(0.0).alias("moving"), "score"))
            .groupBy("kind", "host").agg(F.sum("moving").alias("moving"), F.sum("score").alias("score")), "scores")
        hosts, moving = scores.agg(F.count("*"), F.coalesce(F.sum("moving"), F.lit(0.0))).first()
        if hosts == reached and moving <= TOLERANCE * everything:
            return scores.select("kind", "host", "score")
        reached = hosts


def judge_urls(pages: DataFrame, rules: dict[str, str], id_column: str = "page_id", url_column: str = "url",
               html_column: str = "html") -> DataFrame:
    """Allow or block the URL of every page.

    ``rules`` maps "host/path" to allow or block.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's; the longest wins.
    Other URLs get the verdict of their host: block if its distrust exceeds its
    trust, else allow.  A host that neither reaches is allowed, and so is a URL
    that is null or has no host.  Returns one row per input row: the id column,
    host, path, rule (null if none fits) and verdict.
    """
    host, path = url_host(F.col(url_column)), url_path(F.col(url_column))
    urls = pages.select(F.col(id_column), host.alias("host"), path.alias("path")).withColumn(
        "rule", _rule(F.col("host"), F.col("path"), rules))
    listed = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        listed = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(listed)

    # Hosts start with the share of their pages that rules allow or block.
    hosts = urls.withColumn("kind", listed).groupBy("host", "kind").count()
    totals = hosts.groupBy("host").agg(F.sum("count").alias("pages"))
    seeds = save_table(hosts.where("kind is not null and host <> ''").join(totals, "host").select(
        "kind", "host", (F.col("count") / F.col("pages")).alias("score")), "seeds")

    target = F.explode(F.array_distinct(F.regexp_extract_all(html_column, F.lit(_LINK), 1)))
    links = (pages.select(host.alias("source"), target.alias("target"))
             .withColumn("target", F.translate("target", _UPPER, _LOWER)).where("source <> '' and source <> target")
             .groupBy("source", "target").agg(F.count("*").alias("links")))
    links = save_table(links, "links")
    both = links.select(F.lit(ALLOW).alias("kind"), "source", "target", "links").unionByName(
        links.select(F.lit(BLOCK).alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "links"))
    out = both.groupBy("kind", "source").agg(F.sum("links").alias("all_links"))
    edges = save_table(both.join(out, ["kind", "source"]).select(
        "kind", "source", "target", (F.col("links") / F.col("all_links")).alias("share")), "edges")

    score = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    blocked = (_spread(seeds, edges).groupBy("host").agg(score(ALLOW).alias("trust"), score(BLOCK).alias("distrust"))
               .where(F.col("distrust") > DISTRUST_RATIO * F.col("trust")).select("host", F.lit(BLOCK).alias("spread")))
    return urls.join(blocked, "host", "left").select(
        id_column, "host", "path", "rule", F.coalesce(listed, "spread", F.lit(ALLOW)).alias("verdict"))
