"""URL filter: longest matching rule, else trust and distrust propagated over host links.

Pages that a rule fits are judged by it.  Their hosts seed two personalised
PageRank vectors: trust flows along links from hosts with allowed pages, and
distrust flows against them from hosts with blocked pages, because a host that
links to blocked pages is suspect while one that they link to is not.  Every
other page takes the verdict of its host: block where distrust exceeds trust.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlens.llm.staging import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Host of an absolute or protocol-relative link target.
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""
DAMPING = 0.85
TOLERANCE = 1e-6


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, rules``: all rules (``host, path, verdict``) on each host or a parent domain of it."""
    parts = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(parts)),
                          lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    fitting = (hosts.select("host", F.explode(parents).alias("__on"))
               .join(rules.select(F.col("host").alias("__on"), "path", "verdict"), "__on"))
    return fitting.groupBy("host").agg(F.collect_set(F.struct(
        F.length(F.concat("__on", "path")).alias("length"), F.concat("__on", "path").alias("rule"), "path",
        "verdict")).alias("rules"))


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, weight``: pages of one host that link to another host."""
    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)),
                                           lambda h: F.translate(h, UPPER, LOWER)))
    return (pages.select(url_host(F.col("url")).alias("source"), F.explode(targets).alias("target"))
            .filter("source <> '' and source <> target")
            .groupBy("source", "target").agg(F.count(F.lit(1)).cast("double").alias("weight")))


def propagate(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank: ``seeds (kind, host, share)`` and ``links (kind,
    source, target, weight)`` give ``kind, host, score``.  Each kind is a
    vector of its own.  Rank that reaches a host without links ends there.
    Rounds stop when the scores move by less than ``tolerance`` in total.  Each
    round moves them by at most ``damping`` times what the one before did, so
    the number of rounds this takes is known; needing more is an error."""
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    out = links.groupBy("kind", "source").agg(F.sum("weight").alias("__all"))
    steps = written(links.join(out, ["kind", "source"])
                    .select("kind", "source", "target", (F.col("weight") / F.col("__all")).alias("part")), "host-steps")
    start = seeds.select("kind", "host", (F.lit(1 - damping) * F.col("share")).alias("score"))
    ranks = start
    if steps.isEmpty():
        return ranks
    kinds = 2
    for _ in range(math.ceil(math.log(tolerance / (2 * kinds)) / math.log(damping)) + 2):
        flow = (ranks.withColumnRenamed("host", "source").join(steps, ["kind", "source"])
                .select("kind", F.col("target").alias("host"), (damping * F.col("score") * F.col("part")).alias("score"),
                        F.lit(0.0).alias("old")))
        both = (flow.unionByName(start.withColumn("old", F.lit(0.0)))
                .unionByName(ranks.select("kind", "host", F.lit(0.0).alias("score"), F.col("score").alias("old"))))
        after = written(both.groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("old").alias("old")),
                        "host-ranks")
        moved = after.agg(F.sum(F.abs(F.col("score") - F.col("old")))).first()[0] or 0.0
        ranks = after.select("kind", "host", "score")
        if moved < tolerance:
            return ranks
    raise ArithmeticError(f"host scores still move by {moved}")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], distrust_factor: float = 1.0,
               damping: float = DAMPING) -> DataFrame:
    """Add ``host, path, rule, verdict, trust, distrust`` to ``pages (url, html, ...)``.

    ``rules`` holds ``(verdict, host, path)``; a rule fits its host and all
    subdomains when the URL's path starts with the rule's, and the longest
    fitting rule decides.  Without one, a page is blocked when its host's
    distrust is above ``distrust_factor`` times its trust, else allowed.  A
    null URL or one without ``://`` has an empty host and path, fits no rule
    and is allowed.  Columns of these names in ``pages`` are replaced.
    """
    spark = pages.sparkSession
    made = ["host", "path", "rule", "verdict", "trust", "distrust"]
    pages = pages.drop(*made)
    table = spark.createDataFrame([(h, p, v) for v, h, p in rules], "host string, path string, verdict string")
    located = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    by_path = located.filter("host <> ''").groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    fitting = written(host_rules(by_path, table), "host-rules")

    def ruled(df: DataFrame) -> DataFrame:
        fits = F.filter("rules", lambda r: F.startswith(F.col("path"), r.path))
        best = F.array_max(fits)
        return (df.join(fitting, "host", "left")
                .withColumns({"rule": best.getField("rule"), "verdict": best.getField("verdict")}).drop("rules"))

    counts = (ruled(located.select("host", "path")).filter(F.col("verdict").isNotNull())
              .groupBy(F.col("verdict").alias("kind"), "host").agg(F.count(F.lit(1)).alias("n")))
    counts = written(counts, "host-seeds")
    totals = counts.groupBy("kind").agg(F.sum("n").alias("all"))
    seeds = counts.join(totals, "kind").select("kind", "host", (F.col("n") / F.col("all")).alias("share"))
    links = written(host_links(pages), "host-links")
    both = links.withColumn("kind", F.lit("allow")).unionByName(links.select(
        F.col("target").alias("source"), F.col("source").alias("target"), "weight", F.lit("block").alias("kind")))
    scores = written(propagate(seeds, both, damping).groupBy("host").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "allow", F.col("score"))), F.lit(0.0)).alias("trust"),
        F.coalesce(F.sum(F.when(F.col("kind") == "block", F.col("score"))), F.lit(0.0)).alias("distrust")),
        "host-scores")
    trust, distrust = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("trust", "distrust"))
    by_host = F.when(distrust > distrust_factor * trust, "block").otherwise("allow")
    return (ruled(located).join(scores, "host", "left")
            .withColumns({"trust": trust, "distrust": distrust, "verdict": F.coalesce("verdict", by_host)})
            .select(*pages.columns, *made))
