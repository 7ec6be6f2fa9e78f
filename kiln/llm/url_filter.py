"""Blocking of web pages by URL rules and by trust that spreads over links.

Rules decide on the pages they fit. For all other pages their host decides: trust
starts at hosts with allowed pages and follows links; distrust starts at hosts with
blocked pages and follows links backwards, to those who link there. Both are
personalised PageRanks over the links between hosts, computed with joins and sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import checkpoint_root
from kiln.sources.tables import read_table

# (verdict, host, path): fits the host and its subdomains where the path begins so.
RULES: list[tuple[str, str, str]] = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
DAMPING = 0.85
TOLERANCE = 1e-4
# A host is blocked from this distrust on, if it also exceeds its trust. A host without
# links has 1 - DAMPING times its share of blocked pages.
DISTRUST = 0.5 * (1 - DAMPING)

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINKED_HOSTS = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def _path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def with_rule(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add ``host``, ``path``, and ``rule`` and ``ruled`` (its verdict) of the longest rule that fits, else null.

    Of rules of equal length the first listed wins.
    """
    pages = pages.withColumns({"host": _host(F.col("url")), "path": _path(F.col("url"))})
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, host, path in reversed(sorted(rules, key=lambda r: -len(r[1] + r[2]))):
        fits = ((F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))) & F.startswith(F.col("path"), F.lit(path))
        name, verdict = F.when(fits, host + path).otherwise(name), F.when(fits, kind).otherwise(verdict)
    return pages.withColumns({"rule": name, "ruled": verdict})


def host_trust(pages: DataFrame) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` for the hosts of ``pages`` (``host``, ``html``, ``ruled``) and those they link to.

    Links inside a host are left out; several links between two hosts count as often as
    they occur. Pages without a host take no part.
    """
    checkpoint_root(pages.sparkSession)
    pages = pages.where("host != ''")
    links = (
        pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINKED_HOSTS), F.lit(1))).alias("to"))
        .select("host", F.translate("to", _UPPER, _LOWER).alias("to"))
        .where("host != to")
        .groupBy("host", "to")
        .agg(F.count("*").alias("n"))
        .checkpoint()
    )
    # Trust moves along the links, distrust against them, each split among a host's links.
    steps = None
    for kind, start, end in (("trust", "host", "to"), ("distrust", "to", "host")):
        total = links.groupBy(start).agg(F.sum("n").alias("total"))
        step = links.join(total, start).select(
            F.lit(kind).alias("kind"), F.col(start).alias("host"), F.col(end).alias("next"), (F.col("n") / F.col("total")).alias("part")
        )
        steps = step if steps is None else steps.union(step)
    steps = steps.checkpoint()
    share = lambda verdict: (1 - DAMPING) * F.avg((F.coalesce("ruled", F.lit("")) == verdict).cast("double"))
    seeds = pages.groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    seeds = seeds.select("host", F.expr("stack(2, 'trust', trust, 'distrust', distrust) AS (kind, seed)")).checkpoint()

    scores = seeds.withColumnRenamed("seed", "score")
    while True:
        # Each step is a contraction by DAMPING, so the changes fade at that rate at least.
        moved = steps.join(scores, ["kind", "host"]).select(
            "kind", F.col("next").alias("host"), (DAMPING * F.col("part") * F.col("score")).alias("score"), F.lit(0.0).alias("before")
        )
        news = (
            moved.union(seeds.select("kind", "host", "seed", F.lit(0.0)))
            .union(scores.select("kind", "host", F.lit(0.0), "score"))
            .groupBy("kind", "host")
            .agg(F.sum("score").alias("score"), F.sum("before").alias("before"))
            .checkpoint()
        )
        change = news.agg(F.max(F.abs(F.col("score") - F.col("before")))).first()[0]
        scores = news.drop("before")
        if change is None or change < TOLERANCE:
            break
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    ``pages`` has ``page_id``, ``url`` and ``html``. URLs that are null or have no ``://``
    have an empty host and path and are allowed.
    """
    ruled = with_rule(pages.select("page_id", "url", "html"), rules)
    blocked = host_trust(ruled.select("host", "html", "ruled")).where((F.col("distrust") >= DISTRUST) & (F.col("distrust") > F.col("trust")))
    by_host = blocked.select("host", F.lit("block").alias("by_host"))
    return ruled.join(by_host, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "by_host", F.lit("allow")).alias("verdict")
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the URL of every page of the ``pages`` table."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
