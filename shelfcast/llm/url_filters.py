"""Block and allow rules for web addresses, applied to all their aliases.

A rule names a host and the start of a path; it fits that host, its subdomains
and every path below, and the longest fitting rule decides. Addresses that
redirect to each other or name each other as canonical are the same page: they
form connected groups, and what no rule decides follows its group. An allowed
address clears its aliases, else a blocked one blocks them.

Rules may be many; they are joined to the distinct hosts' suffixes. Groups are
found on hashed addresses by rounds of grouping and joining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.components import components
from shelfcast.llm.tables import stored

BLOCK, ALLOW = "block", "allow"
RULES = (("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW))
# Longer names can't be resolved, so no rule has one.
LONGEST_HOST = 253

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"(?i)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*?\burl\s*=\s*[\"']?([^\"'\s>]+)"


def _after_scheme(url: Column) -> Column:
    return F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")


def host(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, in small
    ASCII letters; empty for NULL and for addresses without a scheme."""
    name = F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), "^[^/?#]*", 0)
    return F.translate(name, _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host, without query and fragment."""
    return F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), "^[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Rules like ``("example.com/de/", "block")`` as a table of ``rule`` and
    ``verdict``."""
    return spark.createDataFrame(list(rules), "rule string, verdict string")


def page_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``target`` of every canonical link and every immediate
    redirect in the pages' ``html``. Relative targets belong to the page's host."""
    targets = F.concat(*[F.regexp_extract_all("html", F.lit(p), F.lit(1)) for p in (_LINK, _REFRESH)])
    found = pages.where("url is not null and html is not null").select("url", F.explode(targets).alias("target"))
    origin = F.regexp_extract("url", "^[^/?#]*://[^/?#]*", 0)
    whole = F.when(F.col("target").startswith("//"), F.concat(F.substring_index("url", "//", 1), "target")).when(
        F.col("target").startswith("/"), F.concat(origin, "target")
    )
    return found.select("url", F.coalesce(whole, "target").alias("target")).where(F.locate("://", F.col("target")) > 0)


def ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url``, ``rule`` and ``verdict`` of the distinct addresses that a rule
    fits. Of rules of the same length the one with the longer host wins, then
    the blocking one."""
    at = F.locate("/", F.col("rule"))
    own = rules.where(at > 0).select(
        F.translate(F.substring("rule", F.lit(1), at - 1), _UPPER, _LOWER).alias("suffix"),
        F.substring("rule", at, F.length("rule")).alias("start"),
        "rule",
        "verdict",
    )
    labels = F.split(F.substring("host", -LONGEST_HOST - 1, LONGEST_HOST + 1), "[.]")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    suffixes = F.filter(suffixes, lambda s: F.length(s) <= LONGEST_HOST)
    hosts = urls.select(host(F.col("url")).alias("host")).where("host <> ''").distinct()
    fitting = hosts.select("host", F.explode(suffixes).alias("suffix")).join(own, "suffix")
    placed = urls.select("url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    weight = F.struct(F.length("rule"), F.length("suffix"), F.col("verdict") == BLOCK, "rule", "verdict")
    found = placed.join(fitting, "host").where(F.col("path").startswith(F.col("start")))
    best = found.groupBy("url").agg(F.max(weight).alias("best"))
    return best.select("url", "best.rule", "best.verdict")


def judged(pages: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each
    ``url``; columns of ``pages`` with these names are replaced.

    ``links`` has the known redirects and canonical links (``url``,
    ``target``), also between addresses that are no pages. ``rule`` is the
    deciding rule or NULL. Without a rule the verdict follows the aliases:
    ``allow`` if a rule allows one of them, else ``block`` if a rule blocks one,
    else ``allow``. NULL addresses are allowed; links with a NULL end don't
    count. Repeated pages, links and rules change nothing.
    """
    key = lambda column: F.unhex(F.md5(F.col(column).cast("binary")))
    known = links.where("url is not null and target is not null and url <> target").select("url", "target")
    urls = pages.select("url").union(known.select("url")).union(known.select("target")).where("url is not null").distinct()
    decided = stored(ruled(urls, rules).withColumn("key", key("url")))

    groups = stored(components(known.select(key("url").alias("a"), key("target").alias("b")), "a", "b"))
    allowed = F.bool_or(F.col("verdict") == ALLOW)
    verdicts = groups.join(decided, groups.node == decided.key).groupBy("component").agg(F.when(allowed, ALLOW).otherwise(BLOCK).alias("by_alias"))
    aliases = groups.join(verdicts, "component").where(F.col("by_alias") == BLOCK).select(F.col("node").alias("key"), "by_alias")
    blocked = aliases.join(decided, "key", "left_anti").select("key", F.lit(None).cast("string").alias("rule"), F.col("by_alias").alias("verdict"))
    # Addresses that nothing blocks and no rule names need no row here.
    found = decided.select("key", "rule", "verdict").union(blocked)
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    asked = pages.select(*kept, host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), key("url").alias("_key"))
    return asked.join(found.withColumnRenamed("key", "_key"), "_key", "left").select(
        *kept, "host", "path", "rule", F.coalesce("verdict", F.lit(ALLOW)).alias("verdict")
    )
