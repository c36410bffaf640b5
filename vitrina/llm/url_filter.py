"""URL filtering by host and path rules, extended over redirects.

A page that no rule names is judged by its aliases: pages joined by redirects
or canonical links form groups (connected components), and a blocked member
blocks the rest.  An explicit allow rule always wins for the page it names.
"""

from __future__ import annotations

from html import unescape
from pathlib import Path
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vitrina.llm.common import UPPER, saved, table
from vitrina.llm.components import connected_components

SQL_FILE = Path(__file__).with_name("url_rules.sql")

# (verdict, host, path prefix); the longest fitting rule wins.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
_CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*>"""
_REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*>"""


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1), UPPER, UPPER.lower())


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def page_key(url: Column) -> Column:
    """What tells pages apart: host, path and query.  Null without a host."""
    host = host_of(url)
    return F.when(host != "", F.concat(host, path_of(url), F.regexp_extract(url, _PARTS, 3)))


def resolved(url: str | None, target: str) -> str | None:
    """Where a link on page `url` leads, as a browser reads it; null if it is malformed."""
    try:
        return urljoin(url or "", unescape(target))
    except ValueError:
        return None


@F.pandas_udf(StringType())
def _resolved(urls: pd.Series, targets: pd.Series) -> pd.Series:
    return pd.Series([resolved(u, t) for u, t in zip(urls, targets)], dtype=object)


def link_edges(pages: DataFrame) -> DataFrame:
    """(a, b) page keys joined by a canonical link or a redirect in `pages(url, html)`.

    Only the pages that have such a link are resolved in Python.
    """
    canonical = F.regexp_extract(F.regexp_extract("html", _CANONICAL, 0), r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(F.regexp_extract("html", _REFRESH, 0), r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    found = pages.select("url", F.explode(F.array(canonical, refresh)).alias("target")).filter("target != ''")
    ends = found.select("url", _resolved("url", "target").alias("target"))
    return ends.select(page_key(F.col("url")).alias("a"), page_key(F.col("target")).alias("b")).filter("a != b")


def apply_rules(urls: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """`urls(host, path, ...)` with `rule` and `verdict` of the longest fitting rule, else null.

    The host of a rule fits itself and its subdomains.  Rules are looked up
    once per distinct host, so a very common host costs one lookup.
    """
    table_of = urls.sparkSession.createDataFrame(rules, "verdict string, suffix string, prefix string")
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    ruled = (
        urls.select("host").distinct().select("host", F.explode(ends).alias("suffix")).join(table_of, "suffix")
        .groupBy(F.col("host").alias("ruled_host"))
        .agg(F.collect_list(F.struct(
            (F.length("suffix") + F.length("prefix")).alias("size"), "prefix",
            F.concat("suffix", "prefix").alias("rule"), "verdict")).alias("rules"))
    )
    fits = F.filter("rules", lambda r: F.col("path").startswith(r["prefix"]))
    joined = urls.join(saved(ruled, "url-rules"), F.col("host") == F.col("ruled_host"), "left")
    return joined.withColumn("best", F.array_max(fits)).select(
        *[urls[c] for c in urls.columns], F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict")
    )


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of `pages(page_id, url, html)`.

    Without a rule of its own a page is blocked if a rule blocks any page of
    its alias group, linked pages that are not stored included; else it is
    allowed.  Null urls and urls without `://` have an empty host and path,
    fit no rule and are allowed.  Repeated rows are judged alike.
    """
    groups = saved(connected_components(link_edges(pages)), "url-groups")
    members = groups.select("root", "node", F.concat(F.lit("http://"), "node").alias("url"))
    judged = apply_rules(members.select("root", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")), rules)
    blocked = judged.filter("verdict = 'block'").select("root").distinct()
    aliases = saved(groups.join(blocked, "root").select(F.col("node").alias("alias")), "url-groups")
    own = apply_rules(
        pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), page_key(F.col("url")).alias("key")),
        rules,
    )
    spread = own.join(aliases, F.col("key") == F.col("alias"), "left")
    inherited = F.when(F.col("alias").isNotNull(), F.lit("block")).otherwise(F.lit("allow"))
    return spread.select("page_id", "host", "path", "rule", F.coalesce("verdict", inherited).alias("verdict"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each stored page may enter the corpus, and the rule that says so."""
    return judge_pages(table(spark, base, "pages"))
