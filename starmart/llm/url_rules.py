"""Allow and block rules for URLs, looked up by hash prefix.

A URL is expanded into expressions: each suffix of its host joined with each
prefix of its path that ends at a slash, and with the whole path.  Rules and
expressions meet in an equi-join on the first digits of their SHA-256 digest;
the full digest then confirms the match.  A rule list can so be shipped and
joined as short integers, and no URL is compared with all rules.

The longest rule that fits decides; of equally long ones that with the longer
host, then blocking.  Hosts and paths are expanded as deep as any rule goes.
URLs with the same host and leading path are judged once, so a host that
holds a third of all pages costs no more than any other.

Defined cases: a null URL, or one without ``://``, has an empty host and path
and fits no rule; so does an empty path, even for a rule on a whole host.  An
empty rule table leaves the default verdict.  A rule path ends with a slash or
names a whole path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import RunTables
from starmart.llm.words import ascii_lower
from starmart.operators.skew import replicate_if_small

PREFIX_DIGITS = 8


def _located(url: Column) -> Column:
    """What follows the first ``://``; null without one."""
    return F.when(url.contains("://"), F.substring(url, F.instr(url, "://") + 3, F.length(url)))


def url_host(url: Column) -> Column:
    return F.coalesce(ascii_lower(F.regexp_extract(_located(url), "^[^/?#]*", 0)), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(_located(url), "^[^/?#]*(/[^?#]*)", 1), F.lit(""))


def _host_suffixes(host: Column, depth: int) -> Column:
    labels = F.split(host, r"\.")
    shortest_first = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth))), lambda n: F.array_join(F.slice(labels, -n, n), ".")
    )
    return shortest_first


def _path_prefixes(path: Column, depth: int) -> Column:
    """``/``, ``/a/``, ``/a/b/`` and so on, and the path itself."""
    parts = F.split(path, "/")
    folders = F.least(F.size(parts) - 1, F.lit(depth))
    prefixes = F.transform(F.sequence(F.lit(1), folders), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    return F.when(path == "", F.array().cast("array<string>")).otherwise(F.array_distinct(F.array_append(prefixes, path)))


def _leading_path(path: Column, depth: int) -> Column:
    """As much of a path as any rule can look at."""
    return F.when(
        F.size(F.split(path, "/")) - 1 > depth, F.concat(F.substring_index(path, "/", depth), F.lit("/"))
    ).otherwise(path)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every page under ``rules (host, path, verdict)``."""
    tables = RunTables(pages.sparkSession, "url-rules")
    clean = rules.where("host is not null and path is not null and verdict is not null").distinct()
    deepest = clean.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")))).first()
    labels, folders = deepest[0] or 1, deepest[1] or 1
    digest = F.sha2(F.concat("host", "path"), 256)
    listed = tables.keep(
        clean.select(
            F.substring(digest, 1, PREFIX_DIGITS).alias("prefix"),
            digest.alias("rule_digest"),
            F.concat("host", "path").alias("rule"),
            F.struct(
                F.length(F.concat("host", "path")).alias("length"),
                F.length("host").alias("host_length"),
                (F.col("verdict") == "block").alias("blocks"),
                F.col("verdict"),
            ).alias("rank"),
        ),
        "rules",
    )
    located = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    located = located.withColumn("head", _leading_path(F.col("path"), folders))
    expressions = (
        located.select("host", "head")
        .distinct()
        .withColumn("suffix", F.explode(_host_suffixes(F.col("host"), labels)))
        .withColumn("start", F.explode(_path_prefixes(F.col("head"), folders)))
        .withColumn("digest", F.sha2(F.concat("suffix", "start"), 256))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    )
    fitting = expressions.join(replicate_if_small(listed), "prefix").where(F.col("digest") == F.col("rule_digest"))
    decided = fitting.groupBy("host", "head").agg(F.max(F.struct("rank", "rule")).alias("best"))
    decided = tables.keep(decided.select("host", "head", "best.rule", F.col("best.rank.verdict").alias("ruled")), "decided")
    return located.join(replicate_if_small(decided), ["host", "head"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", F.lit(default)).alias("verdict")
    )
