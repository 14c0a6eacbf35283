"""URL allow and block lists, matched by hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule and verdict of every row's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits
    its host and all subdomains where the url's path starts with the rule's. The
    longest rule (host and path together) wins; of equally long ones a block, then
    the one that sorts last. Each distinct url is expanded into its host suffixes
    combined with its path prefixes, of those lengths only that some rule's path
    has. Short hash prefixes are joined, full digests confirm.

    Returns ``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict`` (``default`` if none fits); existing columns of these names are
    replaced. A null url, or one without ``://``, has an empty host and path.
    """
    added = ["host", "path", "rule", "verdict"]
    pages = pages.drop(*added).withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    rules = rules.where("host is not null and path is not null and verdict is not null").select(
        F.concat("host", "path").alias("rule"), F.length("path").alias("path_length"), "verdict"
    )
    lengths = sorted(r.path_length for r in rules.select("path_length").distinct().collect())
    rules = rules.select("rule", "verdict", _digest(F.col("rule")).alias("digest"))
    rules = rules.withColumn("hash_prefix", F.substring("digest", 1, PREFIX_DIGITS))

    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda first: F.array_join(F.slice(labels, first, F.size(labels)), ".")
    )
    prefixes = F.transform(
        F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))
    urls = pages.where("host != ''").select("host", "path").distinct()
    hashed = urls.select("host", "path", F.explode(expressions).alias("expression")).select(
        "host", "path", _digest(F.col("expression")).alias("full")
    )
    fits = hashed.join(rules, F.substring("full", 1, PREFIX_DIGITS) == F.col("hash_prefix")).where("full = digest")
    order = F.struct(F.length("rule"), F.col("verdict") == "block", F.col("rule"), F.col("verdict"))
    best = fits.groupBy("host", "path").agg(F.max(order).alias("best"))
    best = best.select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    return pages.join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
