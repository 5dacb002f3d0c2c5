"""Allow and block rules for URLs, matched by host suffix and path prefix.

A rule names a host and the start of a path.  It fits that host and all its
subdomains.  Each URL is expanded into the expressions a rule could state:
every suffix of its host, joined to every prefix of its path that is as long
as some rule's path.  Expressions and rules meet in an equi-join on a short
hash; the full digest confirms a match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Hex digits of the SHA-256 digest that the join compares; the rest is confirmed afterwards.
SHORT_HASH = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end, as written; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
               default: str = "allow") -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has host, path and verdict (``allow`` or ``block``).  The rule
    with the longest host and path together wins; between equally long ones
    ``block`` does.  URLs that no rule fits, null ones and ones without
    ``://`` included, have a null rule and the verdict ``default``.  Repeated
    rows are judged one by one.

    Rules are joined like any table: Spark broadcasts them while they are
    small, and splits a crowded host's share otherwise.  Only the distinct
    lengths of their paths come to the driver.
    """
    shape = rules.agg(F.collect_set(F.length("path")).alias("lengths"),
                      F.max(F.size(F.split("host", r"\."))).alias("labels")).first()
    lengths, labels = sorted(shape["lengths"]), shape["labels"] or 0
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(max(labels, 1)))),
                           lambda n: F.array_join(F.slice(parts, -n, n), "."))
    prefixes = F.transform(F.filter(F.lit(lengths or [0]), lambda n: n <= F.length("path")),
                           lambda n: F.struct(F.substring(F.col("path"), F.lit(1), n).alias("start")))
    urls = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                        url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    expressions = (urls.withColumn("suffix", F.explode(suffixes))
                       .withColumn("prefix", F.explode_outer(prefixes))
                       .withColumn("digest", F.sha2(F.concat("suffix", "prefix.start"), 256)))
    known = rules.select(F.concat("host", "path").alias("rule"), "verdict").withColumn("full", F.sha2("rule", 256))
    fits = expressions.join(known, (F.substring("digest", 1, SHORT_HASH) == F.substring("full", 1, SHORT_HASH))
                            & (F.col("digest") == F.col("full")), "left")
    best = F.max(F.when(F.col("rule").isNotNull(),
                        F.struct(F.length("rule").alias("length"), (F.col("verdict") == "block").alias("blocks"),
                                 F.col("rule"), F.col("verdict"))))
    return (fits.groupBy("row", "id", "host", "path").agg(best.alias("best"))
                .select(F.col("id").alias(id_column), "host", "path", F.col("best.rule").alias("rule"),
                        F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
