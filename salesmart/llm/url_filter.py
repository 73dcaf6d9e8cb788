"""Allow or block web pages by lists of hosts and path prefixes.

Every entry of the lists goes into a blocked Bloom filter. A page's URL yields
one key for each way in which an entry could cover it; keys that the filter
does not know are dropped at once, the few others meet the lists in an exact
hash join, which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.bloom import possible_keys
from salesmart.llm.storage import stored

RULE_SCHEMA = "rule string, verdict string"
#: Rules name a host, which covers its subdomains, and the beginning of a path.
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
#: Sites of gambling and pill advertisers, blocked where no rule applies.
LISTED_URLS = ["http://casino-win.example.com/", "http://free-bets.example.com/", "http://cheap-pills.example.com/"]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, the
    path from there to ``?``, ``#`` or the end.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def _entries(spark: SparkSession, rules: DataFrame, listed: DataFrame) -> DataFrame:
    """Both lists as ``key, labels, length, rule, verdict``; listed URLs have no rule name."""
    host = F.substring_index("rule", "/", 1)
    named = rules.where("rule is not null").select(
        host.alias("host"), F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)").alias("path"), "rule", "verdict")
    listed_host, listed_path = url_parts(F.col("url"))
    unnamed = listed.where("url is not null").select(
        listed_host.alias("host"), listed_path.alias("path"), F.lit(None).cast("string").alias("rule"), F.lit("block").alias("verdict"))
    return named.union(unnamed.where("host <> ''")).dropDuplicates().select(
        F.concat("host", "path").alias("key"), F.size(F.split("host", "\\.")).alias("labels"), F.length("path").alias("length"), "rule", "verdict")


def filter_urls(pages: DataFrame, rules: DataFrame | None = None, listed: DataFrame | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for each ``url``.

    An entry covers its host and all subdomains, if the path starts with the
    entry's. The longest covering rule decides (of equally long ones, that
    which blocks, then the first by code point); without a rule, a listed URL
    blocks itself and all below it; any other page is allowed, null and broken
    URLs and those of empty lists included. Columns of these names are replaced.
    """
    spark = pages.sparkSession
    rules = spark.createDataFrame(RULES, RULE_SCHEMA) if rules is None else rules
    listed = spark.createDataFrame([(u,) for u in LISTED_URLS], "url string") if listed is None else listed
    pages = pages.drop("host", "path", "rule", "verdict")
    host, path = url_parts(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    entries = stored(_entries(spark, rules, listed), "url-lists")
    shapes = [(r.labels, r.length) for r in entries.select("labels", "length").distinct().collect()]
    if not shapes:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})

    possible = possible_keys(entries)
    # One key per shape of entry that the page can match: so many labels of the host, so many characters of the path.
    known = F.array(*(F.lit(labels << 32 | length).cast("long") for labels, length in shapes))
    labels, length = lambda s: F.shiftright(s, 32).cast("int"), lambda s: s.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
    fitting = F.filter(known, lambda s: (labels(s) <= F.size(F.split("host", "\\."))) & (length(s) <= F.length("path")))
    keys = F.transform(fitting, lambda s: F.concat(F.call_function("substring_index", F.col("host"), F.lit("."), -labels(s)), F.substring("path", F.lit(1), length(s))))
    hits = (pages.select("host", "path").where("host <> ''").distinct()
            .withColumn("key", F.explode(keys))
            .where(possible("key"))
            .join(entries.select("key", "rule", "verdict"), "key"))
    best = F.max_by(F.struct("rule", "verdict"), F.struct(
        F.col("rule").isNotNull(), F.coalesce(F.length("rule"), F.lit(0)), F.col("verdict") == "block"))
    found = stored(hits.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.*"), "url-verdicts")
    return (pages.join(found, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit("allow"))))
