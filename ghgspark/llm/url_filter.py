"""Judge URLs by rules and by a list of URLs, with a blocked Bloom filter before the exact join.

Rules and listed URLs are keys ``host/path``.  A URL can match a key only
through one of its own keys: each of its domains joined with the start of its
path in each length that occurs in the list.  A blocked Bloom filter (one
64-bit block per key hash) drops nearly all of them; an exact hash join on the
key removes the false positives that pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Blocks of the filter: a proven bound of its broadcast, 16 bytes each.
BLOCKS = 1 << 16
BITS_PER_KEY = 4


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, ASCII_UPPER, ASCII_LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def bloom_block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS))


def bloom_bits(key: Column) -> Column:
    """The bits that a key sets in its block."""
    bits = F.lit(0).cast("long")
    for seed in range(BITS_PER_KEY):
        place = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(64)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def bloom_filter(keys: DataFrame) -> DataFrame:
    """One row per used block of the filter over column ``key``: at most ``BLOCKS`` rows."""
    return keys.groupBy(bloom_block(F.col("key")).alias("block")).agg(F.bit_or(bloom_bits(F.col("key"))).alias("bits"))


def filter_urls(pages: DataFrame, rules: DataFrame, unlisted: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict``, one row per input row.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``.  A rule fits
    its host and all subdomains where the URL's path starts with the rule's;
    the longest fitting rule (then the one first by code points) decides, and
    ``unlisted`` holds where none fits.  Repeated rules count once, with the
    least verdict by code points, so ``allow`` wins over ``block``.
    """
    keyed = (
        rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
        .groupBy(F.concat("host", "path").alias("key"), F.length("path").alias("path_length"))
        .agg(F.min("verdict").alias("rule_verdict"))
    )
    # How long the paths of rules are: a few numbers, gathered into one array.
    lengths = keyed.agg(F.sort_array(F.collect_set("path_length")).alias("lengths")).first().lengths
    urls = pages.select("page_id", "url").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    distinct = urls.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    starts = F.array(*[F.struct(F.lit(n).alias("n"), F.substring("path", 1, n).alias("start")) for n in lengths])
    starts = F.filter(starts, lambda s: F.length(s["start"]) == s["n"]) if lengths else F.array()
    if not lengths:
        judged = urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(unlisted)})
        return judged.select("page_id", "host", "path", "rule", "verdict")
    own_keys = F.flatten(
        F.transform(domains, lambda d: F.transform(starts, lambda s: F.struct(F.concat(d, s["start"]).alias("key"), s["n"].alias("path_length"))))
    )
    keys = distinct.select("host", "path", F.inline(own_keys)).withColumn("block", bloom_block(F.col("key")))
    possible = keys.join(F.broadcast(bloom_filter(keyed)), "block").where(
        F.col("bits").bitwiseAND(bloom_bits(F.col("key"))) == bloom_bits(F.col("key"))
    )
    fitting = possible.join(keyed, ["key", "path_length"])
    longest = F.min(F.struct(-F.length("key"), "key", "rule_verdict"))
    decided = fitting.groupBy("host", "path").agg(longest.alias("best"))
    judged = urls.join(decided, ["host", "path"], "left")
    return judged.select(
        "page_id", "host", "path", F.col("best.key").alias("rule"), F.coalesce("best.rule_verdict", F.lit(unlisted)).alias("verdict")
    )
