"""Allows or blocks URLs by rules for hosts and paths, at the cost of a few bit tests for most of them.

A URL could fit a rule for its host or any parent domain, with any beginning of its path that
is as long as some rule's. The rules' keys lie in a blocked Bloom filter: one hash picks a
64-bit block, others pick bits in it. Keys that pass are joined with the rules, which removes
false positives. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of 64 bits for each rule, bits set by each key, and the most blocks that a filter has (8 MB).
BLOCKS_A_RULE, BITS, MOST_BLOCKS = 2, 6, 1 << 20


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty without one."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), upper, upper.lower())


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    at = F.locate("://", F.coalesce(url, F.lit("")))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    """The key's bits within its block."""
    mask = F.lit(0).cast("bigint")
    for i in range(BITS):
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64(F.lit(i), key), F.lit(64)).cast("int")))
    return mask


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` of each row of ``pages`` (``page_id, url``).

    ``rules`` has ``host, path, verdict``. A rule fits its host and all subdomains if the URL's path starts with
    the rule's; the longest one wins, then the first by text. URLs that no rule fits get ``default``. Null URLs
    and those without ``://`` have neither host nor path. Repeated rows stay; other columns are left out.
    """
    rules = rules.where("host is not null and path is not null").groupBy(F.concat("host", "path").alias("rule"), F.length("path").alias("length")).agg(F.min("verdict").alias("verdict"))
    blocks = int(min(MOST_BLOCKS, max(1, rules.count() * BLOCKS_A_RULE)))
    filled = rules.groupBy(_block(F.col("rule"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("rule"))).alias("bits"))
    # One row holds the whole filter: all blocks in order.
    every = pages.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block")).join(filled, "block", "left")
    entries = every.agg(F.sort_array(F.collect_list(F.struct("block", F.coalesce("bits", F.lit(0).cast("bigint")).alias("bits")))).alias("e"))
    table = entries.select(F.col("e.bits")).scalar()
    lengths = F.lit(sorted(r.length for r in rules.select("length").distinct().collect())).cast("array<int>")

    urls = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring("path", F.lit(1), n))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))
    possible = F.filter(keys, lambda k: F.get("filter", _block(k, blocks)).bitwiseAND(_bits(k)) == _bits(k))
    hits = urls.select("host", "path").distinct().withColumn("filter", table).select("host", "path", F.explode(possible).alias("rule")).join(rules, "rule")
    best = hits.groupBy("host", "path").agg(F.min(F.struct(-F.length("rule"), "rule", "verdict")).alias("best"))
    judged = urls.join(best, ["host", "path"], "left")
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
