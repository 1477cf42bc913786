"""Approximate sizing of catalogs, tokens and pair tables before building them.

* Distinct titles use a theta sketch, which is exact while the number of
  distinct values stays below its nominal size and has about 0.8% relative
  error beyond it.
* Token document counts use a count-min sketch built with DataFrame
  operations: ``depth`` hash rows of ``width`` counters. Estimates never
  fall below the true count and exceed it by at most ``eps * N`` with
  probability ``1 - delta``. The width scales with the mean number of
  distinct tokens per item (a bag-size bound), not with the number of items,
  so the sketch is broadcast safely.
* Sharing pairs are counted exactly for a sample of the items, and scaled up.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.operators.blocks import match_counts
from likewise.operators.features import postings
from likewise.sources.tables import write_once


def approx_distinct(df: DataFrame, col: str, lg_nominal: int = 14) -> DataFrame:
    """Estimated number of distinct non-null values of ``col``: ``estimate``."""
    return df.where(F.col(col).isNotNull()).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(F.col(col), lg_nominal)).cast("double").alias("estimate")
    )


def count_min_doc_counts(items: DataFrame, eps: float = 0.001, delta: float = 0.01, hot_share: float = 0.01) -> DataFrame:
    """Estimated number of items holding each token: ``token, estimate, hot``.

    ``hot`` flags tokens whose estimate exceeds ``hot_share`` of the items.
    """
    # The sketch's additive error is eps' times the number of postings it
    # holds; scaling eps' by items / postings keeps it within eps * N items.
    sizes = items.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.size(F.array_distinct("tokens"))).alias("p")
    ).first()
    per_item = (sizes["p"] or 0) / sizes["n"] if sizes["n"] else 1.0
    width = int(math.ceil(math.e * max(per_item, 1.0) / eps))
    depth = int(math.ceil(math.log(1.0 / delta)))
    rows = F.sequence(F.lit(0), F.lit(depth - 1))
    post = postings(items, "item_id").select("token")
    hashed = post.select("token", F.explode(rows).alias("j")).withColumn(
        "bucket", F.pmod(F.xxhash64("token", "j"), F.lit(width))
    )
    sketch = hashed.groupBy("j", "bucket").agg(F.count(F.lit(1)).alias("c"))
    tokens = post.distinct()
    probes = tokens.select("token", F.explode(rows).alias("j")).withColumn(
        "bucket", F.pmod(F.xxhash64("token", "j"), F.lit(width))
    )
    est = probes.join(F.broadcast(sketch), ["j", "bucket"], "left").groupBy("token").agg(
        F.min(F.coalesce("c", F.lit(0))).alias("estimate")
    )
    n = items.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    return est.withColumn("_one", F.lit(1)).join(F.broadcast(n), "_one").select(
        "token", F.col("estimate").cast("long"), (F.col("estimate") > F.col("_n") * hot_share).alias("hot")
    )


def approx_sharing_pairs(items: DataFrame, sample: int = 2048) -> DataFrame:
    """Estimated number of pairs with different non-null titles that share a token: ``estimate, error``.

    About ``sample`` items, chosen by a hash of their ids, are scored against all others, and their exact numbers of
    partners stand for those of the rest. ``error`` is twice the estimate's standard error; with ``sample`` items
    or fewer the count is exact.
    """
    named = write_once(items.where(F.col("title").isNotNull()).select("item_id", "title", "tokens"))
    total = named.count()
    share = min(1.0, sample / total) if total else 1.0
    chosen = named.where(F.pmod(F.xxhash64("item_id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))
    each = match_counts(chosen, named)
    spread = F.coalesce(F.stddev("n"), F.lit(0.0)) * F.sqrt(F.lit(1.0 - share)) / F.sqrt(F.greatest(F.count("*"), F.lit(1)))
    return each.agg((F.coalesce(F.avg("n"), F.lit(0.0)) * total / 2).alias("estimate"), (spread * total).alias("error"))
