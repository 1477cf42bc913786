"""Nearest neighbours of items: best ``k`` per seed, zero scores filling.

A complete pair table stores zero scores too, so a seed with fewer than ``k`` sharing
neighbours is padded with zero-score items in id order. Padding never builds
the dense table. Zero-score fillers for *every* seed come from a bounded pool:
the first ``2k + 1`` distinct titles by smallest item id and, for each of
them, its first ``2k`` items. A seed whose title is not in that title list
takes the first ``2k`` pool items; a seed whose title is in it takes the
first ``2k`` pool items of other titles. Either way the seed receives at most
``2k`` filler rows, so padding is linear in the number of seeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from likewise.operators.blocks import best_matches, merged_bags
from likewise.operators.features import postings
from likewise.sources.tables import write_once


def _by_score():
    return [F.col("score").desc(), F.col("item_id").asc()]


def _one(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def _ranked(df: DataFrame, k: int, partition: list[str] | None = None) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*_by_score()) if partition else Window.orderBy(*_by_score())
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def similar_items(items: DataFrame, seed: DataFrame, k: int = 20) -> DataFrame:
    """Best ``k`` items for one seed: ``rank, item_id, title, score``.

    ``seed`` is a DataFrame holding at most the seed's own item row (or none).
    The seed's few postings are broadcast against the whole postings table,
    so only the items that share a token are scored; the rest score 0.
    """
    cand = items.where(F.col("title").isNotNull()).select("item_id", "title", "tokens")
    seed = seed.where(F.col("title").isNotNull()).select("item_id", "title", "tokens")
    seed_titles = seed.select("title")
    cand = cand.join(F.broadcast(seed_titles), "title", "left_anti")
    seed_post = postings(seed, "item_id").select("token", F.col("tf").alias("seed_tf"))
    positives = (
        postings(cand, "item_id", keep=("title",))
        .join(F.broadcast(seed_post), "token")
        .groupBy("item_id", "title")
        .agg(F.sum(F.col("tf") * F.col("seed_tf")).cast("double").alias("score"))
        .orderBy(*_by_score())
        .limit(k)
    )
    # Zero-score fillers exist only when the seed does.
    fillers = _one(cand).join(F.broadcast(_one(seed).select("_one")), "_one", "left_semi")
    fillers = fillers.orderBy("item_id").limit(k).select("item_id", "title", F.lit(0.0).alias("score"))
    best = positives.unionByName(fillers).groupBy("item_id", "title").agg(F.max("score").alias("score"))
    top = best.orderBy(*_by_score()).limit(k)
    return _ranked(top, k).select("rank", "item_id", "title", "score")


def zero_filler_classes(items: DataFrame, n: int) -> DataFrame:
    """Filler lists of ``n`` zero-score items per title class.

    Returns ``cls, fillers`` where ``cls`` is null for seeds whose title is
    outside the leading-title list, and a title otherwise; ``fillers`` is an
    array of ``struct(item_id, title)`` in id order, without that title.
    Both the table and each array are bounded by ``n``, not by the data.
    """
    cand = items.where(F.col("title").isNotNull()).select("item_id", "title")
    leading = (
        cand.groupBy("title").agg(F.min("item_id").alias("first_id")).orderBy("first_id", "title").limit(n + 1)
    )
    w = Window.partitionBy("title").orderBy("item_id")
    pool = (
        cand.join(F.broadcast(leading.select("title")), "title", "left_semi")
        .withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") <= n)
        .groupBy(F.lit(1).alias("_one"))
        .agg(F.array_sort(F.collect_list(F.struct("item_id", "title"))).alias("pool"))
    )
    classes = leading.select(F.col("title").alias("cls")).unionByName(
        leading.limit(1).select(F.lit(None).cast("string").alias("cls"))
    )
    return _one(classes).join(pool, "_one").select(
        "cls",
        F.slice(
            F.filter("pool", lambda e: F.col("cls").isNull() | (e["title"] != F.col("cls"))), 1, n
        ).alias("fillers"),
    )


def pad_with_zeros(top: DataFrame, seeds: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Union per-seed best rows with zero-score fillers and keep the best ``k``.

    ``top`` has ``seed_id, item_id, title, score`` (positive scores, at most
    ``k`` per seed); ``seeds`` has ``seed_id, seed_title``.
    """
    classes = zero_filler_classes(items, 2 * k)
    titled = seeds.join(
        F.broadcast(classes.where(F.col("cls").isNotNull()).select(F.col("cls").alias("seed_title"), F.lit(True).alias("_lead"))),
        "seed_title",
        "left",
    ).select("seed_id", F.when(F.col("_lead"), F.col("seed_title")).alias("cls"))
    fill = titled.join(F.broadcast(classes), titled["cls"].eqNullSafe(classes["cls"])).select(
        "seed_id", F.inline("fillers"), F.lit(0.0).alias("score")
    )
    best = (
        top.select("seed_id", "item_id", "title", "score")
        .unionByName(fill)
        .groupBy("seed_id", "item_id", "title")
        .agg(F.max("score").alias("score"))
    )
    return _ranked(best, k, ["seed_id"])


def top_k_neighbours(items: DataFrame, k: int = 20) -> DataFrame:
    """Best ``k`` neighbours of every item: ``seed_id, rank, item_id, title, score``."""
    top = write_once(top_sharing_neighbours(items, k))
    seeds = items.where(F.col("title").isNotNull()).select(
        F.col("item_id").alias("seed_id"), F.col("title").alias("seed_title")
    )
    # Only seeds with fewer neighbours than that are padded.
    full = top.groupBy("seed_id").count().where(F.col("count") >= k).select("seed_id")
    padded = pad_with_zeros(top.join(full, "seed_id", "left_anti"), seeds.join(full, "seed_id", "left_anti"), items, k)
    rows = _ranked(top.join(full, "seed_id", "left_semi"), k, ["seed_id"]).unionByName(padded.select("seed_id", "item_id", "title", "score", "rank"))
    return rows.select("seed_id", "rank", "item_id", "title", "score")


def top_sharing_neighbours(items: DataFrame, k: int = 20) -> DataFrame:
    """Best ``k`` neighbours with a positive score, equal scores by id: ``seed_id, item_id, title, score``.

    Each block of items gives a seed its best ``k`` there, so all that is ranked afterwards is a few short lists.
    """
    bags = merged_bags(items, "item_id")
    # Dealt by seed once, for both steps.
    found = best_matches(bags, bags, k).repartition("seed_id")
    return _ranked(found.groupBy("seed_id", "item_id", "title").agg(F.max("score").alias("score")), k, ["seed_id"]).drop("rank")
