"""Catalog reconciliation: duplicate profiles, deduplication and enrichment.

A base catalog and a flat document collection describe the same movies with
different fields. Reconciliation keeps one row per title on each side (the
lowest key wins, so results are repeatable), takes the poster from the
documents, and publishes the result as the card catalog the serving jobs
read. Deduplication keeps the first row per title with a group limit, which
Spark cuts per map partition before the shuffle, so a title shared by a third
of all rows never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CARD_COLUMNS = ("id", "title", "poster", "tagline")


def first_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per ``key`` value (nulls form one group): the first by ``order``."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def dedupe_by_title(movies: DataFrame) -> DataFrame:
    """One row per title, the one with the smallest id; exact copies collapse."""
    return first_per_key(movies, "title", [F.col("id").asc_nulls_last()])


def dedupe_docs_by_title(docs: DataFrame) -> DataFrame:
    """One flat document per title, the one with the smallest ``_id.$oid``."""
    return first_per_key(docs, "title", [F.col("_id.$oid").asc_nulls_last()])


def enrich(base: DataFrame, docs: DataFrame) -> DataFrame:
    """Deduplicated base rows that have a document of the same title, plus its poster."""
    donor = dedupe_docs_by_title(docs.select("_id", "title", "poster").where(F.col("title").isNotNull()))
    b = dedupe_by_title(base)
    return b.join(donor.select("title", "poster"), "title", "inner").select(*base.columns, "poster")


def cards(enriched: DataFrame) -> DataFrame:
    """The card projection of the enriched catalog."""
    return enriched.select(*CARD_COLUMNS)


def distinct_count(key: str) -> Column:
    """Distinct values of ``key`` with null counted as one value when present."""
    return F.count_distinct(F.struct(F.col(key)))


def duplicate_profile(df: DataFrame, key: str, dataset: str, dedupe) -> DataFrame:
    """Rows, distinct rows, key rows and distinct keys, before and after dedup."""

    def profile(t: DataFrame, stage: str) -> DataFrame:
        whole = t.select(F.struct(*[F.col(c) for c in t.columns]).alias("_row"), F.col(key).alias("_key"))
        return whole.agg(
            F.lit(dataset).alias("dataset"),
            F.lit(stage).alias("stage"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("_row").alias("distinct_rows"),
            F.count(F.lit(1)).alias("title_rows"),
            F.count_distinct(F.struct("_key")).alias("distinct_titles"),
        )

    return profile(df, "before").unionByName(profile(dedupe(df), "after"))


def title_join_many(movies: DataFrame, docs: DataFrame) -> DataFrame:
    """Every (movie row, document row) pair with equal non-null titles, no dedup."""
    d = docs.select(F.col("_id.$oid").alias("doc_id"), "title")
    return movies.select("id", "title").join(d, "title").select("id", "doc_id", "title")
