"""Catalog reconciliation and publishing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likewise.operators import catalog
from likewise.plans.publishing import serving_store
from likewise.sources.tables import read_table, shared_folder
from likewise.sources import files


def titles_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    """The base catalog reduced to one row per title, lowest id kept."""
    return catalog.dedupe_by_title(read_table(spark, base, "movies"))


def duplicates_profile(spark: SparkSession, base: str) -> DataFrame:
    """Duplicate counts by title of both catalogs, before and after dedup."""
    movies = read_table(spark, base, "movies")
    docs = read_table(spark, base, "movie_docs")
    return catalog.duplicate_profile(movies, "title", "movies", catalog.dedupe_by_title).unionByName(
        catalog.duplicate_profile(docs, "title", "movie_docs", catalog.dedupe_docs_by_title)
    )


def title_matches(spark: SparkSession, base: str) -> DataFrame:
    """Base rows matched to documents by title with no dedup (fan-out kept)."""
    return catalog.title_join_many(read_table(spark, base, "movies"), read_table(spark, base, "movie_docs"))


def distinct_titles(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct titles per catalog table, null counted once."""
    parts = [
        read_table(spark, base, name).agg(
            F.lit(name).alias("dataset"), catalog.distinct_count("title").alias("distinct_titles")
        )
        for name in ("movies", "credits", "movie_docs")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Reconcile both catalogs, publish the enriched catalog and its title list.

    The catalog replaces the published table ``catalog``, which serving jobs read; the duplicate
    profile and the title list (text) go to the shared folder. Returns the published table.
    """
    movies = read_table(spark, base, "movies")
    docs = read_table(spark, base, "movie_docs")
    profile = catalog.duplicate_profile(movies, "title", "movies", catalog.dedupe_by_title).unionByName(
        catalog.duplicate_profile(docs, "title", "movie_docs", catalog.dedupe_docs_by_title)
    )
    profile.write.mode("overwrite").parquet(shared_folder(spark, "duplicate_profile"))
    store = serving_store(spark)
    store.publish({"catalog": catalog.enrich(movies, docs)})
    published = store.read("catalog")
    files.write_lines(published.select("title"), shared_folder(spark, "catalog_titles"))
    return published


def exported_titles(spark: SparkSession, base: str) -> DataFrame:
    """Write the enriched catalog's titles as text, one per line, and read them back."""
    enriched = catalog.enrich(read_table(spark, base, "movies"), read_table(spark, base, "movie_docs"))
    out = shared_folder(spark, "catalog_titles")
    files.write_lines(enriched.select("title"), out)
    return files.read_lines(spark, out).withColumnRenamed("value", "title")
