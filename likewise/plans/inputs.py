"""Shared inputs of the jobs: catalog items, token bags and the card catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likewise.operators import catalog, features
from likewise.sources.tables import read_table

DEFAULT_SEED_TITLE = "Kestrel Bay Lanterns"
DEFAULT_SEEDS = ["Kestrel Bay Lanterns", "The Quiet Marble"]


def joined_catalog(spark: SparkSession, base: str) -> DataFrame:
    return features.join_credits(read_table(spark, base, "movies"), read_table(spark, base, "credits"))


def parsed_catalog(spark: SparkSession, base: str) -> DataFrame:
    return features.parse_nested(joined_catalog(spark, base))


def credit_items(spark: SparkSession, base: str) -> DataFrame:
    """Token bags of credited movies: ``item_id, title, tokens``."""
    return features.credits_tokens(parsed_catalog(spark, base))


def flat_items(spark: SparkSession, base: str) -> DataFrame:
    """Token bags of flat documents keyed by ``doc_id``."""
    return features.flat_tokens(read_table(spark, base, "movie_docs"))


def enriched_catalog(spark: SparkSession, base: str) -> DataFrame:
    return catalog.enrich(read_table(spark, base, "movies"), read_table(spark, base, "movie_docs"))


def card_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Cards ``id, title, poster, tagline`` of the enriched catalog."""
    return catalog.cards(enriched_catalog(spark, base))


def seed_item(items: DataFrame, title: str = DEFAULT_SEED_TITLE) -> DataFrame:
    """The item with the smallest id among those titled ``title`` (or none)."""
    return items.where(F.col("title") == F.lit(title)).orderBy("item_id").limit(1)
