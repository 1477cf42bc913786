"""Feature jobs: joined and parsed catalog, names, token bags, term counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likewise.operators import features
from likewise.plans.inputs import credit_items, flat_items, joined_catalog, parsed_catalog
from likewise.sources.tables import cut_lineage, read_table


def credits_joined(spark: SparkSession, base: str) -> DataFrame:
    """Catalog rows with their credits' title and raw cast and crew text."""
    return joined_catalog(spark, base)


def credits_parsed(spark: SparkSession, base: str) -> DataFrame:
    """Joined catalog with cast, crew, keywords and genres as typed arrays."""
    return parsed_catalog(spark, base)


def movie_directors(spark: SparkSession, base: str) -> DataFrame:
    """First exact ``Director`` of every credited movie id."""
    return features.directors(read_table(spark, base, "credits"))


def movie_leading_names(spark: SparkSession, base: str) -> DataFrame:
    """First three usable cast, keyword and genre names per joined movie."""
    return features.leading_name_lists(parsed_catalog(spark, base), 3)


def credit_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token bag of every credited movie."""
    return credit_items(spark, base)


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token bag of every flat document, ASCII letters and digits only."""
    return flat_items(spark, base)


def conformed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Flat documents conformed to the declared flat schema."""
    return features.conform(read_table(spark, base, "movie_docs"))


def document_row_ids(spark: SparkSession, base: str) -> DataFrame:
    """Flat documents with a stable unique ``row_id``, materialised once."""
    docs = read_table(spark, base, "movie_docs").select("_id", "title")
    return cut_lineage(features.row_index(docs))


def term_counts(spark: SparkSession, base: str) -> DataFrame:
    """Sparse term-count matrix of credited movies: ``item_id, token, tf``."""
    return features.postings(credit_items(spark, base), "item_id")


def token_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Every token with its total count and document count."""
    return features.vocabulary(features.postings(credit_items(spark, base), "item_id"))


def capped_vocabulary(spark: SparkSession, base: str, max_terms: int = 262144) -> DataFrame:
    """The ``max_terms`` most frequent tokens with their vector index."""
    vocab = features.vocabulary(features.postings(credit_items(spark, base), "item_id"))
    return features.vocabulary_capped(vocab, max_terms)


def credit_item_norms(spark: SparkSession, base: str) -> DataFrame:
    """Token count, term count and squared norm of every credited movie."""
    return features.item_norms(credit_items(spark, base))
