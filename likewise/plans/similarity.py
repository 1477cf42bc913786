"""Similarity jobs: pair tables, neighbours and their sizing estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likewise.operators import edges as edge_ops
from likewise.operators import features, neighbours, pairs, sketches
from likewise.plans.inputs import DEFAULT_SEED_TITLE, credit_items, flat_items, seed_item
from likewise.sources.schemas import EDGES_SCHEMA
from likewise.sources.tables import read_table, shared_folder


def _ids(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"item_id_i": "id_i", "item_id_j": "id_j"})


def sharing_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Credited movie pairs sharing a token, by dot product."""
    return _ids(pairs.sparse_pairs(credit_items(spark, base)))


def all_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every pairable pair of credited movies, zero scores included."""
    return _ids(pairs.dense_pairs(credit_items(spark, base)))


def cosine_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Sharing pairs scored by normalised cosine similarity."""
    return _ids(pairs.sparse_pairs(credit_items(spark, base), metric="cosine"))


def strong_pairs(spark: SparkSession, base: str, min_score: float = 3) -> DataFrame:
    """Pairs whose dot product reaches ``min_score``; no others leave the task that scores them."""
    return _ids(pairs.thresholded_pairs(credit_items(spark, base), min_score))


def document_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Flat document pairs sharing a token, by dot product."""
    return pairs.sparse_pairs(flat_items(spark, base), id_col="doc_id").withColumnsRenamed(
        {"doc_id_i": "doc_i", "doc_id_j": "doc_j"}
    )


def export_pair_table(spark: SparkSession, base: str) -> DataFrame:
    """Write the dense pair table as compressed JSON lines in the serving shape and read it back."""
    dense = pairs.dense_pairs(credit_items(spark, base))
    out = shared_folder(spark, "pair_table")
    dense.select("title_i", "title_j", F.col("score").alias("cosine_similarity")).write.mode(
        "overwrite"
    ).json(out, compression="gzip")
    return spark.read.schema(EDGES_SCHEMA).json(out)


def similar_to_seed(spark: SparkSession, base: str, title: str = DEFAULT_SEED_TITLE, k: int = 20) -> DataFrame:
    """The ``k`` credited movies most similar to the seed movie."""
    items = credit_items(spark, base)
    return neighbours.similar_items(items, seed_item(items, title), k)


def all_neighbours(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` nearest neighbours of every credited movie."""
    return neighbours.top_k_neighbours(credit_items(spark, base), k)


def sharing_neighbours(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` best neighbours of each movie with a positive score, without scoring every pair."""
    return neighbours.top_sharing_neighbours(credit_items(spark, base), k).select("seed_id", "item_id", "score")


def document_neighbours(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` nearest neighbours of every flat document, equal scores by id, a null id first."""
    items = flat_items(spark, base).select(F.struct("doc_id").alias("item_id"), "title", "tokens")  # never null as a whole
    found = neighbours.top_k_neighbours(items, k)
    return found.select(F.col("seed_id.doc_id").alias("seed_id"), "rank", F.col("item_id.doc_id").alias("doc_id"), "title", "score")


def credits_similarity(spark: SparkSession, base: str, title: str = DEFAULT_SEED_TITLE, k: int = 20) -> DataFrame:
    """Batch job: tokens, the full pair table written once, then one seed's neighbours."""
    dense = pairs.dense_pairs(credit_items(spark, base))
    out = shared_folder(spark, "pair_table")
    dense.select("title_i", "title_j", F.col("score").alias("cosine_similarity")).write.mode(
        "overwrite"
    ).parquet(out)
    table = spark.read.parquet(out)
    return edge_ops.neighbours_from_edges(table, title, k)


def document_pair_count(spark: SparkSession, base: str) -> DataFrame:
    """Fit the document vocabulary, then count the pairs all-pairs scoring forms."""
    items = flat_items(spark, base)
    vocab = features.vocabulary(features.postings(items, "doc_id"))
    vocab.write.mode("overwrite").parquet(shared_folder(spark, "document_vocabulary"))
    return pairs.pairable_pair_count(items)


def approx_sharing_pair_count(spark: SparkSession, base: str) -> DataFrame:
    """Estimated sharing pairs and the exact number of pairable pairs."""
    items = credit_items(spark, base)
    est = sketches.approx_sharing_pairs(items).select("estimate", F.lit(1).alias("_one"))
    dense = pairs.pairable_pair_count(items).withColumn("_one", F.lit(1))
    return est.join(dense, "_one").select("estimate", F.col("pair_count").alias("dense_pairs"))


def approx_token_doc_counts(spark: SparkSession, base: str) -> DataFrame:
    """Count-min estimates of each token's document count, with a hot flag."""
    return sketches.count_min_doc_counts(credit_items(spark, base))


def approx_title_counts(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct titles of each catalog table."""
    parts = [
        sketches.approx_distinct(read_table(spark, base, name), "title").select(
            F.lit(name).alias("dataset"), "estimate"
        )
        for name in ("movies", "credits", "movie_docs")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
