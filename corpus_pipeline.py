"""Turns raw documents into token ids for training, in stages that are each written as Parquet.

Each stage takes the documents that the one before kept. All but the last return the
documents' own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likewise.llm import corpus, decontaminate, near_duplicates, subwords
from likewise.llm.texts import score_texts
from likewise.sources.tables import read_table, shared_folder


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text scores 0.3 or more for quality; empty ones are scored like others."""
    model = corpus.quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(score_texts(model) >= 0.3)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text scores below 0.5 for toxicity."""
    model = corpus.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(score_texts(model) < 0.5)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id, and of equal rows one; rows without an id stay."""
    found = near_duplicates.near_duplicates(docs)
    copies = found.where("doc_id != component_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").distinct()
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def not_in_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    # Hits are carried by text, not by id, which may be missing or repeated.
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    found = decontaminate.find_items(keyed.select(F.col("_text").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias("_text")).distinct()
    return keyed.join(hit, "_text", "left_anti").select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, ids, decoded``: the subword ids of each text, and the text that they give back."""
    model = subwords.model_path()
    return subwords.decode(subwords.encode(docs, model), model)


STAGES = [
    ("quality", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", distinct_texts),
    ("benchmark passages", not_in_benchmarks),
    ("subword ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = shared_folder(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
