"""Jobs that run the operators over whole corpus tables (``base`` holds ``<table>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from likewise.llm import class_ngrams, decontaminate, divergence, fingerprint, near_duplicates, quality, simhash, subwords, token_ledger, toxicity, url_filter, warc
from likewise.llm.texts import fold, score_texts, written
from likewise.sources.tables import read_table, shared_folder

FOLDS = 5
#: Bytes of an archive record's block at most: small records, so longer pages span several.
ARCHIVE_SEGMENT = 4 << 10
#: Hosts (with their subdomains) and beginnings of paths, and what to do with their pages.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _digest(values: Column) -> Column:
    """SHA-256 of the values as text, joined by commas."""
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model:
    """Learn from the labels outside the held-out fold, and from all texts without labels."""
    seen = labels.where(fold("doc_id", FOLDS) != 0)
    return quality.train(docs, seen.where("quality = 1"), quality.class_prior(seen))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """Learn from the labels outside the held-out fold."""
    return toxicity.train(docs, labels.where(fold("doc_id", FOLDS) != 0))


def _scored(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """How good each document's text is, and whether to keep it."""
    docs = read_table(spark, base, "documents")
    return _scored(docs, score_texts(quality_model(docs, read_table(spark, base, "labels"))), 0.3)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """How toxic each document's text is, and whether to reject it."""
    docs = read_table(spark, base, "documents")
    return _scored(docs, score_texts(toxicity_model(docs, read_table(spark, base, "labels"))), 0.5)


def subword_digests(spark: SparkSession, base: str) -> DataFrame:
    """Each document's subword ids and decoded text, as digests to compare tokenizer versions by."""
    model = subwords.model_path()
    coded = subwords.encode(read_table(spark, base, "documents"), model)
    return subwords.decode(coded, model).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), _digest(F.col("ids")).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def benchmark_hits(spark: SparkSession, base: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    found = decontaminate.find_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        _digest(F.array_sort(F.col("item_ids").cast("array<string>"))).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, and the one to keep of each."""
    found = near_duplicates.near_duplicates(read_table(spark, base, "documents"), width=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def source_differences(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return divergence.audit(read_table(spark, base, "documents"))


def fingerprint_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in three bits at most."""
    return simhash.near_duplicates(read_table(spark, base, "documents"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which pages to take from the web, by host and path."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge(read_table(spark, base, "pages"), rules)


def language_scores(spark: SparkSession, base: str) -> DataFrame:
    """How well each document's text follows the corpus, learned from six sevenths of the documents."""
    return class_ngrams.score(read_table(spark, base, "documents"), held_out=fold("doc_id", 7) == 2)


def fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of each text and of a half-replaced one, to see how likeness follows an edit."""
    return fingerprint.edited_and_next(read_table(spark, base, "documents"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write the pages as web archives, read them back, and report each record."""
    pages = read_table(spark, base, "pages")
    folder = shared_folder(spark, "archives")
    warc.write(pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")), folder, segment=ARCHIVE_SEGMENT)
    return warc.read(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _word_count(text: Column) -> Column:
    """Words between white space; null and blank texts have none."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), "\\s+"), "")).cast("bigint")


def token_totals(spark: SparkSession, base: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, kept up to date by signed changes.

    The ledger takes the documents in as a corpus that changes: of a quarter, half is there at first and the language
    isn't known yet; another quarter is withdrawn for a while. The totals are those of all documents as they are.
    """
    model = subwords.model_path()
    docs = read_table(spark, base, "documents")
    words = docs.select("doc_id", "source", "lang", F.lit("words").alias("tokenizer"), _word_count(F.col("text")).alias("tokens"))
    pieces = subwords.encode(docs, model, keep=("doc_id", "source", "lang")).select("doc_id", "source", "lang", F.lit(os.path.basename(model)).alias("tokenizer"), F.size("ids").cast("bigint").alias("tokens"))
    counts = written(words.unionByName(pieces))
    grows, leaves = fold("doc_id", 4) == 0, fold("doc_id", 4) == 1
    ledger = token_ledger.Ledger(spark, shared_folder(spark, "token_ledger"))
    ledger.commit(1, counts.withColumns({"tokens": F.when(grows, F.expr("tokens div 2")).otherwise(F.col("tokens")), "lang": F.when(~grows, F.col("lang"))}))
    for _ in range(2):  # as after a failure: the second commit replaces the first
        ledger.commit(2, counts.where(grows | leaves).withColumn("tokens", F.when(grows, F.col("tokens"))))
    ledger.commit(3, counts.where(leaves))
    return ledger.totals()
