"""Continuous loading and serving with Structured Streaming.

Exactly-once across stops and restarts works as follows:

* Pair files are loaded in ``foreachBatch`` too: each micro-batch has a folder of
  its own inside the table, which a replayed batch replaces. Batch loads can append
  to the same table; :func:`likewise.sources.files.read_loaded` reads both.
* Requests are answered in ``foreachBatch``. Each micro-batch writes its
  answers to a folder named by its batch id, replacing that folder, so a batch
  that is replayed after a failure rewrites the same output instead of adding
  to it. Retried requests (the same id again) are removed by streaming
  deduplication on the id. Every id seen is kept in state, which is exact
  whatever the arrival order; use a RocksDB state store for large id spaces.

Static inputs (cards, the per-seed recommendation index) are computed once
and written to the shared folder, then read by every micro-batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from likewise.operators import baskets as basket_ops
from likewise.operators import recommend, search
from likewise.sources import files
from likewise.sources.schemas import EDGES_SCHEMA


def _materialise(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def load_edge_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append pair-score JSON-lines files arriving in ``source`` to ``table``.

    Runs until the files present now are consumed; run it again (with the
    same ``checkpoint``) to pick up files that arrived since.
    """
    reader = spark.readStream.schema(EDGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    name = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/stream-{name}-{batch_id}")

    return (
        reader.json(source)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _answer_each_batch(
    requests: DataFrame,
    key: str,
    answer: Callable[[DataFrame], DataFrame],
    out: str,
    checkpoint: str,
) -> StreamingQuery:
    deduped = requests.dropDuplicates([key])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # an answer reads its requests several times
        try:
            answer(batch).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        finally:
            batch.unpersist()

    return (
        deduped.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def answer_search_stream(requests: DataFrame, cards: DataFrame, out: str, checkpoint: str, work: str) -> StreamingQuery:
    """Answer a stream of search requests once per ``query_id``."""
    fixed = _materialise(cards, f"{work}/cards")

    def answer(batch: DataFrame) -> DataFrame:
        return search.search_requests(fixed, batch)

    return _answer_each_batch(requests, "query_id", answer, out, checkpoint)


def answer_stage_stream(requests: DataFrame, cards: DataFrame, out: str, checkpoint: str, work: str) -> StreamingQuery:
    """Validate a stream of stage requests once per ``basket_id``."""
    fixed = _materialise(cards.select("id", "title"), f"{work}/cards")

    def answer(batch: DataFrame) -> DataFrame:
        return basket_ops.stage_answers(batch, fixed)

    return _answer_each_batch(requests.where(F.col("route") == "stage"), "basket_id", answer, out, checkpoint)


def answer_generate_stream(
    requests: DataFrame, edges: DataFrame, cards: DataFrame, out: str, checkpoint: str, work: str, k: int = 12
) -> StreamingQuery:
    """Recommend for a stream of generate requests once per ``basket_id``."""
    fixed = _materialise(cards, f"{work}/cards")
    index = _materialise(recommend.last_seen_index(edges, k), f"{work}/last_seen_index")

    def answer(batch: DataFrame) -> DataFrame:
        sets = recommend.generate_seed_sets(batch)
        answers = recommend.last_seen_answers(index, sets, k)
        return recommend.answer_baskets(sets, answers, fixed).select(
            "basket_id", "rank", "id", "title", "poster", "tagline", "score"
        )

    return _answer_each_batch(requests.where(F.col("route") == "generate"), "basket_id", answer, out, checkpoint)


def read_answers(spark: SparkSession, out: str, schema) -> DataFrame:
    """All answers written so far by a request stream (batch folders merged)."""
    df = spark.read.schema(schema).parquet(out)
    return df.select(*[c for c in df.columns if c != "batch"])


def upsert_edge_stream(refresh: DataFrame, log: str, checkpoint: str) -> StreamingQuery:
    """Record a stream of refreshed pair scores in an append-only refresh log.

    Each micro-batch writes its rows to ``log/batch=<id>``, replacing that
    folder, so replays never duplicate rows. :func:`current_edges` merges the
    log over the stored table.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    return (
        refresh.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_edges(spark: SparkSession, stored: DataFrame, log: str) -> DataFrame:
    """The stored table with every refreshed title pair replaced by its refresh rows."""
    refreshed = spark.read.parquet(log).select(*EDGES_SCHEMA.fieldNames())
    return files.upsert(stored, refreshed, ["title_i", "title_j"])
