"""Publishing jobs for the catalog and pair tables: dumps, round trips, loads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from likewise.sources import files
from likewise.sources.schemas import EDGES_SCHEMA, MOVIE_DOCS_SCHEMA, MOVIES_SCHEMA
from likewise.sources.tables import read_table, shared_folder

log = logging.getLogger(__name__)


def documents_json_dump(spark: SparkSession, base: str) -> DataFrame:
    """Dump the flat documents to JSON lines and read them back."""
    out = shared_folder(spark, "movie_docs_json")
    files.write_json_lines(read_table(spark, base, "movie_docs"), out)
    return files.read_json_lines(spark, out, MOVIE_DOCS_SCHEMA)


def catalog_csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Export the base catalog to CSV with a header and read it back."""
    out = shared_folder(spark, "movies_csv")
    files.write_csv(read_table(spark, base, "movies"), out)
    return files.read_csv(spark, out, MOVIES_SCHEMA)


def edges_upserted(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the newer pair export into the stored pairs, written to a new folder."""
    merged = files.upsert(
        read_table(spark, base, "cosine_edges"), read_table(spark, base, "edge_refresh"), ["title_i", "title_j"]
    )
    out = shared_folder(spark, "edges_upserted")
    merged.write.parquet(out)
    return spark.read.parquet(out)


def edges_truncated(spark: SparkSession, base: str) -> DataFrame:
    """Publish the stored pairs, then truncate them, keeping the schema."""
    table = shared_folder(spark, "pair_table")
    read_table(spark, base, "cosine_edges").write.parquet(table)
    return files.truncate(spark, table, EDGES_SCHEMA)


def load_edges(spark: SparkSession, base: str, table: str, exports: tuple[str, ...] = ("cosine_edges", "edge_refresh")) -> list[int]:
    """Append pair exports to the Parquet table at ``table``, and return its row count after each."""
    totals = []
    for name in exports:
        totals.append(files.append(read_table(spark, base, name), table))
        log.info("pair table has %d rows after loading %s", totals[-1], name)
    return totals


def edges_bulk_loaded(spark: SparkSession, base: str) -> DataFrame:
    """Append both pair exports to an empty serving table."""
    table = shared_folder(spark, "pair_table")
    files.truncate(spark, table, EDGES_SCHEMA)
    load_edges(spark, base, table)
    return files.read_loaded(spark, table, EDGES_SCHEMA)
