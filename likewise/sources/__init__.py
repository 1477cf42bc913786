"""Declared schemas, table readers and writers."""

from likewise.sources.schemas import (
    BASKETS_SCHEMA,
    CREDITS_SCHEMA,
    EDGES_SCHEMA,
    MOVIE_DOCS_SCHEMA,
    MOVIES_SCHEMA,
    SEARCHES_SCHEMA,
)
from likewise.sources.tables import cut_lineage, read_table, shared_folder

__all__ = [
    "BASKETS_SCHEMA",
    "CREDITS_SCHEMA",
    "EDGES_SCHEMA",
    "MOVIE_DOCS_SCHEMA",
    "MOVIES_SCHEMA",
    "SEARCHES_SCHEMA",
    "cut_lineage",
    "read_table",
    "shared_folder",
]
