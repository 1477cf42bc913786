"""Structured Streaming versions of the loading and serving jobs."""

from likewise.streaming.jobs import (
    answer_generate_stream,
    answer_search_stream,
    answer_stage_stream,
    current_edges,
    load_edge_stream,
    upsert_edge_stream,
)

__all__ = [
    "answer_generate_stream",
    "answer_search_stream",
    "answer_stage_stream",
    "current_edges",
    "load_edge_stream",
    "upsert_edge_stream",
]
