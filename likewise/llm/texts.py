"""Helpers for operators that read texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likewise.sources.tables import shared_folder

#: Bytes of text handled at once by one task, so that memory stays flat for long texts.
SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text each (a longer text is a batch of its own)."""
    for batch in batches:
        length = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(length, dtype=np.int64) // size
        start = 0
        for stop in [*(np.flatnonzero(np.diff(part)) + 1).tolist(), len(length)]:
            if stop > start:
                yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8; null reads as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def lists(values: np.ndarray, sizes: list[int]) -> pa.ListArray:
    """Consecutive runs of ``values``, ``sizes`` long each, as a list column."""
    offsets = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def fold(key: str, folds: int) -> Column:
    """A stable number from 0 to ``folds`` - 1 for each row, from the key's text."""
    return F.crc32(F.col(key).cast("string")) % folds


def share(count: int, limit: int, *keys: str) -> Column:
    """True for about ``limit`` of ``count`` rows (all, if there are fewer), always the same ones."""
    return F.pmod(F.xxhash64(*keys, F.lit("share")), F.lit(1 << 30)) < int((1 << 30) * min(1.0, limit / max(count, 1)))


def score_texts(score: Callable[[list[bytes]], np.ndarray], text: str = "text") -> Column:
    """A column of ``score`` over whole texts, given as UTF-8 (null reads as empty)."""

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.concatenate([score([(t or "").encode() for t in batch[i : i + 500]]) for i in range(0, len(batch), 500)] or [np.empty(0)]))

    return run(F.col(text))


def written(df: DataFrame) -> DataFrame:
    """The rows as a table in the shared checkpoint folder.

    What reads it doesn't depend on the executors that made it, and starts from a short plan: a
    checkpointed frame hands what the optimizer knows to the next, which in loops grows by the round.
    """
    path = shared_folder(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
