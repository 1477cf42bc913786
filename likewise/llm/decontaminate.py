"""Finds passages of benchmark items in documents, and removes them.

An item's windows are its runs of ``width`` consecutive words; a shorter item is one
window. The windows go to the tasks as a hash table whose keys are exact word
sequences, so every hit is verified by its lookup. A document's words are looked up only
where ``width`` words in a row belong to the items' vocabulary.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likewise.llm.texts import slices, utf8

#: Bytes of item text in one broadcast table; more items are looked up one such block after another.
BLOCK_BYTES = 16 << 20
RESULT = "doc_id bigint, n_words bigint, n_hit bigint, item_ids array<bigint>, spans array<struct<start: int, stop: int>>"
_ARROW = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.int64())), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))])
# A-Z become lower case; whatever is no ASCII letter or digit and not beyond ASCII becomes a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words(text: bytes) -> list[bytes]:
    """Lower-case words: runs of ASCII letters and digits and of characters beyond ASCII."""
    return text.translate(_FOLD).split()


class Windows:
    """The windows of some items, by length and exact words."""

    def __init__(self, items: list[tuple[int, str]], width: int) -> None:
        self.vocabulary: dict[bytes, int] = {}
        self.by_length: defaultdict[int, dict[bytes, set[int]]] = defaultdict(dict)
        for item, text in items:
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words((text or "").encode())], np.int32)
            length = min(width, len(ids))
            for i in range(len(ids) - length + 1 if length else 0):
                self.by_length[length].setdefault(ids[i : i + length].tobytes(), set()).add(item)

    def find(self, found: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Which of a document's words lie inside a window, and the items whose windows occur."""
        ids = np.array([self.vocabulary.get(w, 0) for w in found], np.int32)
        unknown = np.concatenate(([0], np.cumsum(ids == 0)))
        hit, items = np.zeros(len(ids), bool), set()
        for length, windows in self.by_length.items():
            for i in np.flatnonzero(unknown[length:] == unknown[:-length]).tolist():
                if own := windows.get(ids[i : i + length].tobytes()):
                    hit[i : i + length] = True
                    items |= own
        return hit, items


def _spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words as character positions in the text."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_FOLD))]
    edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0)).tolist()
    at = lambda b: len(text[:b].decode())
    return [{"start": at(places[a][0]), "stop": at(places[b - 1][1])} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def find_items(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """For each document ``doc_id, n_words, n_hit, item_ids, spans``.

    ``items`` has ``item_id, text``. ``n_hit`` counts the words inside any occurrence of a window, ``spans``
    has their runs as character positions, and ``item_ids`` the items found, in ascending order. Null and
    empty texts have no words. Repeated rows each give a row; other columns are left out.
    """
    items = items.select("item_id", "text").where("item_id is not null")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    rows = docs.select(F.col("doc_id").cast("bigint"), "text", F.expr("array()").cast("array<int>").alias("hit"), F.expr("array()").cast("array<bigint>").alias("item_ids"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        windows = docs.sparkSession.sparkContext.broadcast(Windows([tuple(r) for r in part], width))
        last = block == blocks - 1
        rows = rows.mapInArrow(_add(windows, last), RESULT if last else rows.schema)
    return rows


def _add(windows: Broadcast, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds one block's hits to those of the blocks before; the last block's turn sums up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text, before, seen in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), *(c.to_pylist() for c in batch.columns[2:]), strict=True):
                found = words(text)
                hit, items = windows.value.find(found)
                hit[before] = True
                items = sorted(items.union(seen))
                rows.append((doc_id, len(found), int(hit.sum()), items, _spans(text, hit) if hit.any() else []) if last else (doc_id, text.decode(), np.flatnonzero(hit).tolist(), items))
            schema = _ARROW if last else batch.schema
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    return run


def without_spans(text: str = "text", spans: str = "spans") -> Column:
    """The text without the characters of ``spans``."""
    start = lambda i: F.coalesce(F.get(F.col(spans), i - 1)["stop"], F.lit(0))
    kept = F.transform(spans, lambda s, i: F.substring(text, start(i) + 1, s["start"] - start(i)))
    return F.concat(F.array_join(kept, ""), F.substring(text, start(F.size(spans)) + 1, F.length(text)))
