"""Groups of near-duplicate documents by HyperMinHash and exact confirmation.

A document's set holds its distinct word shingles. Its hashes are dealt to 128 buckets,
and each bucket keeps its minimum in compressed form: how many zeros it starts with, and
its next ten bits. Documents with equal sets become one class first. Classes that agree in
a band of four registers meet in a bucket; each compares with the bucket's centre only,
first by the similarity that the registers suggest and then by the whole sets. Most of a
large group of copies is linked by that.

What may still be linked, although no centre told, are documents in buckets with more than
one component. Two such sets of similarity ``t`` must share one of their rarest shingles,
among the first ``n - ceil(t * n) + 1`` of each. Joining on these finds every remaining
link, without comparing all members of a bucket with each other. How many of these they
share limits how many they can share in all, which rules out most pairs that come close.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from likewise.llm.components import components
from likewise.llm.texts import lists, slices, utf8, written

REGISTERS, BAND, MANTISSA = 128, 4, 10
#: Registers of different minima agree about this often.
COLLISIONS = 2.0**-MANTISSA
#: How far an estimate may fall short of the similarity asked for: over five standard deviations.
MARGIN = 0.2
EMPTY = -1
#: How often buckets with several components are given another centre before the rest is joined.
MORE_CENTRES = 2


def shingles(text: bytes, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words (all words, if there are fewer); A-Z count as a-z."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    mixed = own[: len(own) - width + 1].copy()
    for i in range(1, width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + own[i : len(own) - width + 1 + i]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.unique(mixed ^ (mixed >> np.uint64(31)))


def registers(hashes: np.ndarray) -> np.ndarray:
    """The compressed minimum of each bucket; hashes come sorted, so buckets are runs of them."""
    bits = REGISTERS.bit_length() - 1
    edges = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - bits)
    first = np.searchsorted(hashes, edges)
    full = first < np.append(first[1:], len(hashes))
    rest = (hashes[np.minimum(first, len(hashes) - 1)] << np.uint64(bits) | np.uint64(1)).astype(np.float64)
    part, exponent = np.frexp(rest)
    return np.where(full, ((64 - exponent) << MANTISSA) + ((2 * part - 1) * 2**MANTISSA).astype(np.int64), EMPTY).astype(np.int32)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, digest, registers`` of every text; the last two are null for empty sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingles(t, width) for t in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([registers(s) if len(s) else None for s in sets], pa.list_(pa.int32())),
                ],
                ["doc_id", "n_shingles", "digest", "registers"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_shingles bigint, digest binary, registers array<int>")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """``id, hashes``: the whole sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingles(t, width).view(np.int64) for t in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), lists(np.concatenate(sets), [*map(len, sets)])], ["id", "hashes"])

    return docs.select("doc_id", "text").mapInArrow(run, "id bigint, hashes array<bigint>")


def estimate(a: Column, b: Column) -> Column:
    """The similarity that two documents' registers suggest, less what chance agreement adds."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: ((x == y) & (x != EMPTY)).cast("int")), F.lit(0), lambda n, x: n + x)
    used = F.aggregate(F.zip_with(a, b, lambda x, y: ((x != EMPTY) | (y != EMPTY)).cast("int")), F.lit(0), lambda n, x: n + x)
    return (same / used - COLLISIONS) / (1 - COLLISIONS)


def _both(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """Add the columns of ``table`` (by ``id``) for both ends of each pair, as ``a_...`` and ``b_...``."""
    for end in ("a", "b"):
        pairs = pairs.join(table.select(F.col("id").alias(end), *(F.col(c).alias(f"{end}_{c}") for c in columns)), end)
    return pairs


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    shared = F.size(F.array_intersect("a_hashes", "b_hashes"))
    union = F.size("a_hashes") + F.size("b_hashes") - shared
    return _both(pairs, sets, "hashes").where(100 * shared >= percent * union).select("a", "b")


def _near_sizes(percent: int) -> Column:
    return 100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")


def _rest(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share one of their rarest shingles (``sets``: ``id, component, n, hashes``)."""
    each = written(sets.select("id", "component", "n", F.explode("hashes").alias("shingle")))
    frequent = each.groupBy("shingle").agg(F.count("*").alias("df"))
    by_rarity = Window.partitionBy("id").orderBy("df", "shingle")
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    rare = each.join(frequent, "shingle").withColumn("place", F.row_number().over(by_rarity)).where((F.col("place") <= first) & (F.col("df") > 1))
    rare = written(rare.select("id", "component", "n", "shingle"))
    a, b = (rare.select("shingle", *(F.col(c).alias(f"{end}_{c}") for c in ("id", "component", "n"))) for end in "ab")
    met = a.join(b, "shingle").where((F.col("a_id") < F.col("b_id")) & (F.col("a_component") != F.col("b_component")) & _near_sizes(percent))
    pairs = met.groupBy(F.col("a_id").alias("a"), F.col("b_id").alias("b"), "a_n", "b_n").agg(F.count("*").alias("shared"))
    # Other shingles that both have lie behind the rarest ones of at least one of the two.
    most = F.col("shared") + F.ceil(F.greatest("a_n", "b_n") * percent / 100) - 1
    return pairs.where((100 + percent) * most >= percent * (F.col("a_n") + F.col("b_n"))).select("a", "b")


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs that sizes and registers don't rule out."""
    near = estimate(F.col("a_registers"), F.col("b_registers")) >= percent / 100 - MARGIN
    return _both(pairs, classes, "n", "registers").where(_near_sizes(percent) & near).select("a", "b")


def _between_components(placed: DataFrame, turn: int) -> DataFrame:
    """In each bucket, a member of the largest component with one of each other component, drawn anew each ``turn``."""
    drawn = F.min(F.struct(F.xxhash64("id", F.lit(turn)).alias("o"), "id"))["id"]
    one = placed.groupBy("bucket", "component").agg(drawn.alias("id"), F.count("*").alias("size"))
    centre = one.groupBy("bucket").agg(F.max(F.struct("size", "component", "id"))["id"].alias("centre"))
    return one.join(centre, "bucket").where("id != centre").select(F.least("centre", "id").alias("a"), F.greatest("centre", "id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: ``doc_id, n_shingles, component_id``.

    Two documents are linked if their sets of ``width``-word shingles have ``percent`` of their union in common;
    ``component_id`` is the smallest id that links lead to. Documents without words stay alone. Rows without an id
    are left out, and rows that repeat an id count as one document. Other columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null")
    drawn = written(sketches(docs, width))
    classes = written(drawn.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers")))

    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.struct(i.alias("i"), F.slice("registers", i * BAND + 1, BAND).alias("r")))
    full = F.filter(bands, lambda x: F.exists(x["r"], lambda r: r != EMPTY))
    dealt = classes.select("id", F.explode(F.transform(full, lambda x: F.xxhash64(x["i"], x["r"]))).alias("bucket"))
    centres = dealt.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("id").alias("o"), "id"))["id"].alias("centre"), F.count("*").alias("size")).where("size > 1")
    members = written(dealt.join(centres, "bucket").select("bucket", "id", "centre"))

    sets = written(_sets(docs.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), width))
    pairs = members.where("id != centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    links, tried = written(_confirmed(_likely(pairs, classes, percent), sets, percent)), 0
    while True:
        found = components(links)
        placed = members.join(found, "id", "left").select("bucket", "centre", "id", F.coalesce("component", "id").alias("component"))
        # All have been compared with their centre, so a bucket is done if the others are one component.
        mixed = placed.where("id != centre").groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
        placed = written(placed.join(mixed, "bucket", "left_semi"))
        tried += 1
        if tried > MORE_CENTRES:
            break
        more = written(_confirmed(_likely(_between_components(placed, tried), classes, percent), sets, percent))
        links = links.unionByName(more)
    unsure = placed.select("id", "component").distinct()
    # Written once, as finding components reads its links more than once.
    rest = written(_confirmed(_rest(sets.join(unsure, "id").select("id", "component", F.size("hashes").alias("n"), "hashes"), percent), sets, percent))
    found = components(links.unionByName(rest))

    same = classes.join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    each = drawn.select("doc_id", "n_shingles", "digest").join(same, "digest", "left")
    return each.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("component_id", "doc_id")).alias("component_id"))
