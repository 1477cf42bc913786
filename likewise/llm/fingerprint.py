"""Document fingerprints by one-permutation MinHash, built from SQL functions alone.

Every shingle is hashed once. Its first bits choose one of 256 bins, and each bin keeps its
smallest hash. An empty bin borrows from a full one: the first that comes in an order of the
bins drawn for the empty one, so that alike documents borrow alike. The low eight bits of
each bin are stored; two documents' agreement is corrected for what chance adds to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS, BITS, WIDTH, PROBES = 256, 8, 5, 8
SPACES = " \t\n\x0b\f\r"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), then), 0)


def _bin(h: Column) -> Column:
    return F.shiftright(h, 64 - BINS.bit_length() + 1)


def _shingles(words: Column) -> Column:
    """Hashes of the runs of five words, or of all words if there are fewer."""
    one = F.transform(words, lambda w: F.xxhash64(w))
    return _let(one, lambda h: F.transform(F.slice(h, 1, F.greatest(F.size(h) - WIDTH + 1, F.lit(1))), lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, WIDTH)))))


def _fill(least: Column, bins: Column) -> Column:
    """A hash for every bin, from the full ones' (``least``, of the bins ``bins``).

    An empty bin tries a few others in its own order; only if none is full, it ranks all full ones.
    """
    each = F.sequence(F.lit(-BINS // 2).cast("bigint"), F.lit(BINS // 2 - 1).cast("bigint"))
    sparse = F.transform(each, lambda b: F.get(least, F.nullif(F.array_position(bins, b), F.lit(0)).cast("int") - 1))
    ranked = lambda i: F.array_min(F.transform(least, lambda h: F.struct(F.xxhash64(i, _bin(h)).alias("o"), h.alias("h"))))["h"]
    tried = lambda s, i: [F.get(s, F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(PROBES)]
    return _let(sparse, lambda s: F.transform(s, lambda h, i: F.coalesce(h, *tried(s, i), ranked(i))))


def bins(text: Column) -> Column:
    """The stored low bits of every bin, as an array of signed bytes; null for texts without words."""
    trimmed = F.btrim(F.lower(text), F.lit(SPACES))
    hashes = F.sort_array(_shingles(F.split(trimmed, r"[ \t\n\x0B\f\r]+")))
    least = _let(hashes, lambda s: F.filter(s, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(s, i - 1)))))
    full = _let(least, lambda s: _let(F.transform(s, _bin), lambda own: _fill(s, own)))
    return F.when(F.length(trimmed) > 0, F.transform(full, lambda h: (h.bitwiseAND(F.lit(2**BITS - 1)) - 2 ** (BITS - 1)).cast("tinyint")))


def packed(bins: Column) -> Column:
    """The bins as text, two hexadecimal digits each; empty for texts without words."""
    return F.coalesce(F.lower(F.array_join(F.transform(bins, lambda b: F.lpad(F.hex(b + F.lit(2 ** (BITS - 1))), 2, "0")), "")), F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of common shingles, from 0 to 1. Texts without words are alike, and unlike all others."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x) / BINS
    chance = 2.0**-BITS
    return F.when(a.isNull() & b.isNull(), 1.0).otherwise(F.coalesce(F.greatest((same - chance) / (1 - chance), F.lit(0.0)), F.lit(0.0)))


def edited_and_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of one whose second half is the next document's beginning.

    The next document is that with the next smaller ``doc_id``; after the last comes the first. Gives ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``. Null reads as empty, rows without an id
    are left out, and other columns too. Rows that repeat an id each count, in descending order of their texts.
    """
    docs = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Ranges of ids of about equal size; only the ends of ranges have to meet other ranges.
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0] or []
    docs = docs.withColumn("range", F.size(F.filter(F.lit(sorted(set(ends))).cast("array<bigint>"), lambda e: e < F.col("doc_id"))))
    placed = docs.withColumn("bins", bins(F.col("text")))
    heads = docs.groupBy("range").agg(F.max("doc_id").alias("doc_id"))
    before = Window.orderBy("range")  # one row for each range
    follows = heads.select(F.lead("range").over(before).alias("range"), "doc_id")
    last = heads.agg(F.min("range").alias("range"), F.max("doc_id").alias("doc_id"))
    follows = follows.where("range is not null").unionByName(last)
    heads = follows.join(docs.drop("range"), "doc_id").groupBy("range").agg(F.max("text").alias("head")).withColumn("head_bins", bins(F.col("head")))

    down = Window.partitionBy("range").orderBy(F.desc("doc_id"), F.desc("text"))
    paired = placed.select("*", F.lead("text").over(down).alias("next"), F.lead("bins").over(down).alias("next_bins"), F.lead("doc_id").over(down).isNull().alias("end"))
    half = F.floor(F.length("text") / 2).cast("int")
    beginning = F.when(F.col("end"), F.col("head")).otherwise(F.col("next"))
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring(beginning, F.lit(1), half))
    rows = paired.join(F.broadcast(heads), "range").select("doc_id", F.length("text").cast("bigint").alias("n_chars"), "bins", F.when(F.col("end"), F.col("head_bins")).otherwise(F.col("next_bins")).alias("next_bins"), edited.alias("edited"))
    rows = rows.withColumn("edited_bins", bins(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), packed(F.col("bins")).alias("fingerprint"), packed(F.col("edited_bins")).alias("edited_fingerprint"),
        likeness(F.col("bins"), F.col("edited_bins")).alias("near_edited"), likeness(F.col("bins"), F.col("next_bins")).alias("near_next"),
    )
