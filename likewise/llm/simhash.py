"""Near duplicates by SimHash fingerprints that differ in few bits.

Fingerprints are the leaves of a binary trie. A search for close ones walks the trie twice at
once: it keeps pairs of nodes and how many bits their paths differ in, goes down a level at a
time, and drops a pair when that number passes the limit.

Of four blocks of bits, at least one is the same in two fingerprints that differ in three bits.
So the trie is built four times, each time with another block on top, and there only pairs with
equal tops are followed. That splits each trie into small ones that tasks walk on their own. If
very many fingerprints have the same top, Spark itself goes down the levels below it, until the
pairs of nodes that are left are small enough for a task.

A task returns links that hold its groups together, not all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likewise.llm.components import components
from likewise.llm.texts import slices, utf8, written

BITS, BLOCK, DISTANCE, SEED = 64, 16, 3, 42
#: Fingerprints that a task walks at once, roughly, and pairs of nodes that it keeps at a time.
GROUP_SIZE, FRONTIER = 50_000, 1 << 18
#: Levels that Spark goes down at once below a crowded top.
STEP = 8


def fingerprint(text: bytes, width: int = 3) -> int:
    """The bits that are set in over half the hashes of the text's shingles, repeats included; 0 without words.

    A-Z count as a-z. Words stand between white space; a text of fewer than ``width`` is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: len(words) - width] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1 :].tolist())), "<u8", len(starts))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id, bits``: each text's fingerprint as a signed number; null reads as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = np.array([fingerprint(t, width) for t in utf8(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, bits bigint")


def close_pairs(keys: np.ndarray, second: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of keys (sorted, all different) that agree in the top block and differ in ``DISTANCE`` bits at most.

    With ``second``, the keys from there on are compared with those before, otherwise all with each other.
    """
    n = len(keys)
    start = (0, n, 0, n) if second is None else (0, second, second, n)
    waiting = [(0, np.array([[*start, 0]], np.int64).T)]
    while waiting:
        depth, nodes = waiting.pop()
        if nodes.shape[1] > FRONTIER:
            half = nodes.shape[1] // 2
            waiting += [(depth, nodes[:, :half]), (depth, nodes[:, half:])]
            continue
        a, a_end, b, b_end, _ = nodes
        single = (a_end - a == 1) & (b_end - b == 1)
        a_leaf, b_leaf = a[single], b[single]
        apart = keys[a_leaf] ^ keys[b_leaf]
        near = (a_leaf != b_leaf) & (np.bitwise_count(apart) <= DISTANCE) & (apart >> np.uint64(BITS - BLOCK) == 0)
        yield a_leaf[near], b_leaf[near]
        a, a_end, b, b_end, errors = nodes[:, ~single]
        if not len(a):
            continue
        ones = np.concatenate(([0], np.cumsum(keys >> np.uint64(BITS - 1 - depth) & np.uint64(1), dtype=np.int64)))
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        children = [np.stack(x) for x in ((a, a_mid, b, b_mid, errors), (a_mid, a_end, b_mid, b_end, errors), (a, a_mid, b_mid, b_end, errors + 1))]
        itself = a == b
        children.append(np.stack((a_mid, a_end, b, b_mid, errors + 1))[:, ~itself])
        below = np.concatenate(children, axis=1)
        allowed = DISTANCE if depth >= BLOCK else 0
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= allowed)]
        waiting.append((depth + 1, below))


def _linked(group: pa.Table) -> pa.Table:
    """``a, b``: links from each fingerprint to the first of those that it is connected with in this group."""
    bits = group.column("bits").to_numpy()
    keys = group.column("key").to_numpy().view(np.uint64)
    side = group.column("side").to_numpy()
    order = np.argsort(keys)
    bits, keys = bits[order], keys[order]
    first = np.arange(len(keys))
    for a, b in close_pairs(keys, int((side == 0).sum()) if side.any() else None):
        while True:
            a, b = first[a], first[b]
            a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
            if not len(a):
                break
            np.minimum.at(first, b, a)
            while (first[first] != first).any():
                first = first[first]
    rest = np.flatnonzero(first != np.arange(len(keys)))
    return pa.table({"a": bits[first[rest]], "b": bits[rest]})


def _top(depth: int, key: str = "key") -> Column:
    return F.shiftrightunsigned(key, BITS - depth)


def _crowded_pairs(keys: DataFrame, group_size: int) -> DataFrame:
    """The keys below crowded tops, once for each small pair of nodes that they are in."""
    depth, parts = BLOCK, []
    crowded = keys.groupBy("turn", _top(depth).alias("a")).count().where(F.col("count") > group_size)
    pairs = written(crowded.select("turn", "a", F.col("a").alias("b"), F.lit(0).alias("errors")))
    while not pairs.isEmpty():
        asked = pairs.select("turn", F.explode(F.array("a", "b")).alias("node")).distinct()
        below = keys.withColumn("node", _top(depth)).join(asked, ["turn", "node"]).groupBy("turn", "node", _top(depth + STEP).alias("child")).count()
        below = written(below)
        for end in "ab":
            pairs = pairs.join(below.select("turn", F.col("node").alias(end), F.col("child").alias(f"{end}_child"), F.col("count").alias(f"{end}_size")), ["turn", end])
        pairs = pairs.withColumn("errors", F.col("errors") + F.bit_count(F.col("a_child").bitwiseXOR(F.col("b_child")).bitwiseAND((1 << STEP) - 1)))
        pairs = written(pairs.where((F.col("errors") <= DISTANCE) & ((F.col("a") != F.col("b")) | (F.col("a_child") <= F.col("b_child")))))
        depth += STEP
        last = depth + STEP >= BITS
        size = F.when(F.col("a_child") == F.col("b_child"), F.col("a_size")).otherwise(F.col("a_size") + F.col("b_size"))
        small = pairs.where(F.lit(last) | (size <= group_size)).select("turn", F.col("a_child").alias("a"), F.col("b_child").alias("b"))
        ends = F.when(F.col("a") == F.col("b"), F.array(F.struct(F.col("a").alias("node"), F.lit(0).alias("side")))).otherwise(
            F.array(F.struct(F.col("a").alias("node"), F.lit(0).alias("side")), F.struct(F.col("b").alias("node"), F.lit(1).alias("side")))
        )
        members = small.select("turn", F.concat_ws(" ", F.lit(depth), "turn", "a", "b").alias("part"), F.inline(ends))
        parts.append(keys.withColumn("node", _top(depth)).join(members, ["turn", "node"]).select("bits", "key", "side", "part"))
        pairs = pairs.where(~F.lit(last) & (size > group_size)).select("turn", F.col("a_child").alias("a"), F.col("b_child").alias("b"), "errors")
    rows = keys.select("bits", "key", F.lit(0).alias("side"), F.lit("").alias("part")).limit(0)
    for part in parts:
        rows = rows.unionByName(part)
    return rows


def close_links(distinct: DataFrame, group_size: int = GROUP_SIZE) -> DataFrame:
    """``a, b``: links that connect all fingerprints (``bits``, all different) which differ in ``DISTANCE`` bits at most."""
    turned = [F.shiftleft("bits", BLOCK * i).bitwiseOR(F.shiftrightunsigned("bits", BITS - BLOCK * i)) if i else F.col("bits") for i in range(BITS // BLOCK)]
    keys = written(distinct.select("bits", F.posexplode(F.array(*turned)).alias("turn", "key")))
    tops = keys.groupBy("turn", _top(BLOCK).alias("top")).count().where(F.col("count") > group_size)
    crowded = written(tops.select("turn", "top"))
    groups = keys.count() * BLOCK // BITS // group_size + 1
    calm = keys.withColumn("top", _top(BLOCK))
    # Keys of different turns may be equal, so each turn is walked on its own.
    own = F.concat_ws(" ", "turn", F.pmod(F.xxhash64("top"), F.lit(groups)))
    if crowded.isEmpty():
        dealt = calm.select("bits", "key", F.lit(0).alias("side"), own.alias("part"))
    else:
        dealt = calm.join(crowded, ["turn", "top"], "left_anti").select("bits", "key", F.lit(0).alias("side"), own.alias("part"))
        dealt = dealt.unionByName(_crowded_pairs(keys, group_size))
    return dealt.groupBy("part").applyInArrow(_linked, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, width: int = 3, group_size: int = GROUP_SIZE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row: 16 hexadecimal digits, and the smallest id that links lead to.

    Texts are linked if their fingerprints differ in ``DISTANCE`` bits at most. Texts without words have the
    fingerprint zero and are linked like others. Rows without an id are left out; rows that repeat an id are
    linked by their own texts. Other columns are left out.
    """
    drawn = written(fingerprints(docs.where("doc_id is not null"), width))
    classes = drawn.groupBy("bits").agg(F.min("doc_id").alias("first"))
    found = components(written(close_links(classes.select("bits"), group_size)))
    placed = classes.join(found.withColumnRenamed("id", "bits"), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    placed = written(placed.select("bits", "component", "first"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = placed.join(least, "component").select("bits", "component_id")
    return drawn.join(groups, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
