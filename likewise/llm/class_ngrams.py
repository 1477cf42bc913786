"""Scores texts by a class-based bigram model of the corpus.

Every word of the corpus has a class. The most frequent words, and groups of all other words by
their last letters, are put into classes by exchange: each moves to the class that makes the
corpus likeliest, until few move. The next frequent ones then move between these classes in a few
passes over the corpus, and last each other word gets the class that is likeliest between the
classes that stand before and after it. Only words that the corpus lacks keep their group's.
A text's probability is that of its classes, each given the one before, times that of each word
within its class.

Counts cover the whole corpus. Tasks know the counts and classes of frequent words only. They ask
for the others once for each block of texts, by hash: parts of all hashes gather their uses,
choose classes, and answer each block.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likewise.llm.texts import slices, utf8, written

#: Words that are clustered by exchange, groups of others, classes, and words that tasks know (with the groups, they fit two bytes).
WORDS, GROUPS, CLASSES, KNOWN = 1_000, 400, 48, 50_000
END = b""
SWEEPS = 8
#: Passes over the corpus in which known words beyond the exchanged ones move.
PASSES = 2
#: Bytes of text in a block, and different words of blocks that one part of the hashes holds (about).
BLOCK, PART = 16 << 20, 1 << 19
#: Stands for the class of a word that the corpus lacks.
NONE = 255


def tokens(text: bytes) -> list[bytes]:
    """Words between white space, A-Z in lower case, and an end."""
    return [*text.lower().split(), END]


class Codes(dict):
    """The number of each known word, 0 for the end; others get that of their group."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + crc32(word[-2:]) % GROUPS


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """A class for each type, from how often each type follows each other (``pairs[first, second]``)."""
    n = len(pairs)
    own = np.empty(n, np.int64)
    own[np.argsort(-pairs.sum(0), kind="stable")] = np.arange(n) % classes
    member = np.eye(classes)[own]
    after, before = pairs @ member, pairs.T @ member  # by type: the classes that follow it, and that precede it
    table = member.T @ after
    for _ in range(sweeps):
        moved = 0
        for t in range(n):
            old, itself = own[t], pairs[t, t]
            a, b = after[t].copy(), before[t].copy()
            a[old] -= itself
            b[old] -= itself
            table[old] -= a
            table[:, old] -= b
            table[old, old] -= itself
            corner = np.diag(table)
            gain = (_xlogx(table + a) - _xlogx(table)).sum(1) + (_xlogx(table.T + b) - _xlogx(table.T)).sum(1)
            gain += _xlogx(corner + a + b + itself) - _xlogx(corner + a) - _xlogx(corner + b) + _xlogx(corner)
            for sums, more in ((table.sum(1), a.sum() + itself), (table.sum(0), b.sum() + itself)):
                gain -= _xlogx(sums + more) - _xlogx(sums)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-9 else int(old)
            if new != old:
                moved += 1
                own[t] = new
                for line, change in ((after, pairs[:, t]), (before, pairs[t])):
                    line[:, old] -= change
                    line[:, new] += change
            table[new] += a
            table[:, new] += b
            table[new, new] += itself
        if moved < n / 200:
            break
    return own


def _word_counts(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=16 << 20):
            counts = Counter()
            for text in utf8(batch.column(0)):
                counts.update(tokens(text))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())], ["word", "c"])

    return docs.select("text").mapInArrow(run, "word string, c bigint").groupBy("word").agg(F.sum("c").alias("c"))


def _coded(docs: DataFrame, codes: Codes) -> DataFrame:
    """Blocks of texts, either all held out or none.

    ``codes`` has two bytes for each token; ``words`` the sorted hashes of the words that have only their
    group's code, and ``which`` the place among them for each use.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dict(codes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Codes(shared.value)
        for batch in slices(batches, size=BLOCK):
            for held_out in (False, True):
                part = batch.filter(pc.equal(batch.column("held_out"), held_out))
                if not len(part):
                    continue
                coded, others = [], []
                for text in utf8(part.column("text")):
                    found = tokens(text)
                    line = np.fromiter(map(own.__getitem__, found), np.uint16, len(found))
                    coded.append(line)
                    others += [xxhash.xxh3_64_intdigest(found[i]) for i in np.flatnonzero(line >= len(own)).tolist()]
                words, which = np.unique(np.array(others, np.uint64), return_inverse=True)
                row = {
                    "block": part.column("row")[0].as_py(), "held_out": held_out, "doc_id": part.column("doc_id").to_pylist(), "n": [*map(len, coded)],
                    "codes": np.concatenate(coded).tobytes(), "words": words.tobytes(), "which": which.astype(np.uint32).tobytes(),
                }
                yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema({"block": pa.int64(), "held_out": pa.bool_(), "doc_id": pa.list_(pa.int64()), "n": pa.list_(pa.int64()), "codes": pa.binary(), "words": pa.binary(), "which": pa.binary()})
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text")
    return written(rows.mapInArrow(run, "block bigint, held_out boolean, doc_id array<bigint>, n array<bigint>, codes binary, words binary, which binary"))


def _line(batch: pa.RecordBatch) -> np.ndarray:
    """The codes of all texts in a row, after an end: each text follows one."""
    return np.frombuffer(b"\0\0" + b"".join(batch.column("codes").to_pylist()), np.uint16)


def _pair_counts(coded: DataFrame, first: np.ndarray, second: np.ndarray, n: int, m: int) -> np.ndarray:
    """How often each of ``n`` numbers is followed by each of ``m``; ``first`` and ``second`` give these to each code."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n * m, np.int64)
        for batch in slices(batches, "codes"):
            line = _line(batch)
            total += np.bincount(first[line[:-1]] * m + second[line[1:]], minlength=n * m)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], ["pair", "c"])

    found = coded.select("codes").mapInArrow(run, "pair bigint, c bigint").groupBy("pair").agg(F.sum("c").alias("c")).toArrow()
    pairs = np.zeros(n * m)
    pairs[found.column("pair").to_numpy()] = found.column("c").to_numpy()
    return pairs.reshape(n, m)


def _transitions(table: np.ndarray) -> np.ndarray:
    """The log10 probability of each class after each other, from how often it follows."""
    size = table.sum(0) + 1
    return np.log10((table + 10 * size / size.sum()) / (table.sum(1, keepdims=True) + 10))


def _classes_of_others(coded: DataFrame, known: int, start: np.ndarray, gains: np.ndarray) -> DataFrame:
    """For each block and part of the hashes, the class (``own``) and count (``c``) of each of the block's ``words``.

    ``gains`` has what each class adds for a use between two others, by ``before * CLASSES + after``. ``size``
    has the counts of all words of a part by class, each plus one, in one row of the part.
    """
    total = coded.agg(F.sum(F.length("words"))).first()[0] or 0
    shift = np.uint64(64 - max(1, (total // 8 // PART).bit_length()))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "codes"):
            for row in batch.to_pylist():
                words, which = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["which"], np.uint32)
                n, between = np.zeros(len(words), np.int32), np.empty(0, np.uint16)
                if not row["held_out"]:
                    line = np.frombuffer(b"\0\0" + row["codes"], np.uint16)
                    at = np.flatnonzero(line >= known)[np.argsort(which, kind="stable")]
                    between = (start[line[at - 1]] * CLASSES + start[line[at + 1]]).astype(np.uint16)
                    n = np.bincount(which, minlength=len(words)).astype(np.int32)
                parts, first = np.unique(words >> shift, return_index=True)
                ends, uses = [*first.tolist(), len(words)], np.concatenate(([0], np.cumsum(n)))
                spans = [*zip(ends, ends[1:], strict=False)]
                columns = [words[i:j].tobytes() for i, j in spans], [n[i:j].tobytes() for i, j in spans], [between[uses[i] : uses[j]].tobytes() for i, j in spans]
                yield pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int64)), pa.array([row["block"]] * len(parts), pa.int64()), *(pa.array(c, pa.binary()) for c in columns)], ["part", "block", "words", "n", "between"])

    def choose(asked: pa.Table) -> pa.Table:
        sizes = pc.binary_length(asked.column("words")).to_numpy() // 8
        words, n, between = (np.frombuffer(b"".join(asked.column(c).to_pylist()), kind) for c, kind in (("words", np.uint64), ("n", np.int32), ("between", np.uint16)))
        distinct, which = np.unique(words, return_inverse=True)
        use, c = np.repeat(which, n), np.bincount(which, n, len(distinct)).astype(np.int64)
        own, most = np.zeros(len(distinct), np.uint8), np.full(len(distinct), -np.inf)
        for k in range(CLASSES):
            sums = np.bincount(use, gains[between, k], len(distinct))
            own[sums > most] = k
            most = np.maximum(most, sums)
        own[c == 0] = NONE
        size = np.bincount(own[c > 0], c[c > 0] + 1, CLASSES).astype(np.int64).tolist()
        cuts = np.cumsum(sizes)[:-1]
        answers = [[x.tobytes() for x in np.split(values[which], cuts)] for values in (own, c)]
        return pa.table({
            "part": asked.column("part"), "block": asked.column("block"), "own": pa.array(answers[0], pa.binary()), "c": pa.array(answers[1], pa.binary()),
            "size": pa.array([size] + [None] * (len(asked) - 1), pa.list_(pa.int64())),
        })

    # Whole numbers, so that sums don't depend on the order of rows.
    gains = np.round(gains * 2**20)
    asked = coded.select("block", "held_out", "codes", "words", "which").mapInArrow(ask, "part bigint, block bigint, words binary, n binary, between binary")
    return written(asked.groupBy("part").applyInArrow(choose, "part bigint, block bigint, own binary, c binary, size array<bigint>"))


def cluster(coded: DataFrame, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
    """A class for each code, that of the end being 0, and what each class adds for a use between two others."""
    every = np.arange(len(codes) + GROUPS)
    often = min(len(codes), WORDS + 1)
    groups = np.array([*(crc32(w[-2:]) % GROUPS for w in codes), *range(GROUPS)])
    types, n = np.where(every < often, every, often + groups), often + GROUPS
    found = exchange(_pair_counts(coded, types, types, n, n))
    own = ((found - found[0]) % CLASSES)[types]
    for turn in range(PASSES + 1):
        before = _pair_counts(coded, own, every, CLASSES, len(every))
        table = before @ np.eye(CLASSES)[own]
        follows, size = _transitions(table), np.log10(table.sum(0) + 1)
        if turn == PASSES:
            return own, (follows[:, None] + follows.T[None] - size).reshape(-1, CLASSES)
        after = _pair_counts(coded, every, own, len(every), CLASSES)
        likeliest = (before.T @ follows + after @ follows.T - after.sum(1, keepdims=True) * size).argmax(1)
        own = np.where((every < often) | (every >= len(codes)), own, likeliest)


def _classed(coded: DataFrame, others: DataFrame, classes: np.ndarray, counts: np.ndarray) -> DataFrame:
    """Blocks as codes of their words' classes, with each text's ``n_tokens, n_known`` and ``logs``, the sum of log10(count + 1)."""
    known = len(classes) - GROUPS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "codes"):
            for row in batch.to_pylist():
                line, which, found = np.frombuffer(row["codes"], np.uint16), np.frombuffer(row["which"], np.uint32), row["found"] or []
                path, c = classes[line].astype(np.uint16), counts[line]
                at = np.flatnonzero(line >= known)
                own = np.frombuffer(b"".join(x["own"] for x in found), np.uint8)[which]
                path[at] = np.where(own == NONE, path[at], own)
                c[at] = np.frombuffer(b"".join(x["c"] for x in found), np.int64)[which]
                first = np.cumsum(row["n"]) - row["n"]
                sums = {"n_tokens": row["n"], "n_known": np.add.reduceat(c > 0, first, dtype=np.int64), "logs": np.add.reduceat(np.log10(c + 1.0), first)}
                yield pa.RecordBatch.from_pylist([{"held_out": row["held_out"], "doc_id": row["doc_id"], **sums, "codes": path.tobytes()}], schema)

    schema = pa.schema({"held_out": pa.bool_(), "doc_id": pa.list_(pa.int64()), "n_tokens": pa.list_(pa.int64()), "n_known": pa.list_(pa.int64()), "logs": pa.list_(pa.float64()), "codes": pa.binary()})
    found = others.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "own", "c"))).alias("found"))
    rows = coded.select("block", "held_out", "doc_id", "n", "codes", "which").join(found, "block", "left")
    return written(rows.mapInArrow(run, "held_out boolean, doc_id array<bigint>, n_tokens array<bigint>, n_known array<bigint>, logs array<double>, codes binary"))


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all texts by a model of those that aren't ``held_out``.

    Gives ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``: the last two are log10
    probabilities by single words (one added to each count) and by classes. Null reads as empty, which is one token.
    Rows that repeat an id are added up; other columns are left out.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    words = written(_word_counts(docs.where("not held_out")))
    n, v = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    known = {r.word.encode(): r.c for r in words.orderBy(F.desc("c"), "word").limit(KNOWN).collect()}
    codes = Codes({w: i for i, w in enumerate(dict.fromkeys([END, *known]))})
    counts = np.array([*(known.get(w, 0) for w in codes), *[0] * GROUPS])
    coded = _coded(docs, codes)
    classes, gains = cluster(coded.where("not held_out"), codes)
    others = _classes_of_others(coded, len(codes), classes, gains)
    classed = _classed(coded, others, classes, counts)
    every = np.arange(CLASSES)
    follows = _transitions(_pair_counts(classed.where("not held_out"), every, every, CLASSES, CLASSES))
    # Within its class, a word has its share of the tokens, plus one, and one unseen word has one.
    size = 1 + np.bincount(classes[: len(codes)], counts[: len(codes)] + 1, CLASSES)
    for r in others.select(F.posexplode("size").alias("own", "c")).groupBy("own").agg(F.sum("c").alias("c")).collect():
        size[r.own] += r.c
    follows -= np.log10(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "codes"):
            line, n = _line(batch), batch.column("n_tokens").flatten().to_numpy()
            sums = np.add.reduceat(follows[line[:-1], line[1:]], np.cumsum(n) - n)
            held_out = pa.array(np.repeat(batch.column("held_out").to_numpy(zero_copy_only=False), pc.list_value_length(batch.column("doc_id")).to_numpy()))
            each = [batch.column(c).flatten() for c in ("doc_id", "n_tokens", "n_known", "logs")]
            yield pa.RecordBatch.from_arrays([held_out, *each, pa.array(sums + each[-1].to_numpy())], ["held_out", "doc_id", "n_tokens", "n_known", "logs", "score"])

    scored = classed.mapInArrow(run, "held_out boolean, doc_id bigint, n_tokens bigint, n_known bigint, logs double, score double")
    summed = scored.groupBy("doc_id").agg(F.max("held_out").alias("held_out"), *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "logs", "score")))
    base = F.col("logs") - F.col("n_tokens") * float(np.log10(n + v + 1))
    return summed.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("bigint").alias("train_tokens"), base.alias("base_score"), "score")
