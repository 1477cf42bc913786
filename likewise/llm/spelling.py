"""Spelling variants: words that are one character apart, found with FM-indexes over the vocabulary.

A single inserted, deleted or replaced character leaves one half of a word as it is. Each
word therefore meets the words that share its second half exactly, and, all letters in
reverse, those that share its first half. There it is looked up in an index of the words
laid end to end between delimiters: the half narrows a range of suffix ranks letter by
letter, and the rest of the word narrows it further with one error allowed. Indexes of the
words and of their reverses together make the search bidirectional; each search only ever
grows to one side, so it keeps the range of one of them.

Words with a common half go to the same index, so no index holds the whole vocabulary and
no two words are compared unless the ranks lead there. A half that very many words share is
spread over several indexes, and its words are looked up in each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likewise.llm.texts import slices, utf8, written

#: Letters, and the signs between them, of the Latin-1 range.
RUN = re.compile(r"[A-Za-zÀ-ÿ]+")
#: Words that one index holds, roughly.
INDEX_WORDS = 50_000
#: Different words that a task counts before it passes the counts on.
COUNTED_WORDS = 500_000
DELIMITER = "\0"


def word_counts(docs: DataFrame, least_length: int = 5) -> DataFrame:
    """``word, n``: how often each run of letters occurs in the texts, with A-Z as a-z; null texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in slices(batches):
            for text in utf8(batch.column(0)):
                counts.update(w for w in RUN.findall(text.lower().decode()) if len(w) >= least_length)
                if len(counts) > COUNTED_WORDS:
                    yield passed_on()
        yield passed_on()

    return docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Index:
    """Ranks of all suffixes of the words, laid end to end with a delimiter before each."""

    def __init__(self, words: list[str]) -> None:
        text = np.frombuffer("".join(DELIMITER + w for w in words).encode("utf-32-le"), np.uint32)
        self.letters, codes = np.unique(text, return_inverse=True)
        self.size = len(codes)
        rank, step = codes, 1
        while rank.max() < self.size - 1:  # ranks by twice as many characters each time; different words never stay equal
            rank = np.unique(rank * self.size + np.roll(rank, -step), return_inverse=True)[1]
            step *= 2
        order = np.empty(self.size, np.int64)
        order[rank] = np.arange(self.size)
        self.before = codes[order - 1]
        rows = np.argsort(self.before, kind="stable")
        self.keys = self.before[rows] * (self.size + 1) + rows
        self.extended = np.empty(self.size, np.int64)
        self.extended[rows] = np.arange(self.size)
        self.word = (np.cumsum(codes == 0) - 1)[order[: len(words)]]

    def extend(self, letter: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The first rank, of those from ``rank`` on, once ``letter`` stands before."""
        return np.searchsorted(self.keys, letter * (self.size + 1) + rank)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """``state, letter, low, high`` for every letter that stands before some suffix of each range."""
        width = high - low
        few = np.flatnonzero(width <= len(self.letters))
        state = few.repeat(width[few])
        rows = np.arange(len(state)) - (np.cumsum(width[few]) - width[few]).repeat(width[few]) + low[state]
        many = np.flatnonzero(width > len(self.letters))
        letters = np.arange(len(self.letters))
        lows, highs = (self.extend(letters, end[many, None]).ravel() for end in (low, high))
        found = highs > lows
        return (
            np.concatenate((state, many.repeat(len(letters))[found])),
            np.concatenate((self.before[rows], np.tile(letters, len(many))[found])),
            np.concatenate((self.extended[rows], lows[found])),
            np.concatenate((self.extended[rows] + 1, highs[found])),
        )

    def near(self, asked: np.ndarray, exact: int) -> tuple[np.ndarray, np.ndarray]:
        """``row of asked, word`` for words one character away that end in the same ``exact`` letters.

        ``asked`` holds words of equal length as rows of characters.
        """
        at = np.searchsorted(self.letters, asked)
        at = np.where(self.letters[np.minimum(at, len(self.letters) - 1)] == asked, at, len(self.letters))  # unknown letters have no suffixes
        length = asked.shape[1]
        same = np.arange(len(asked)), np.zeros(len(asked), np.int64), np.full(len(asked), len(self.word))
        changed = tuple(np.empty(0, np.int64) for _ in range(3))

        def matched(states: tuple[np.ndarray, ...], letter: np.ndarray | int) -> tuple[np.ndarray, ...]:
            row, low, high = states
            low, high = self.extend(letter, low), self.extend(letter, high)
            return tuple(x[high > low] for x in (row, low, high))

        def joined(*states: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
            return tuple(np.concatenate(x) for x in zip(*states))

        for place in range(exact):
            same = matched(same, at[same[0], length - 1 - place])
        for place in range(exact, length):
            row, low, high = same
            state, letter, *ends = self.branches(low, high)
            next_letter = at[:, length - 1 - place]
            extra = letter != 0
            inserted = row[state][extra], *(x[extra] for x in ends)
            replaced = extra & (letter != next_letter[row[state]])
            changed = joined(changed, inserted)
            changed = joined(matched(changed, next_letter[changed[0]]), (row[state][replaced], *(x[replaced] for x in ends)), same)
            kept = letter == next_letter[row[state]]
            same = row[state][kept], *(x[kept] for x in ends)
        state, letter, *ends = self.branches(same[1], same[2])
        whole = matched(joined(changed, (same[0][state][letter != 0], *(x[letter != 0] for x in ends))), 0)
        pairs = np.unique(whole[0] * len(self.word) + self.word[whole[1]])
        return pairs // len(self.word), pairs % len(self.word)


def _halves(length: Column | int, reverse: bool) -> Column | int:
    """How many letters at the end must agree."""
    half = F.floor(length / 2).cast("int") if isinstance(length, Column) else length // 2
    return half if reverse else length - half


def _searched(group: pa.Table) -> pa.Table:
    """The number of near words, and the most frequent of them, for each word asked for."""
    reverse = group.column("reverse")[0].as_py()
    rows: dict[str, list] = {}
    for word, n, indexed, asked in zip(*(group.column(c).to_pylist() for c in ("word", "n", "indexed", "asked"))):
        row = rows.setdefault(word, [n, False, False])
        row[1] |= indexed
        row[2] |= asked
    # The most frequent first, then by code points of the word as written: the least number is the best one.
    written_out = (lambda w: w[::-1]) if reverse else (lambda w: w)
    known = sorted((w for w, row in rows.items() if row[1]), key=lambda w: (-rows[w][0], written_out(w)))
    by_length: dict[int, list[str]] = {}
    for word, row in rows.items():
        if row[2]:
            by_length.setdefault(len(word), []).append(word)
    out: list[tuple] = []
    index = Index(known) if known else None
    for length, words in by_length.items() if index else ():
        exact = _halves(length, reverse)
        for start in range(0, len(words), 4096):
            some = words[start : start + 4096]
            chars = np.frombuffer("".join(some).encode("utf-32-le"), np.uint32).reshape(len(some), length)
            who, near = index.near(chars, exact)
            if reverse:  # words that share the second half too were found by it
                fresh = [not known[x].startswith(some[w][: length - exact]) for w, x in zip(who.tolist(), near.tolist())]
                who, near = who[fresh], near[fresh]
            first = np.flatnonzero(np.diff(who, prepend=-1))
            for w, x, count in zip(who[first].tolist(), near[first].tolist(), np.diff(first, append=len(who)).tolist()):
                out.append((written_out(some[w]), count, rows[known[x]][0], written_out(known[x])))
    columns = [*zip(*out)] or [(), (), (), ()]
    return pa.table({name: pa.array(c, t) for name, c, t in zip(("word", "n_near", "near_n", "near"), columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))})


def near_words(words: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """``word, n_near, near_n, near``: how many other words are one character away, and the most frequent of them.

    ``words`` has different words and their counts ``n``. Words without near ones are left out.
    """
    both = words.select(F.explode(F.array(F.lit(False), F.lit(True))).alias("reverse"), "word", "n").withColumn("word", F.when(F.col("reverse"), F.reverse("word")).otherwise(F.col("word")))
    length = F.length("word")
    half = lambda n: F.when(F.col("reverse"), _halves(n, True)).otherwise(_halves(n, False))
    # A near word may be shorter or longer by one, and its half too.
    keyed = both.withColumn("half", F.explode(F.array_distinct(F.array(half(length), half(length - 1), half(length + 1))))).where("half <= length(word)")
    keyed = keyed.select("reverse", "word", "n", F.expr("right(word, half)").alias("key"), (F.col("half") == half(length)).alias("asked"))
    crowded = written(keyed.groupBy("reverse", "key").agg(F.ceil(F.count("*") / index_words).cast("int").alias("parts")).where("parts > 1"))
    if crowded.isEmpty():
        keyed = keyed.withColumn("parts", F.lit(1))
    else:
        keyed = keyed.join(crowded, ["reverse", "key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = keyed.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.withColumn("indexed", F.pmod(F.xxhash64("word"), "parts") == F.col("part")).where("indexed or asked")
    groups = 4 * words.count() // index_words + 1
    dealt = dealt.withColumn("group", F.pmod(F.xxhash64("key", "part"), F.lit(groups)))
    found = dealt.groupBy("group", "reverse").applyInArrow(_searched, "word string, n_near bigint, near_n bigint, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("o"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), (-best["o"]).alias("near_n"), best["near"].alias("near"))


def variants(words: DataFrame, ratio: int = 2, index_words: int = INDEX_WORDS) -> DataFrame:
    """The usual form of each word: ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent word (the first by code points, if several are) that is one character away, if
    it occurs at least ``ratio`` times as often (more than once as often, so that forms never lead in a circle); ``root`` is where
    forms of forms end. ``words`` has different, non-empty words without NUL and their counts ``n``; an empty table gives no rows.
    """
    words = written(words.select("word", "n"))
    near = words.join(near_words(words, index_words), "word", "left")
    usual = F.col("near_n") >= ratio * F.col("n")
    rows = written(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n")))
    steps = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles how far every word has gone
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = written(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return rows.join(steps.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
