"""A toxicity score from a weighted lexicon.

Texts are folded first: capitals, accents, letters that look like Latin ones, and
digits that stand for letters inside words. An Aho-Corasick automaton then finds all
entries of the lexicon in one pass. Entries are whole words or beginnings of words,
with weights learned from labelled texts; hits inside an exception phrase don't count.
The score joins the summed weights with the same sum in relation to the text's length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.llm.texts import share, slices, utf8, written

#: Texts of each kind that a lexicon is learned from at most (about), and entries it has at most.
SAMPLE, ENTRIES = 10_000, 4_000
#: The least logarithm of odds against chance for an entry.
EVIDENCE = 6.0
#: Lengths of the beginnings of words that can be entries.
STEMS = (4, 5, 6)

# Letters of other scripts that look like Latin ones, and accented letters without their marks.
_LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "к": "k", "м": "m", "т": "t", "в": "b", "н": "h",
    "α": "a", "ε": "e", "ο": "o", "ρ": "p", "ι": "i", "κ": "k", "ν": "v", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɑ": "a", "ɡ": "g", "ℓ": "l", "ø": "o", "ł": "l",
}
_ACCENTED = {"àáâãäåā": "a", "èéêëē": "e", "ìíîïī": "i", "òóôõöō": "o", "ùúûüū": "u", "ýÿ": "y", "ñ": "n", "ç": "c"}
# Digits and signs written for letters.
_DIGITS = str.maketrans("013457@$", "oieastas")
_LETTERS = str.maketrans(_LOOKALIKES | {c: plain for marked, plain in _ACCENTED.items() for c in marked})
_WORD = re.compile(r"[^\W_]+(?:[@$][^\W_]+)*")


def fold(text: str) -> str:
    """The text's folded words between single spaces, with one before and one after them."""
    found = _WORD.findall(text.lower().translate(_LETTERS))
    return f" {' '.join([w if w.isalpha() or w.isdigit() else w.translate(_DIGITS) for w in found])} "


@dataclass
class Lexicon:
    """Entries as folded text, like ``" word "`` or ``" begin"``, and how to turn their sum into a score."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    curve: tuple[float, float, float] = (-3.0, 3.0, 1.0)

    def __post_init__(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for phrase in self.exceptions:
            self.automaton.add_word(fold(phrase), (len(fold(phrase)), None))
        for entry, weight in self.weights.items():
            self.automaton.add_word(entry, (len(entry), weight))
        if len(self.automaton):
            self.automaton.make_automaton()

    def __reduce__(self) -> tuple:
        return Lexicon, (self.weights, self.exceptions, self.curve)  # tasks build the automaton anew

    def hits(self, folded: str) -> dict[int, tuple[str, float]]:
        """By the place of each word that is hit outside exceptions: the heaviest entry."""
        found: dict[int, tuple[str, float]] = {}
        spared: list[tuple[int, int]] = []
        for end, (length, weight) in self.automaton.iter(folded) if len(self.automaton) else ():
            start = end - length + 1
            if weight is None:
                spared.append((start, end))
            elif weight > found.get(start, ("", 0.0))[1]:
                found[start] = (folded[start : end + 1], weight)
        return {i: x for i, x in found.items() if not any(a <= i < b for a, b in spared)}

    def measure(self, text: bytes) -> tuple[float, float]:
        """The weights' sum, and that for each 100 words; both as logarithms."""
        folded = fold(text.decode())
        total = sum(w for _, w in self.hits(folded).values())
        return math.log1p(total), math.log1p(100 * total / max(1, folded.count(" ") - 1))

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        """How likely each text is toxic, from 0 to 1."""
        bias, total, density = self.curve
        x = np.array([self.measure(t) for t in texts]).reshape(-1, 2)
        return 1 / (1 + np.exp(-np.clip(bias + x @ [total, density], -40, 40)))


def _entries(folded: str) -> set[str]:
    """What in a text could be an entry: its words, and their beginnings."""
    words = set(folded.split())
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:n]}" for w in words for n in STEMS if len(w) >= n}


def _count(docs: DataFrame) -> DataFrame:
    """By possible entry, the toxic and the other documents that have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            toxic, other = Counter(), Counter()
            for text, label in zip(utf8(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                (toxic if label else other).update(_entries(fold(text.decode())))
            both = list(toxic.keys() | other.keys())
            yield pa.RecordBatch.from_arrays([pa.array(both, pa.string()), *(pa.array([c[x] for x in both], pa.int64()) for c in (toxic, other))], ["entry", "toxic", "other"])

    found = docs.select("text", "toxic").mapInArrow(run, "entry string, toxic bigint, other bigint")
    return found.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _explaining(docs: DataFrame, evidence: dict[str, float], least: int = 3) -> set[str]:
    """The entries that explain a toxic document at least half as well as the best one, for ``least`` documents.

    Other entries are words that toxic documents merely share, such as those of one much copied text.
    """
    lexicon = Lexicon(evidence)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            good = []
            for hits in (lexicon.hits(fold(t.decode())).values() for t in utf8(batch.column(0))):
                good += {entry for entry, weight in hits if 2 * weight >= max(w for _, w in hits)}
            yield pa.RecordBatch.from_arrays([pa.array(good, pa.string())], ["entry"])

    found = docs.where("toxic = 1").select("text").mapInArrow(run, "entry string").groupBy("entry").count()
    return {r.entry for r in found.where(F.col("count") >= least).collect()}


def _phrases(docs: DataFrame, lexicon: Lexicon, least: int = 3) -> list[str]:
    """Two-word phrases with a hit word that at least ``least`` other documents and no toxic one have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = set()
            for i, (text, label) in enumerate(zip(utf8(batch.column(0)), batch.column(1).to_pylist(), strict=True)):
                folded = fold(text.decode())
                for start in lexicon.hits(folded):
                    word, after = folded[start + 1 :].split(" ", 2)[:2]
                    before = folded[max(0, start - 100) : start].rpartition(" ")[2]
                    rows |= {(i, p, label) for p, other in ((f"{before} {word}", before), (f"{word} {after}", after)) if other}
            columns = list(zip(*rows, strict=True))[1:] or [(), ()]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64())], ["phrase", "toxic"])

    found = docs.select("text", "toxic").mapInArrow(run, "phrase string, toxic bigint").groupBy("phrase").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    return [r.phrase for r in found.where((F.col("toxic") == 0) & (F.col("n") >= least)).orderBy(F.desc("n"), "phrase").limit(ENTRIES).collect()]


def _curve(docs: DataFrame, lexicon: Lexicon) -> tuple[float, float, float]:
    """Logistic regression of the label on what the lexicon measures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = np.array([lexicon.measure(t) for t in utf8(batch.column(0))])
            yield pa.RecordBatch.from_arrays([pa.array(x[:, 0]), pa.array(x[:, 1]), batch.column(1).cast(pa.float64())], ["total", "density", "toxic"])

    found = docs.select("text", "toxic").mapInArrow(run, "total double, density double, toxic double").toArrow()
    total, density, y = (found.column(c).to_numpy() for c in ("total", "density", "toxic"))
    x, w = np.column_stack([np.ones(len(y)), total, density]), np.zeros(3)
    for _ in range(30):  # Newton's steps; the small penalty keeps weights finite where a line splits the classes
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        w += np.linalg.solve(x.T * (p * (1 - p)) @ x + 0.1 * np.eye(3), x.T @ (y - p) - 0.1 * w)
    return tuple(map(float, w))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """Learn entries, exceptions and the curve from labelled documents (``labels``: ``doc_id, toxic``).

    An entry must be more frequent in toxic texts than chance explains, given how many were tried. Uses about
    ``sample`` toxic documents and as many others. Without toxic examples the lexicon is empty, and scores stay low.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("bigint")).where("doc_id is not null and toxic is not null").distinct()
    counts = dict(labels.groupBy("toxic").count().collect())
    picked = labels.where(F.when(F.col("toxic") == 1, share(counts.get(1, 0), sample, "doc_id")).otherwise(share(counts.get(0, 0), sample, "doc_id")))
    # The choice is bounded by the sample, whatever the corpus; its texts are read from there once and kept for all passes.
    rows = written(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic"))
    n = dict(rows.groupBy("toxic").count().collect())
    if not n.get(1) or not n.get(0):
        return Lexicon({})
    part = n[1] / (n[0] + n[1])
    # How unlikely an entry's counts are if it were as frequent in either kind, as a logarithm.
    seen = F.col("toxic") + F.col("other")
    evidence = F.col("toxic") * F.log(F.col("toxic") / (seen * part)) + F.when(F.col("other") > 0, F.col("other") * F.log(F.col("other") / (seen * (1 - part)))).otherwise(0)
    weight = F.log((F.col("toxic") + 0.5) / n[1]) - F.log((F.col("other") + 0.5) / n[0])
    tried = _count(rows).where("toxic >= 2").select("entry", evidence.alias("evidence"), weight.alias("weight"))
    best = tried.where("weight > 2").orderBy(F.desc("evidence"), "entry").limit(ENTRIES).collect()
    explaining = _explaining(rows, {r.entry: r.evidence for r in best if r.evidence > EVIDENCE})
    chosen = {r.entry: r.weight for r in best if r.entry in explaining}
    lexicon = Lexicon(chosen)
    lexicon = Lexicon(chosen, _phrases(rows, lexicon))
    return Lexicon(chosen, lexicon.exceptions, _curve(rows, lexicon))
