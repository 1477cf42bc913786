"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is encoded by an agenda of adjacent symbol pairs, ordered by the score of
the piece that a pair would form and then from left to right: the best pair is
merged, its new neighbours join the agenda, and this goes on until no pair forms
a piece. Symbols outside the vocabulary are spelled as byte pieces.

No piece of such a vocabulary reaches over the start of a word, so the agenda runs
once for each distinct word of a batch. The sentencepiece library checks the ids of
every word that a task has not met before; a difference fails the job, as it means
that the model has a rule that this encoder doesn't know.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from likewise.llm.texts import lists, slices

SPACE, LATIN = "▁", "A-Za-zÀ-ÖØ-öø-ɏḀ-ỿ"
#: Words that a task remembers; when there are more, it starts afresh.
REMEMBERED_WORDS = 250_000

#: Symbols from which a word gets an agenda of its own, as one merge a round would take it too long.
LONG_WORD = 48
NEVER = 1 << 30

# The library turns each byte that is no UTF-8 into one replacement character.
codecs.register_error("one_by_one", lambda e: ("�", e.start + 1))


def model_path(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """The model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes and decodes with one model, given as the content of its file."""

    def __init__(self, model: bytes) -> None:
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        if any(map(sp.is_unused, ids)) or not any(map(sp.is_byte, ids)):
            raise ValueError("only vocabularies with byte pieces and without unused ones can be encoded")
        plain = [i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))]
        self.pieces = pieces = {sp.id_to_piece(i): i for i in plain}
        self.letters = {p for p in pieces if len(p) == 1}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # The order in which merges come, by piece; the last entry stands for "forms no piece".
        self.order = np.full(len(ids) + 1, NEVER)
        self.order[plain] = np.unique([-sp.get_score(i) for i in plain], return_inverse=True)[1]
        self.rank = {p: int(self.order[i]) for p, i in pieces.items()}
        halves = {(pieces[p[:k]] << 32) + pieces[p[k:]]: i for p, i in pieces.items() for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces}
        self.pairs = np.array(sorted(halves), np.int64)
        self.formed = np.array([*map(halves.__getitem__, self.pairs.tolist()), -1], np.int64)
        # Where to look a pair up first; of pairs that share a slot, only the last stands there.
        self.slots = np.full(1 << 20, -1, np.int32)
        self.slots[self._slot(self.pairs)] = np.arange(len(self.pairs))
        self.letter = np.full(max(map(ord, self.letters)) + 1, -1, np.int64)
        self.letter[[*map(ord, self.letters)]] = [pieces[x] for x in self.letters]
        # What each piece spells.
        self.spaced = {i for piece, i in pieces.items() if piece.startswith(SPACE)}
        self.surface = [b""] * len(ids)
        self.surface[sp.unk_id()] = " ⁇ ".encode()
        for piece, i in pieces.items():
            self.surface[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            self.surface[i] = bytes([b])
        # Texts are cut where no piece reaches over: before a space, around line breaks, between Latin letters and others.
        cuts = f"[^{SPACE}]{SPACE}|\n|[{LATIN}][^{LATIN}]|[^{LATIN}{SPACE}][{LATIN}]"
        word = f"{SPACE}*[{LATIN}]+|{SPACE}*[^{LATIN}{SPACE}\n]+|{SPACE}+|\n+"
        self.cuts = not any(re.search(cuts, piece) for piece in pieces)
        self.word = re.compile(word if self.cuts else "(?s).+")
        self.known: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """Ids of one word by its agenda."""
        rank, symbols = self.rank, list(word)
        end = len(symbols)
        left, right = list(range(-1, end - 1)), list(range(1, end + 1))
        agenda = [(rank[p], i, p) for i, p in enumerate(map(str.__add__, symbols, symbols[1:])) if p in rank]
        heapq.heapify(agenda)
        while agenda:
            _, i, piece = heapq.heappop(agenda)
            j = right[i]
            # Stale when either symbol has been merged since.
            if not symbols[i] or j == end or symbols[i] + symbols[j] != piece:
                continue
            symbols[i], symbols[j] = piece, ""
            right[i] = k = right[j]
            if k != end:
                left[k] = i
                if (p := piece + symbols[k]) in rank:
                    heapq.heappush(agenda, (rank[p], i, p))
            if (h := left[i]) >= 0 and (p := symbols[h] + piece) in rank:
                heapq.heappush(agenda, (rank[p], h, p))
        return [i for s in symbols if s for i in ([self.pieces[s]] if s in self.pieces else [self.bytes[b] for b in s.encode()])]

    @staticmethod
    def _slot(pair: np.ndarray) -> np.ndarray:
        return ((pair >> 32) * 40503 + (pair & 0xFFFFFFFF) * 30011) & 0xFFFFF

    def _form(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The piece that each pair of pieces forms, or -1."""
        pair = (a << 32) + b
        at = self.slots[self._slot(pair)]
        other = np.flatnonzero((at >= 0) & (self.pairs[at] != pair))
        found = np.minimum(np.searchsorted(self.pairs, pair[other]), len(self.pairs) - 1)
        at[other] = np.where(self.pairs[found] == pair[other], found, -1)
        return self.formed[at]

    def merge_many(self, words: list[str]) -> tuple[list[int], list[int]]:
        """Ids of short words made of known characters, one word after the other, and where each word's end.

        All agendas move together: in each round every word merges its best pair.
        """
        symbols = self.letter[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), [*map(len, words)])
        whole = [(word[:0], symbols[:0])]
        formed = np.full(len(symbols), -1)
        inner = np.flatnonzero(word[:-1] == word[1:])
        formed[inner] = self._form(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat((self.order[formed] << 32) + np.arange(len(symbols)), first)
            going = best >> 32 < NEVER
            at = best[going] & 0xFFFFFFFF
            symbols[at] = formed[at]
            left = np.repeat(going, np.diff(first, append=len(symbols)))
            whole.append((word[~left], symbols[~left]))
            left[at + 1] = False
            at = np.cumsum(left)[at] - 1
            symbols, word, formed = symbols[left], word[left], formed[left]
            for i in (at, at[at > 0] - 1):  # only pairs beside a merged symbol have changed
                formed[i] = -1
                i = i[i + 1 < len(word)]
                i = i[word[i] == word[i + 1]]
                formed[i] = self._form(symbols[i], symbols[i + 1])
        word, symbols = map(np.concatenate, zip(*whole, strict=True))
        return symbols[np.argsort(word, kind="stable")].tolist(), np.cumsum(np.bincount(word, minlength=len(words))).tolist()

    def _learn(self, new: set[str]) -> None:
        """Encode words not met before, and compare them with the library, between line breaks that keep them apart."""
        other = set("".join(new)) - self.letters
        alone = [w for w in new if len(w) > LONG_WORD or not other.isdisjoint(w)]
        words = [*new.difference(alone), *alone]
        ids, ends = self.merge_many(words[: len(words) - len(alone)])
        for own in map(self.merge, alone):
            ids += own
            ends.append(len(ids))
        line = self.library.encode("\n")
        groups = [words[i : i + 200] for i in range(0, len(words), 200)]
        its = self.library.encode(["\n" + "\n".join(g).replace(SPACE, " ") for g in groups])
        if np.insert(ids, [0, *ends[:-1]], line[-1]).tolist() != [i for x in its for i in x[len(line) - 1 :]]:
            raise ValueError(f"the sentencepiece library gives other ids for one of {sorted(words)[:1000]}")
        flat = np.array(ids, np.int32).tobytes()
        self.known.update(zip(words, [flat[4 * a : 4 * b] for a, b in zip([0, *ends], ends)], strict=False))

    def _cut(self, text: str, mark: str) -> str:
        """The text as the model sees it, with ``mark`` between its words."""
        text = self.library.normalize(text)
        if not self.cuts or SPACE + SPACE in text:
            return mark.join(self.word.findall(text))
        return text.replace(SPACE, mark + SPACE).replace("\n", f"{mark}\n{mark}")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, list[int]]:
        """The ids of all texts in a row, and how many each text has."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        used = "".join(texts)
        mark = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in used)
        words = pc.split_pattern(pa.array([self._cut(t, mark) for t in texts], pa.string()), mark)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if new := set(distinct).difference(self.known, [""]):
            self._learn(new)
        own = [self.known.get(w, b"") for w in distinct]
        flat, size = np.frombuffer(b"".join(own), np.int32), np.array([*map(len, own)], np.int64) // 4
        word = coded.indices.to_numpy()
        begin, size = (np.cumsum(size) - size)[word], size[word]
        ends = np.concatenate(([0], np.cumsum(size)))
        ids = flat[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
        return ids, np.diff(ends[words.offsets.to_numpy()]).tolist()

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts first (a space spelled as a byte piece stays)."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode(errors="one_by_one")
        return text[1:] if ids and ids[0] in self.spaced else text


@lru_cache(maxsize=1)
def encoder(model: bytes) -> Encoder:
    """One encoder for each Python worker, which goes on with the words it knows."""
    return Encoder(model)


def encode(docs: DataFrame, model: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``ids``, the ids of every whole text (null reads as empty, and gives none).

    ``model`` is a file that the driver can read; its content goes to the tasks.
    Other columns are left out, so their names can't clash.
    """
    with open(model, "rb") as f:
        proto = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(proto.value)
        for batch in slices(batches, "__text"):
            ids, sizes = own.encode([t or "" for t in batch.column("__text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists(ids, sizes)], [*keep, "ids"])

    rows = docs.select(*keep, docs[text].alias("__text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{kept}, ids array<int>")


def decode(rows: DataFrame, model: str, keep: tuple[str, ...] = ("doc_id", "ids")) -> DataFrame:
    """The columns ``keep`` and ``decoded``, the text of the column ``ids`` (null reads as no ids)."""
    with open(model, "rb") as f:
        proto = rows.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(proto.value)
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                decoded = [own.decode(x or []) for x in batch.column("__ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(decoded, pa.string())], [*keep, "decoded"])

    rows = rows.select(*keep, rows["ids"].alias("__ids"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{kept}, decoded string")
