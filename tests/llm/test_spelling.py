"""Spelling variants of made-up words, against comparing all of them."""

import random

import numpy as np
import pytest

from likewise.llm import spelling

rng = random.Random(3)
#: Made up for the test: a few letters, so that many words are close.
WORDS = {"".join(rng.choices("abcé", k=rng.randint(1, 7))): rng.randint(1, 60) for _ in range(400)} | {"lonely": 9, "x" * 300: 5, "x" * 299: 50}


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected():
    rows = {}
    for word, n in WORDS.items():
        others = [w for w in WORDS if near(word, w)]
        form = min(others, key=lambda w: (-WORDS[w], w), default=None)
        rows[word] = (form if form and WORDS[form] >= 2 * n else None, len(others))
    return rows


def test_index_finds_words_with_a_common_end():
    words = sorted(WORDS)
    index = spelling.Index(words)
    for length in range(1, 8):
        asked = [w for w in words if len(w) == length]
        for exact in range(length + 1):
            rows, found = index.near(np.array([[*map(ord, w)] for w in asked], np.uint32), exact)
            pairs = {(asked[i], words[j]) for i, j in zip(rows, found)}
            assert pairs == {(a, b) for a in asked for b in words if near(a, b) and b.endswith(a[length - exact :])}


@pytest.mark.parametrize("index_words", [25, 50_000])
def test_variants_equal_comparing_all_words(spark, index_words):
    table = spark.createDataFrame([(w, n, "z") for w, n in WORDS.items()], "word string, n bigint, form string")
    found = {r.word: r for r in spelling.variants(table, index_words=index_words).collect()}
    rows = expected()
    assert {w: (r.form, r.n_near) for w, r in found.items()} == rows
    for word, row in found.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        assert (row.root, row.n, row.form_n) == (root, WORDS[word], WORDS.get(row.form))


def test_no_words(spark, docs_of):
    assert spelling.variants(spelling.word_counts(docs_of([None, "", "1 2"]))).count() == 0


def test_words_are_counted_in_whole_texts(docs_of):
    texts = ["Straße, STRAßE straße", None, "abcd " * 9000 + "Éclair", "éclair"]
    assert {r.word: r.n for r in spelling.word_counts(docs_of(texts)).collect()} == {"straße": 3, "Éclair": 1, "éclair": 1}
