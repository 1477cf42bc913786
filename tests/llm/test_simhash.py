"""Fingerprint links on made-up texts and numbers, against comparing all pairs."""

import random

import numpy as np
import pytest
import xxhash

from likewise.llm import simhash
from likewise.llm.components import components

rng = random.Random(4)


def least_reachable(numbers):
    """The first place in each number's group, found by comparing all of them again and again."""
    least = list(range(len(numbers)))
    while True:
        new = [min(least[j] for j, b in enumerate(numbers) if (a ^ b).bit_count() <= 3) for a in numbers]
        if new == least:
            return least
        least = new


def close_numbers():
    numbers = {0, 2**64 - 1}
    for _ in range(12):
        start = rng.getrandbits(64)
        for _ in range(30):  # chains and dense groups, with changes in any block
            numbers.add(start)
            start ^= sum(1 << b for b in {rng.randrange(64) for _ in range(rng.choice([1, 2, 3, 4, 5]))})
    return sorted(numbers)


@pytest.mark.parametrize("group_size", [4, 50_000])
def test_links_connect_what_is_close(spark, group_size):
    numbers = close_numbers()
    signed = np.array(numbers, np.uint64).view(np.int64).tolist()
    links = simhash.close_links(spark.createDataFrame([(x,) for x in signed], "bits bigint"), group_size)
    found = {r.id: r.component for r in components(links).collect()}
    groups = {}
    for bits, first in zip(signed, least_reachable(numbers)):
        groups.setdefault(first, set()).add(found.get(bits, bits))
    assert all(len(g) == 1 for g in groups.values()) and len(set.union(*groups.values())) == len(groups)


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, docs_of):
    texts = [None, "", " \n", "one", "One", "two words", "É é", "same text here now", "same  text\there NOW"]
    words = [f"w{i}" for i in range(60)]
    for _ in range(8):
        long = rng.choices(words, k=400)
        for _ in range(5):
            texts.append(" ".join(long))
            long[rng.randrange(400)] = "new"
    prints = [plain_fingerprint(t) for t in texts]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs_of(texts)).collect()}
    assert found == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, least_reachable(prints)))}
    assert len({c for _, c in found.values()}) < len(texts) - 10


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b c"), (7, "a b c"), (7, "a b c"), (9, "a b c")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(7, 7), (7, 7), (9, 7)]
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
