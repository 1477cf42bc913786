"""Batch search by required text, against Python's regular expressions."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from likewise.operators import search
from likewise.plans import serving
from tests import brute
from tests.compare import diff, norm, spark_rows

rng = random.Random(8)
PATTERNS = [
    "harbor", "^The har", "har.*bor$", "(har|riv)bor", "h(ar(b)o)r?", "harbors?", "harb+or", "ha{1,2}rbor", r"har\.bor", r"\bharbor\b",
    "[hg]arbor", "[^x]arbor", "harbor[]s]", "(?i)HARBOR", "a|harbor", "", "a", "é", "HARBOR é", r"\d+ harbor", r"har\\bor", r"\x68arbor", "ss", "harbo*r the",
]
TEXTS = ["Harbor", "The harbor", "the  Harbor é", "har.bor", "har\\bor", "harrrbor", "haarbor", "harbbor", "12 harbor", "habor", "harbs", "HARBO THE", "x", "", "River", "riverbor rivbor", "straße", "harbor]"]


def pages_of(docs, reqs, texts_of, key, shown, size=12):
    """Expected answers, for requests ``(query_id, query, page)``."""
    ordered = sorted(docs, key=key)
    found, want = {}, Counter()
    for qid, query, page in reqs:
        page = page or 0
        if query not in found:
            try:
                rx = re.compile(query, re.IGNORECASE)
            except re.error:
                found[query] = []
            else:
                found[query] = [d for d in ordered if any(t is not None and rx.search(t) for t in texts_of(d))]
        hits = found[query] if page >= 0 else []
        for i, d in enumerate(hits[page * size : page * size + size]):
            want[norm((qid, i + 1, *shown(d), page + 1 if len(hits) > page * size + size else -1, page - 1))] += 1
    return want


def test_required_text_never_hides_a_match(spark):
    texts = spark.createDataFrame([(i, [t, None]) for i, t in enumerate(TEXTS)], "id int, texts array<string>")
    patterns = spark.createDataFrame([(p,) for p in PATTERNS], "pattern string")
    found = {(r.pattern, r.id) for r in search.match_texts(texts, patterns, "id").collect()}
    assert found == {(p, i) for p in PATTERNS for i, t in enumerate(TEXTS) if re.search(p, t, re.IGNORECASE)}
    grams = {r.pattern: set(r.g) for r in patterns.select("pattern", search.required_trigrams(F.col("pattern")).alias("g")).collect()}
    assert grams["^The har"] == {"THE", "HE ", "E H", " HA", "HAR"} and grams["harbors?"] == {"HAR", "ARB", "RBO", "BOR"}
    assert grams["(har|riv)bor"] == grams[""] == set()


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_searches_over_fields(spark, request, data):
    base = request.getfixturevalue(data)
    reqs = {r["query_id"]: (r["query_id"], r["query"], r["page"]) for r in brute.table(base, "searches")}.values()
    fields = lambda d: [d["title"], d["plot"], *(d["cast"] or []), *(d["genres"] or []), *(d["directors"] or [])]
    oid = lambda d: d["_id"]["$oid"]
    want = pages_of(brute.table(base, "movie_docs"), reqs, fields, lambda d: (oid(d) is not None, oid(d)), lambda d: (oid(d), d["title"], d["poster"]))
    got = spark_rows(serving.field_search_requests(spark, base))
    assert got == want, diff(got, want)


def test_literal_searches_and_hits(spark, odd):
    cards = brute.cards(odd)
    logged = {r["query_id"]: r for r in brute.table(odd, "searches")}.values()
    reqs = [(r["query_id"], re.escape(r["query"]), r["page"]) for r in logged]
    want = pages_of(cards, reqs, lambda c: [c["title"]], lambda c: c["id"], lambda c: (c["id"], c["title"], c["poster"], c["tagline"]))
    got = spark_rows(serving.literal_search_requests(spark, odd))
    assert got == want, diff(got, want)
    asked = Counter(r["query"] for r in logged)
    count = lambda q: sum(bool(re.search(q, c["title"], re.IGNORECASE)) for c in cards) if brute.compiles(q) else None
    got = spark_rows(serving.search_hits(spark, odd))
    want = Counter((q, n, count(q)) for q, n in asked.items())
    assert got == want, diff(got, want)


def test_pages_of_text_keys(spark):
    keys = [None, *(f"k{rng.random()}" for _ in range(60))]
    hits = spark.createDataFrame([("p", k) for k in keys] + [("q", "z")], "pattern string, key string")
    pages = spark.createDataFrame([("p", 0), ("p", 2), ("p", 12), ("p", 99), ("q", 0), ("r", 0)], "pattern string, page int")
    got = {(r.pattern, r.page, r.row): (r.key, r.next_page, r.prev_page) for r in search.page_rows(hits, pages, "key", page_size=5).collect()}
    ordered = [None, *sorted(keys[1:])]
    want = {("p", p, i + 1): (k, p + 1 if p < 12 else -1, p - 1) for p in (0, 2, 12) for i, k in enumerate(ordered[p * 5 : p * 5 + 5])}
    assert got == want | {("q", 0, 1): ("z", -1, -1)}
