"""Token, pair, neighbour and search jobs against plain-Python versions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from likewise.operators import neighbours as nb
from likewise.plans import features, serving, similarity
from likewise.plans.inputs import credit_items
from tests import brute
from tests.compare import diff, norm, spark_rows

DATA = ["sf001", "odd"]


@pytest.fixture(scope="module", params=DATA)
def case(request, spark):
    base = request.getfixturevalue(request.param)
    return base, brute.credit_items(base)


def test_credit_tokens(spark, case):
    base, items = case
    got = spark_rows(features.credit_tokens(spark, base))
    want = Counter(norm((x["item_id"], x["title"], x["tokens"])) for x in items)
    assert got == want, diff(got, want)


def test_sharing_pairs(spark, case):
    base, items = case
    got = spark_rows(similarity.sharing_pairs(spark, base))
    want = Counter(norm((*k, v)) for k, v in brute.pairs(items).items())
    assert got == want, diff(got, want)


def test_dense_pairs(spark, case):
    base, items = case
    got = spark_rows(similarity.all_pairs(spark, base))
    want = Counter(norm((*k, v)) for k, v in brute.pairs(items, dense=True).items())
    assert got == want, diff(got, want)


def test_min_score_and_cosine(spark, case):
    base, items = case
    full = brute.pairs(items)
    got = spark_rows(similarity.strong_pairs(spark, base, 3))
    want = Counter(norm((*k, v)) for k, v in full.items() if v >= 3)
    assert got == want, diff(got, want)
    norms = {x["item_id"]: sum(c * c for c in Counter(x["tokens"]).values()) ** 0.5 for x in items}
    got = spark_rows(similarity.cosine_pairs(spark, base))
    want = Counter(norm((*k, v / (norms[k[0]] * norms[k[2]]))) for k, v in full.items())
    assert got == want, diff(got, want)


def test_similar_items_every_seed_kind(spark, case):
    base, items = case
    df = credit_items(spark, base)
    named = [x for x in items if x["title"] is not None]
    for seed in sorted(named, key=lambda x: x["item_id"])[:6]:
        got = [norm(tuple(r)) for r in nb.similar_items(df, df.where(F.col("item_id") == seed["item_id"]), 20).orderBy("rank").collect()]
        want = [norm(r) for r in brute.neighbours(items, seed)]
        assert got == want


def test_all_neighbours(spark, case):
    base, items = case
    got = spark_rows(similarity.all_neighbours(spark, base))
    want = Counter()
    for seed in items:
        if seed["title"] is None:
            continue
        for r in brute.neighbours(items, seed):
            want[norm((seed["item_id"], *r))] += 1
    assert got == want, diff(got, want)


def test_search_requests(spark, sf001):
    cards = brute.cards(sf001)
    reqs = {}
    for r in brute.table(sf001, "searches"):
        reqs.setdefault(r["query_id"], r)
    cache = {}
    want = Counter()
    for qid, r in reqs.items():
        key = (r["query"], r["page"] if r["page"] is not None else 0)
        if key not in cache:
            cache[key] = brute.search(cards, *key)
        for row in cache[key]:
            want[norm((qid, *row))] += 1
    got = spark_rows(serving.search_requests(spark, sf001))
    assert got == want, diff(got, want)


def test_search_across_small_blocks(spark, sf001):
    from likewise.operators import search
    from likewise.plans.inputs import card_catalog
    from likewise.sources.tables import read_table

    cards = brute.cards(sf001)
    reqs = spark.createDataFrame(
        [(1, "the", 0), (2, "the", 1), (3, "", 0), (4, "", 3), (5, "e", 2), (6, "(", 0), (7, "an", None), (8, "", -1)],
        "query_id long, query string, page int",
    )
    got = spark_rows(search.search_requests(card_catalog(spark, sf001), reqs))
    want = Counter()
    for qid, q, p in reqs.collect():
        for row in brute.search(cards, q, 0 if p is None else p):
            want[norm((qid, *row))] += 1
    assert got == want, diff(got, want)
    assert read_table(spark, sf001, "movies").count() > 0


def test_search_page_and_fields(spark, sf001):
    cards = brute.cards(sf001)
    for pattern, page in [("the", 0), ("the", 1), ("", 2), ("(", 0), ("the", -1), ("^[A-C]", 0)]:
        got = [norm(tuple(r)) for r in serving.title_search(spark, sf001, pattern, page).orderBy("row").collect()]
        assert got == [norm(r) for r in brute.search(cards, pattern, page)], pattern


def test_estimates_within_their_bounds(spark, case):
    base, items = case
    n = len(items)
    docs = Counter(t for x in items for t in set(x["tokens"]))
    est = {r.token: (r.estimate, r.hot) for r in similarity.approx_token_doc_counts(spark, base).collect()}
    assert set(est) == set(docs)
    for t, true in docs.items():
        e, hot = est[t]
        assert true <= e <= true + 0.001 * n + 1e-9
        assert hot == (e > 0.01 * n)
    pairs_true = len(brute.pairs(items))
    row = similarity.approx_sharing_pair_count(spark, base).first()
    assert abs(row.estimate - pairs_true) <= 0.05 * pairs_true
    assert row.dense_pairs == len(brute.pairs(items, dense=True))


def recommended(base, items):
    """Best 12 titles per valid generate request, by their best score with any seed item: ``basket_id, title, score``."""
    named = [x for x in items if x["title"] is not None]
    counts = [Counter(x["tokens"]) for x in named]
    by_title = {}
    for at, x in enumerate(named):
        by_title.setdefault(x["title"], []).append(at)
    known, out = {}, []
    for r in {r["basket_id"]: r for r in brute.table(base, "baskets") if r["route"] == "generate"}.values():
        titles = [t for t in r["titles"] or [] if t]
        if not 1 <= len(titles) <= 3:
            continue
        seeds = frozenset(titles)
        if seeds not in known:
            own = [at for t in seeds for at in by_title.get(t, ())]
            best = {}
            for t, places in by_title.items() if own else ():
                if t not in seeds:
                    best[t] = max(sum(n * counts[b].get(w, 0) for w, n in counts[a].items()) for a in own for b in places)
            known[seeds] = sorted(best.items(), key=lambda x: (-x[1], x[0]))[:12]
        out.append((r["basket_id"], known[seeds]))
    return out


@pytest.mark.parametrize("data", ["odd"])
def test_recommendations_from_tokens(spark, request, data):
    base = request.getfixturevalue(data)
    cards = {c["title"]: c for c in brute.cards(base)}
    want = Counter()
    for basket, best in recommended(base, brute.credit_items(base)):
        shown = [(t, s) for t, s in best if t in cards]
        for i, (t, s) in enumerate(shown):
            want[norm((basket, i + 1, cards[t]["id"], t, cards[t]["poster"], cards[t]["tagline"], float(s)))] += 1
    got = spark_rows(serving.token_cards(spark, base))
    assert got == want, diff(got, want)

    docs = brute.table(base, "movie_docs")
    first = {}
    for d in sorted(docs, key=lambda d: d["_id"]["$oid"] or ""):
        first.setdefault(d["title"], d)
    want = Counter()
    for basket, best in recommended(base, brute.flat_items(base)):
        for i, (t, s) in enumerate(best):
            want[norm((basket, i + 1, first[t]["_id"]["$oid"], t, first[t]["poster"], float(s)))] += 1
    got = spark_rows(serving.token_documents(spark, base))
    assert got == want, diff(got, want)


def test_capped_vocabulary_and_row_ids(spark, case):
    base, items = case
    counts = Counter(t for x in items for t in x["tokens"])
    ranked = sorted(counts.items(), key=lambda x: (-x[1], x[0]))
    for cap in (7, 262144):
        got = {tuple(r) for r in features.capped_vocabulary(spark, base, cap).collect()}
        assert got == {(t, i, n) for i, (t, n) in enumerate(ranked[:cap])}
    ids = features.document_row_ids(spark, base)
    first = [r.row_id for r in ids.orderBy("_id").collect()]
    assert len(set(first)) == len(brute.table(base, "movie_docs")) and first == [r.row_id for r in ids.orderBy("_id").collect()]


def test_document_neighbours(spark, case):
    base, _ = case
    docs = [x for x in brute.flat_items(base) if x["title"] is not None]
    counts = [Counter(x["tokens"]) for x in docs]
    want = Counter()
    for a, x in enumerate(docs):
        scores = [(-sum(n * counts[b].get(t, 0) for t, n in counts[a].items()), y["item_id"] or "", y["title"]) for b, y in enumerate(docs) if y["title"] != x["title"]]
        for i, (score, oid, title) in enumerate(sorted(scores)[:20]):
            want[norm((x["item_id"], i + 1, oid or None, title, -float(score)))] += 1
    got = spark_rows(similarity.document_neighbours(spark, base))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("k", [1, 3])
def test_neighbours_by_classes_with_shared_titles(spark, k):
    """Made-up items: few titles and common tokens, so that classes and titles overlap in every way."""
    import random

    rng = random.Random(k)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", f"t{i}"]), rng.choices("uvwxyz", [9, 8, 7, 1, 1, 1], k=rng.randint(0, 4))) for i in range(260)]
    items = spark.createDataFrame(rows, "item_id int, title string, tokens array<string>")
    want = set()
    for i, title, tokens in rows:
        own = Counter(tokens)
        found = sorted((-sum(own[t] for t in other), j, name) for j, name, other in rows if name != title)
        want |= {(i, j, name, -float(s)) for s, j, name in found[:k] if s}
    assert {tuple(r) for r in nb.top_sharing_neighbours(items, k).collect()} == want
