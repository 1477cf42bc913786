"""Corpus operators on small made-up texts, against plain versions or round trips."""

import gzip
import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from likewise.llm import class_ngrams, corpus, decontaminate, fingerprint, near_duplicates, quality, subwords, token_ledger, toxicity, url_filter, warc
from likewise.llm.components import components
from likewise.llm.texts import score_texts

ODD = [None, "", " ", "one", "Same text here now ok", "Same text here now ok", "x" * 5000, "naïve café 漢字🦄  two  spaces\n\nline ▁ \t end ", "a b c d e f g h i j k l"]
rng = random.Random(5)
WORDS = [f"w{i}" for i in range(60)]


def prose(n):
    return " ".join(rng.choices(WORDS, k=n))


def test_subwords_equal_the_library(docs_of):
    model = subwords.model_path()
    own = subwords.encoder(open(model, "rb").read())
    rows = subwords.decode(subwords.encode(docs_of([*ODD, "Łódź się 12345 a1b2!!! ...", prose(300)]), model), model).collect()
    texts = [*ODD, "Łódź się 12345 a1b2!!! ..."]
    for r in rows[: len(texts)]:
        ids = own.library.encode(texts[r.doc_id] or "")
        assert (r.ids, r.decoded) == (ids, own.library.decode(ids))
    assert all(own.decode(x) == own.library.decode(x) for x in ([rng.randrange(3, 3000) for _ in range(9)] for _ in range(300)))


def test_near_duplicates_equal_all_pairs(docs_of):
    texts = list(ODD)
    for _ in range(12):
        base = prose(rng.choice([6, 30, 120])).split()
        for _ in range(8):  # copies with more and more changed words, whose links form chains
            base = list(base)
            base[rng.randrange(len(base))] = "new" + str(rng.random())
            texts.append(" ".join(base))
    sets = [set(near_duplicates.shingles((t or "").encode(), 4).tolist()) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = min(least[i], least[j])
    found = near_duplicates.near_duplicates(docs_of(texts), width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), least[i]) for i, s in enumerate(sets)}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)}


def test_benchmark_passages_are_found_and_cut_out(spark, docs_of):
    passage = " ".join(f"P{i}," for i in range(12))
    items = spark.createDataFrame([(5, passage), (6, "short one"), (7, None), (None, "x")], "item_id bigint, text string")
    found = {r.doc_id: r for r in decontaminate.find_items(docs_of([f"é before {passage.lower()} after", "a SHORT, one!", None, passage[:30]]), items).collect()}
    assert [(found[i].n_hit, found[i].item_ids) for i in range(4)] == [(12, [5]), (2, [6]), (0, []), (0, [])]
    cut = decontaminate.find_items(docs_of([f"é before {passage} after"]), items).join(docs_of([f"é before {passage} after"]), "doc_id").select(decontaminate.without_spans()).first()[0]
    assert cut == "é before , after"


def test_fingerprints_estimate_the_share_of_common_shingles(docs_of):
    a, b = prose(400), prose(400)
    texts = [*ODD, a, a[: len(a) // 2] + b[len(b) // 2 :], a]
    rows = {r.doc_id: r for r in fingerprint.edited_and_next(docs_of(texts)).collect()}
    n = len(texts)
    assert len(rows) == n and rows[n - 1].fingerprint == rows[n - 3].fingerprint and rows[0].fingerprint == ""
    assert rows[n - 1].near_next == pytest.approx(1 / 3, abs=0.12) and rows[1].near_next == 1.0


def test_archives_give_pages_back(spark, tmp_path):
    pages = [(1, "http://a/\r\nX: y", b"x" * 200_000), (2, None, b""), (3, "http://b", None), (4, "u", "é\r\n\r\nWARC/1.1\r\n".encode()), (5, "u", b"x" * 200_000)]
    warc.write(spark.createDataFrame(pages, "page_id bigint, url string, payload binary"), str(tmp_path / "w"))
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload and bytes(r.payload)) for r in warc.read(spark, str(tmp_path / "w")).collect()}
    assert got == {1: ("response", None, 200_000, pages[0][2]), 2: ("response", None, 0, b""), 3: ("revisit", 2, 0, None), 4: ("response", None, len(pages[3][2]), pages[3][2]), 5: ("revisit", 1, 200_000, None)}


def test_archived_pages_span_several_records(spark, tmp_path, monkeypatch):
    pages = [(i, f"http://a/{i}", f"{i} " * n) for i, n in enumerate([1, 3_000, 9_000])]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    monkeypatch.setattr(corpus, "shared_folder", lambda spark, name: str(tmp_path / name))
    got = {r.page_id: (r.payload_bytes, r.payload_digest) for r in corpus.archived_pages(spark, str(tmp_path)).collect()}
    assert got == {i: (len(html), warc.digest(html.encode())) for i, _, html in pages}
    kinds = Counter(f["WARC-Type"] for p in (tmp_path / "archives").glob("*.gz") for f, _ in warc.parse(gzip.decompress(p.read_bytes())))
    assert kinds == {"response": 3, "continuation": 5}


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow")], "host string, path string, verdict string")
    urls = {"http://A.Example.NET/en/1?q": ("example.net/en/", "allow"), "x://example.net/de": ("net/", "block"), "http://net": (None, "allow"), "http://xnet/": (None, "allow"), "nothing": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] * 2, "page_id bigint, url string")
    got = url_filter.judge(pages, rules).collect()
    assert len(got) == 2 * len(urls) and all((r.rule, r.verdict) == list(urls.values())[r.page_id] for r in got)


def test_many_url_rules(spark):
    rules = spark.range(100_000).selectExpr("concat('h', id, '.test') host", "'/' path", "'block' verdict")
    pages = spark.createDataFrame([(1, "http://a.h99999.test/x"), (2, "http://h100000.test/"), (3, None)], "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge(pages, rules).collect()}
    assert found == {1: ("h99999.test/", "block"), 2: (None, "allow"), 3: (None, "allow")}


def test_ledger_takes_back_revised_and_deleted_counts_once(spark, tmp_path):
    ledger = token_ledger.Ledger(spark, str(tmp_path / "ledger"))
    rows = lambda *x: spark.createDataFrame(list(x), "doc_id bigint, source string, lang string, tokenizer string, tokens bigint")
    ledger.commit(1, rows((1, "s", "en", "v1", 10), (2, "s", None, "v1", 5), (2, "s", None, "v1", 5), (None, "s", "en", "v1", 9)))
    for _ in range(2):
        ledger.commit(2, rows((1, "t", "en", "v1", 12), (2, "s", None, "v1", None), (9, "s", "en", "v1", None)))
    assert [tuple(r) for r in ledger.totals().collect()] == [("t", "en", "v1", 1, 12)]


def test_token_totals_take_changes_back_and_count_texts_without_words(spark, tmp_path, monkeypatch):
    texts = [*ODD, "\n starts late", *(prose(n) for n in range(1, 30))]
    rows = [(i, t, "st"[i % 2], None if i % 5 == 0 else "en") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus, "shared_folder", lambda spark, name: str(tmp_path / name))
    got = {(r.source, r.lang): (r.docs, r.tokens) for r in corpus.token_totals(spark, str(tmp_path)).where("tokenizer = 'words'").collect()}
    expected = {}
    for _, text, *key in rows:
        docs, words = expected.get(tuple(key), (0, 0))
        expected[tuple(key)] = docs + 1, words + len((text or "").split())
    assert got == expected
    signed = spark.read.parquet(str(tmp_path / "token_ledger" / "rows"))
    assert signed.where("docs < 0").select("tokenizer").distinct().count() == 2


def test_class_bigrams_beat_single_words_on_held_out_texts(docs_of):
    from likewise.llm.texts import fold

    one, two = [f"a{i}" for i in range(30)], [f"b{i}" for i in range(30)]
    texts = [*ODD, *(" ".join(rng.choice((one, two)[k % 2]) for k in range(200)) for _ in range(60))]
    rows = class_ngrams.score(docs_of(texts), fold("doc_id", 7) == 2).collect()
    seen = Counter(w for r in rows if not r.held_out for w in class_ngrams.tokens((texts[r.doc_id] or "").encode()))
    for r in rows:
        own = class_ngrams.tokens((texts[r.doc_id] or "").encode())
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in seen for w in own))
        assert r.base_score == pytest.approx(sum(log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in own))
    held = [r for r in rows if r.held_out and r.n_tokens > 100]
    assert held and sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)


def test_less_frequent_words_get_classes_by_their_use(docs_of, monkeypatch):
    monkeypatch.setattr(class_ngrams, "WORDS", 20)
    monkeypatch.setattr(class_ngrams, "KNOWN", 50)
    own = random.Random(1)
    often, seldom = [[f"{x}{i}" for i in range(10)] for x in "ab"], [[f"{x}{i}zz" for i in range(40)] for x in "pq"]
    line = lambda a, b, n: " ".join(f"{own.choice(often[a])} {own.choice(often[a])} {own.choice(seldom[b])}" for _ in range(n))
    texts = [*(line(k % 2, k % 2, 60) for k in range(80)), line(0, 0, 40), line(0, 1, 40), line(1, 1, 40), line(1, 0, 40)]
    docs = docs_of(texts)
    gain = {r.doc_id - 80: r.score - r.base_score for r in class_ngrams.score(docs, docs.doc_id >= 80).collect()}
    assert gain[0] > gain[1] + 10 and gain[2] > gain[3] + 10


def test_classifiers_tell_held_out_texts_apart(spark, docs_of):
    junk = lambda: " ".join(w.upper() + "!!" for w in prose(50).split())
    texts = [*ODD, *(junk() if i % 4 == 0 else prose(80) for i in range(400))]
    good = spark.createDataFrame([(i,) for i in range(len(ODD), 250) if (i - len(ODD)) % 4], "doc_id bigint")
    model = quality.train(docs_of(texts), good, prior=0.75)
    scores = {r.doc_id: r.s for r in docs_of(texts).select("doc_id", score_texts(model).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.3) == bool((i - len(ODD)) % 4) for i in range(260, len(texts))]) > 0.95

    texts = [prose(40) + (" what a moron " if i % 3 == 0 else " ") + prose(40) for i in range(200)] + [prose(40) + " MОR0N!", "", None]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)], "doc_id bigint, toxic int")
    lexicon = toxicity.train(docs_of(texts), labels)
    got = {r.doc_id: r.s >= 0.5 for r in docs_of(texts).select("doc_id", score_texts(lexicon).alias("s")).collect()}
    assert got == {i: i % 3 == 0 for i in range(200)} | {200: True, 201: False, 202: False}


def test_quality_learns_from_every_text(spark, docs_of):
    own = random.Random(2)
    clean = lambda: " ".join(own.choices(WORDS, k=60))
    texts = [*(clean() for _ in range(300)), *("buy " * own.randrange(30, 90) for _ in range(100)), None, ""]
    docs = docs_of(texts)
    rows = quality._table(docs)
    x = quality.features([(t or "").encode() for t in texts])
    assert quality._sums(rows, lambda x: x.sum(0)) == pytest.approx(x.sum(0), rel=1e-5)

    good = spark.createDataFrame([(i,) for i in range(100)], "doc_id bigint")
    before, after, more = (quality.train(docs, good, 0.75, sample=200, steps=n) for n in (0, 1, 12))
    # One step follows the slope over every document, not over the 200 or so that the network starts on.
    z = (x - before.mean) / before.scale
    slope = quality._slope(before.weights, z[:100], *quality._gradient(before.weights, z, -1), 0.75)
    for own, expected in zip(after.weights, quality._Adam(before.weights, rate=0.003)(before.weights, slope), strict=True):
        assert own == pytest.approx(expected, abs=1e-4)
    assert min(more([t.encode() for t in texts[:300]])) > max(more([t.encode() for t in texts[300:400]]))


def test_empty_tables(spark, docs_of, tmp_path):
    none = docs_of([None]).where("false")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert fingerprint.edited_and_next(none).count() == 0
    assert subwords.encode(none, subwords.model_path()).count() == 0
    assert class_ngrams.score(none, none.doc_id > 0).count() == 0
    assert decontaminate.find_items(docs_of(ODD), spark.createDataFrame([], "item_id bigint, text string")).where("n_hit > 0").count() == 0
    assert quality.train(none, labels.select("doc_id"), 0.7)([b"x"])[0] == pytest.approx(0.7)
    assert toxicity.train(none, labels)([b"x"])[0] < 0.5
