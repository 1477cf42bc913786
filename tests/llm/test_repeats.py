"""Repeated rows and missing ids, in single operators and through the whole pipeline. All texts are made up."""

import random

import corpus_pipeline
from likewise.llm import fingerprint, warc

rng = random.Random(9)
GOOD = [f"good{i}" for i in range(80)]
BAD = [f"spam{i}" for i in range(15)]


def test_fingerprints_of_repeated_ids(spark):
    rows = [(5, f"text number {i} of one id") for i in range(41)] + [(i, "other words here now") for i in range(6, 46)]
    assert fingerprint.edited_and_next(spark.createDataFrame(rows, "doc_id bigint, text string")).count() == len(rows)


def test_archives_of_repeated_pages(spark, tmp_path):
    rows = [(1, "u", b"a"), (1, "u", b"a"), (2, "u", b"c" * 9000), (2, "v", b"b" * 9000), (3, None, b"b" * 9000)]
    warc.write(spark.createDataFrame(rows, "page_id bigint, url string, payload binary"), str(tmp_path / "w"), segment=4096)
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read(spark, str(tmp_path / "w")).collect()}
    assert found == {1: (1, "response", None), 2: (9000, "response", None), 3: (9000, "revisit", 2)}


def test_pipeline_from_documents_to_ids(spark, tmp_path):
    text = lambda words, n: " ".join(rng.choices(words, k=n))
    passage = text(GOOD, 15)
    docs, labels = [], []
    for i in range(200):
        good = i % 4 > 0
        docs.append((i, text(GOOD if good else BAD, 40), "en", "web", 0))
        labels.append((i, int(good), 0))
    copied, leaked = docs[1][1], f"{text(GOOD, 20)} {passage} {text(GOOD, 20)}"
    odd = [(300, copied, "en", "web", 0), (301, leaked, "en", "web", 0), (None, leaked, "en", "web", 0), (302, text(GOOD, 50), "en", "web", 0)]
    tables = {
        "documents": (docs + odd + odd[-1:], "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        "labels": (labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": ([(1, passage)], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = [r.doc_id for r in found]
    assert len(set(kept)) == len(kept) and {i for i in range(200) if i % 4} | {302} == set(kept)
    texts = {i: t for i, t, *_ in docs + odd}
    assert all(r.decoded == texts[r.doc_id] for r in found)
