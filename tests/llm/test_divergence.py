"""Differences between sources of made-up texts, against a plain version."""

import random
import re
from collections import Counter, defaultdict

from likewise.llm import divergence

rng = random.Random(6)
WORDS = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(90)] + ["É", "漢字"]


def corpus():
    rows = [(None, None, None), ("", "en", "s1"), ("1 2", "de", "only"), ("few words", "fr", "a"), ("few", "fr", "b")]
    for _ in range(120):
        lang, source = rng.choice(["en", "en", None]), rng.choice(["s0", "s0", "s1", "é", None])
        rows.append((" ".join(rng.choices(WORDS, [1 / (i + 1) for i in range(len(WORDS))], k=rng.choice([3, 40]))).upper(), lang, source))
    return rows


def plain(rows, least, top):
    uses, having = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses[lang or "", source or ""].update(terms)
        having[lang or ""].update(set(terms))
    out = set()
    for lang in having:
        kept = [t for t, n in having[lang].items() if n >= least]
        of = {s: [uses[lang, s][t] for t in kept] for at, s in list(uses) if at == lang}
        shares = lambda counts: [1 + 10**9 * (n + 2) // (sum(counts) + 2 * len(kept)) for n in counts]
        differ = lambda p, q: (p - q) ** 2 // (p + q)
        whole = shares([sum(x) for x in zip(*of.values())])
        for source, counts in of.items():
            p = shares(counts)
            others = [(-sum(map(differ, p, shares(of[s]))), s.encode(), "pair") for s in of if s != source]
            own = [(-differ(a, q), t.encode(), "term") for a, q, t, n in zip(p, whole, kept, counts) if n and a > q]
            for ranked in (sorted(others), sorted(own)[:top]):
                out |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item, part) in enumerate(ranked)}
    return out


def test_joint_tables_of_blocks_add_up(spark):
    rows = [("en", [rng.choice([0, 0, 1, 2, 9]) for _ in range(4)]) for _ in range(40)]
    tables = Counter()
    for r in divergence.joint_levels(spark.createDataFrame(rows, "lang string, counts array<bigint>"), block=7, tile=3).collect():
        tables[r.a, r.b, r.level_a, r.level_b] += r.terms
    assert tables == Counter((a, b, counts[a], counts[b]) for _, counts in rows for a in range(4) for b in range(a + 1, 4))


def test_audit_equals_a_plain_version(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int")
    assert {tuple(r) for r in divergence.audit(docs).collect()} == plain(rows, 10, 10)
    assert divergence.audit(docs.limit(0)).count() == 0
