"""Plain-Python versions of the token, pair and search definitions.

They read the Parquet inputs with pyarrow and follow the written rules
directly, row by row and pair by pair, so they only suit small tables.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter

import pyarrow.parquet as pq


def table(base: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def parse(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    if isinstance(v, dict):
        v = [v]
    if not isinstance(v, list):
        return None
    return [e if isinstance(e, dict) else None for e in v]


def text_field(e, key):
    if e is None:
        return None
    v = e.get(key)
    return v if isinstance(v, str) else None


def leading(entries, n=3):
    if entries is None:
        return []
    names = [text_field(e, "name") for e in entries]
    return [x for x in names if x is not None and x != ""][:n]


def director(crew):
    for e in crew or []:
        if text_field(e, "job") == "Director":
            return text_field(e, "name")
    return None


def credit_items(base: str) -> list[dict]:
    movies = {}
    for m in table(base, "movies"):
        movies.setdefault(m["id"], m)
    credits = {}
    for c in table(base, "credits"):
        credits.setdefault(c["movie_id"], c)
    out = []
    for mid, m in movies.items():
        c = credits.get(mid)
        if c is None:
            continue
        d = director(parse(c["crew"]))
        names = leading(parse(m["keywords"])) + leading(parse(c["cast"])) + ([d] if d is not None else []) + leading(parse(m["genres"]))
        out.append({"item_id": mid, "title": m["title"], "tokens": [x.replace(" ", "").lower() for x in names]})
    return out


def flat_items(base: str) -> list[dict]:
    names = lambda d: [x for c in ("genres", "cast", "directors") for x in [y for y in d[c] or [] if y][:5]]
    return [
        {"item_id": d["_id"]["$oid"], "title": d["title"], "tokens": [re.sub("[^A-Za-z0-9]", "", x).lower() for x in names(d)]}
        for d in table(base, "movie_docs")
    ]


def pairs(items: list[dict], dense: bool = False) -> dict[tuple, float]:
    named = [x for x in items if x["title"] is not None]
    counts = {x["item_id"]: Counter(x["tokens"]) for x in named}
    out = {}
    for a in range(len(named)):
        for b in range(a + 1, len(named)):
            x, y = named[a], named[b]
            if x["title"] == y["title"]:
                continue
            if x["title"] > y["title"]:
                x, y = y, x
            cx, cy = counts[x["item_id"]], counts[y["item_id"]]
            s = sum(v * cy.get(t, 0) for t, v in cx.items())
            if s > 0 or dense:
                out[(x["item_id"], x["title"], y["item_id"], y["title"])] = float(s)
    return out


def neighbours(items: list[dict], seed: dict, k: int = 20) -> list[tuple]:
    cs = Counter(seed["tokens"])
    rows = []
    for y in items:
        if y["title"] is None or y["title"] == seed["title"]:
            continue
        cy = Counter(y["tokens"])
        rows.append((-float(sum(v * cy.get(t, 0) for t, v in cs.items())), y["item_id"], y["title"]))
    rows.sort()
    return [(i + 1, r[1], r[2], -r[0]) for i, r in enumerate(rows[:k])]


def cards(base: str) -> list[dict]:
    movies = sorted(table(base, "movies"), key=lambda m: m["id"])
    first = {}
    for m in movies:
        first.setdefault(m["title"], m)
    docs = sorted((d for d in table(base, "movie_docs") if d["title"] is not None), key=lambda d: d["_id"]["$oid"])
    poster = {}
    for d in docs:
        poster.setdefault(d["title"], d["poster"])
    return [
        {"id": m["id"], "title": t, "poster": poster[t], "tagline": m["tagline"]}
        for t, m in first.items()
        if t is not None and t in poster
    ]


def compiles(pattern: str) -> bool:
    try:
        re.compile(pattern)
        return True
    except re.error:
        return False


def search(cards_: list[dict], pattern: str, page: int, size: int = 12) -> list[tuple]:
    if page < 0 or not compiles(pattern):
        return []
    rx = re.compile(pattern, re.IGNORECASE)
    hits = sorted((c for c in cards_ if rx.search(c["title"])), key=lambda c: c["id"])
    chunk = hits[page * size : page * size + size]
    nxt = page + 1 if len(hits) > (page + 1) * size else -1
    return [(i + 1, c["id"], c["title"], c["poster"], c["tagline"], nxt, page - 1) for i, c in enumerate(chunk)]
