"""Published tables: switching versions, folding changes, loading arrays, and the jobs built on them."""

import json

import pytest
from likewise.sources.files import read_json_arrays
from tests.compare import diff

KEYS = ["a", "b"]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def stored(spark, rows):
    return spark.createDataFrame(rows, "a string, b string, score double")


def test_arrays_over_many_lines(spark, tmp_path):
    (tmp_path / "in" / "sub").mkdir(parents=True)
    rows = [{"id": 1, "t": 'say "hé"\n\\ end '}, {"t": "", "id": 2}, {"id": 3, "t": None}]
    (tmp_path / "in" / "a.json").write_text(json.dumps(rows, indent=2))
    (tmp_path / "in" / "b.json").write_text("[\n\n]")
    (tmp_path / "in" / "sub" / "c.json").write_text(json.dumps([{"id": 4, "t": "漢"}], ensure_ascii=False))
    found = read_json_arrays(spark, str(tmp_path / "in"), "id bigint, t string")
    assert rows_of(found) == [(1, 'say "hé"\n\\ end '), (2, ""), (3, None), (4, "漢")]


def scan(edges, seeds, k=12):
    """Candidates of the service's scan: best rows first, each overwriting its candidate's score, until there are ``k``."""
    scores = {}
    for score, i, j in edges:
        if (i in seeds) != (j in seeds):
            scores[j if i in seeds else i] = score
            if len(scores) == k:
                break
    return scores
