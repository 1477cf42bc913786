"""Loads into one pair table, and JSON cells that break their declared shape. All rows are made up for the tests."""

from likewise.functions.nested import NAMED_SCHEMA, parse_json_array
from likewise.sources import files
from likewise.sources.schemas import EDGES_SCHEMA
from likewise.streaming import load_edge_stream


def test_batch_and_stream_loads_share_a_table(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / n) for n in ("source", "table", "checkpoint"))
    row = lambda n: spark.createDataFrame([(f"a{n}", f"b{n}", float(n))], EDGES_SCHEMA)
    assert files.append(row(1), table) == 1
    for n in (2, 3):  # the second turn restarts the stream
        row(n).write.mode("append").json(source)
        load_edge_stream(spark, source, table, checkpoint).awaitTermination()
    assert files.append(row(4), table) == 4
    assert sorted(r.title_i for r in files.read_loaded(spark, table, EDGES_SCHEMA).collect()) == ["a1", "a2", "a3", "a4"]


def test_json_cells_are_parsed_strictly(spark):
    cells = {
        '[{"id":1,"name":"a"},{"id":2}]': [(1, "a"), (2, None)],
        '{"id":1,"name":"a"}': [(1, "a")],
        '[{"id":1,"name":5}]': [(1, None)],
        '[{"id":1,"name":true}]': [(1, None)],
        '[{"id":1,"name":{"x":1}}]': [(1, None)],
        "[{'id':1,'name':'a'}]": None,
        '[{"id":1,"name":"a"}] junk': None,
        '[{"id":1,"na': None,
        "oops": None,
        "": None,
        "[]": [],
        None: None,
    }
    rows = spark.createDataFrame([(c,) for c in cells], "cell string").select("cell", parse_json_array("cell", NAMED_SCHEMA).alias("x")).collect()
    assert {r.cell: None if r.x is None else [tuple(e) for e in r.x] for r in rows} == cells


def test_each_load_reports_the_total(spark, odd, tmp_path):
    from likewise.plans import storage
    from tests import brute

    sizes = [len(brute.table(odd, name)) for name in ("cosine_edges", "edge_refresh")]
    assert storage.load_edges(spark, odd, str(tmp_path / "pairs")) == [sizes[0], sum(sizes)]
