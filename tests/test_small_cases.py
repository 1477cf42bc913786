"""Hand-built catalogs and pair tables with odd rows, and their expected results.

All names and titles here are made up for the tests.
"""

import json

from pyspark.sql import functions as F

from likewise.operators import features, neighbours, search
from likewise.sources.schemas import CREDITS_SCHEMA, EDGES_SCHEMA, MOVIES_SCHEMA


def named(*names):
    return json.dumps([{"id": i, "name": n} for i, n in enumerate(names)])


def cast(*names):
    return json.dumps([{"cast_id": i, "name": n, "order": i} for i, n in enumerate(names)])


def crew(*entries):
    return json.dumps([{"job": j, "name": n} for j, n in entries])


def movie(i, title, keywords, genres):
    return (i, title, None, "en", None, None, 0, 0, 0.0, 0.0, 0, "Released", None, None, keywords, genres)


def small_catalog(spark):
    movies = [
        movie(1, "Alpha Dawn", named("space war", "robot"), named("Action", "Science Fiction")),
        movie(2, "Beta Night", named("robot"), named("Action")),
        movie(3, 'Gamma "Ray"', named("space war"), named("Drama")),
        movie(4, "Delta", "[]", "[]"),
        movie(5, "Echo", named("action"), named("Action", "Science Fiction")),
        movie(6, "Beta Night", named("robot"), named("Drama")),
        movie(7, "Orphan", named("robot"), named("Drama")),
        movie(1, "Alpha Dawn", named("space war", "robot"), named("Action", "Science Fiction")),
    ]
    gamma_cast = json.dumps([{"name": "Dee One"}, {"name": ""}, {"name": None}, {"name": "Di Poe"}])
    credits = [
        (1, "ALPHA DAWN", cast("Ann Lee", "Bo Ray", "Cy Fox", "Di Poe"),
         crew(("Producer", "Pat Kim"), ("Director", "Dee One"), ("Director", "Dee Two"))),
        (2, "Beta Night", cast("Ann Lee", "Bo Ray"), crew(("Director", "Dee One"))),
        (3, None, gamma_cast, crew(("Director", "Dee One"))),
        (4, "Delta", "[]", "[]"),
        (5, "Echo", cast("Zoë O'Neil"), crew(("Writer", "Pat Kim"))),
        (6, "Beta Night", cast("Cy Fox"), crew(("Director", "Dee Two"))),
        (99, "Missing", cast("Nobody"), "[]"),
    ]
    return spark.createDataFrame(movies, MOVIES_SCHEMA), spark.createDataFrame(credits, CREDITS_SCHEMA)


def items_of(spark):
    m, c = small_catalog(spark)
    return features.credits_tokens(features.parse_nested(features.join_credits(m, c)))


def test_tokens_follow_field_order_and_repeats(spark):
    got = {r.item_id: r.tokens for r in items_of(spark).collect()}
    assert got == {
        1: ["spacewar", "robot", "annlee", "boray", "cyfox", "deeone", "action", "sciencefiction"],
        2: ["robot", "annlee", "boray", "deeone", "action"],
        3: ["spacewar", "deeone", "dipoe", "deeone", "drama"],
        4: [],
        5: ["action", "zoëo'neil", "action", "sciencefiction"],
        6: ["robot", "cyfox", "deetwo", "drama"],
    }


def test_vocabulary_and_norms(spark):
    items = items_of(spark)
    vocab = {r.token: (r.term_count, r.doc_count) for r in features.vocabulary(features.postings(items)).collect()}
    assert len(vocab) == 12 and sum(t for t, _ in vocab.values()) == 26
    assert vocab["action"] == (4, 3) and vocab["deeone"] == (4, 3) and vocab["robot"] == (3, 3)
    norms = {r.item_id: r.sq_norm for r in features.item_norms(items).collect()}
    assert norms == {1: 8, 2: 5, 3: 7, 4: 0, 5: 6, 6: 4}


def test_similar_items_pads_with_zeros(spark):
    items = items_of(spark)
    rows = neighbours.similar_items(items, items.where("item_id = 1"), 20).orderBy("rank").collect()
    assert [(r.item_id, r.score) for r in rows] == [(2, 5), (3, 3), (5, 3), (6, 2), (4, 0)]
    assert neighbours.similar_items(items, items.where("item_id = 42"), 20).count() == 0


def test_bad_json_cells_give_no_tokens(spark):
    bad = [None, "", "oops", "[null]", '[{"id":1}]', '[{"id": 1, "name": "cut', '{"id": 2, "name": "Lone"}']
    rows = [(i, f"T{i}", b, b) for i, b in enumerate(bad)]
    m = spark.createDataFrame([movie(i, t, k, g) for i, t, k, g in rows], MOVIES_SCHEMA)
    c = spark.createDataFrame([(i, None, b, b) for i, _, b, _ in rows], CREDITS_SCHEMA)
    got = {r.item_id: r.tokens for r in features.credits_tokens(features.parse_nested(features.join_credits(m, c))).collect()}
    assert got == {0: [], 1: [], 2: [], 3: [], 4: [], 5: [], 6: ["lone", "lone", "lone"]}


def test_flat_preset_keeps_ascii_alphanumerics(spark):
    docs = spark.createDataFrame(
        [({"$oid": "a1"}, "Doc", ["Sci-Fi", None, ""], None, ["Zoë O'Neil", "李", "A", "B", "C", "D"], None)],
        "_id struct<`$oid`:string>, title string, genres array<string>, plot string, cast array<string>, directors array<string>",
    )
    assert features.flat_tokens(docs).first().tokens == ["scifi", "zooneil", "", "a", "b", "c"]


def edge_table(spark):
    rows = [("S1", "S2", 9.0), ("A", "S1", 8.0), ("B", "S2", 7.0), ("A", "S2", 6.0), ("C", "S1", 5.0),
            ("B", "S1", 4.0), ("D", "S2", 3.0), ("C", "S2", 2.0), ("D", "S1", 1.0), ("D", "S1", 1.0)]
    return spark.createDataFrame(rows, EDGES_SCHEMA)


def answers(df):
    return [(r.title, r.score) for r in df.orderBy(F.col("score").desc(), "title").collect()]


def cards_of(spark):
    return spark.createDataFrame(
        [(1, "Alpha Dawn", None, None), (2, "Beta Night", "p", None), (3, 'Gamma "Ray"', None, None),
         (4, "Delta", None, None), (5, "Echo", None, None), (6, "Beta Nights", None, None), (7, "Orphan", None, None)],
        "id long, title string, poster string, tagline string",
    )


def test_paging_with_look_ahead(spark):
    cards = cards_of(spark)
    pages = [[(r.id, r.next_page, r.prev_page) for r in search.search_page(cards, "A", p, 2).orderBy("row").collect()] for p in range(4)]
    assert pages == [[(1, 1, -1), (2, 1, -1)], [(3, 2, 0), (4, 2, 0)], [(6, -1, 1), (7, -1, 1)], []]
    assert search.search_page(cards, "(", 0).count() == 0 and search.search_page(cards, "a", -1).count() == 0


def test_request_classification(spark):
    reqs = spark.createDataFrame(
        [(1, "(", 0), (2, "[abc", None), (3, "*", 0), (4, "a\\", 0), (5, "", None), (6, "the", -1), (7, " ", 3)],
        "query_id long, query string, page int",
    )
    got = {r.query_id: (r.status, r.page_used) for r in search.classify_requests(reqs).collect()}
    assert got == {1: ("invalid_pattern", 0), 2: ("invalid_pattern", 0), 3: ("invalid_pattern", 0),
                   4: ("invalid_pattern", 0), 5: ("ok", 0), 6: ("negative_page", -1), 7: ("ok", 3)}


def test_unicode_case_folding_in_batch_search(spark):
    cards = spark.createDataFrame(
        [(1, "STRASSE", None, None), (2, "Straße", None, None), (3, "KİTE", None, None), (4, "ſecret", None, None)],
        "id long, title string, poster string, tagline string",
    )
    reqs = spark.createDataFrame([(1, "ß", 0), (2, "kite", 0), (3, "secret", 0), (4, "sse", 0)], "query_id long, query string, page int")
    got = {(r.query_id, r.id) for r in search.search_requests(cards, reqs).collect()}
    assert got == {(1, 2), (2, 3), (3, 4), (4, 1)}
