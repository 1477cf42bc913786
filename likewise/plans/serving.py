"""Serving jobs: baskets, recommendations, stored-edge lookups and search.

Each job answers a whole table of logged requests at once. Retried requests
are exact copies with the same id and are answered once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likewise.operators import baskets as basket_ops
from likewise.operators import edges as edge_ops
from likewise.operators import recommend, search
from likewise.operators.catalog import first_per_key
from likewise.plans.inputs import DEFAULT_SEED_TITLE, DEFAULT_SEEDS, card_catalog, credit_items, flat_items
from likewise.sources.tables import read_table, write_once


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return basket_ops.distinct_requests(read_table(spark, base, "baskets"))


def _generate_sets(spark: SparkSession, base: str) -> DataFrame:
    reqs = _requests(spark, base).where(F.col("route") == "generate")
    return write_once(recommend.generate_seed_sets(reqs))


def basket_status(spark: SparkSession, base: str) -> DataFrame:
    """Status of every basket request under its route's rules."""
    return basket_ops.validate(_requests(spark, base), card_catalog(spark, base))


def unknown_seeds(spark: SparkSession, base: str) -> DataFrame:
    """Requested titles that no card carries, with their positions."""
    return basket_ops.unknown_titles(_requests(spark, base), card_catalog(spark, base))


def cards_for_titles(spark: SparkSession, base: str, titles: list[str] | None = None) -> DataFrame:
    """Cards of the listed titles, matched exactly."""
    titles = titles if titles is not None else [*DEFAULT_SEEDS, "nope"]
    return basket_ops.lookup(card_catalog(spark, base), titles)


def stage_requests(spark: SparkSession, base: str) -> DataFrame:
    """Stage route: status, missing titles and card ids per request."""
    return basket_ops.stage_answers(_requests(spark, base), card_catalog(spark, base))


def best_candidates(spark: SparkSession, base: str, seeds: list[str] | None = None) -> DataFrame:
    """Every candidate of one seed set with its best stored score."""
    return edge_ops.collapse_max(read_table(spark, base, "cosine_edges"), seeds or DEFAULT_SEEDS)


def last_seen_titles(spark: SparkSession, base: str, k: int = 12) -> DataFrame:
    """Per generate request, the candidates the overwriting cursor scan yields."""
    sets = _generate_sets(spark, base)
    answers = recommend.recommend_last_seen(read_table(spark, base, "cosine_edges"), sets, k)
    return recommend.answer_baskets(sets, answers).select("basket_id", "rank", "title", "score")


def _with_cards(rows: DataFrame) -> DataFrame:
    return rows.select("basket_id", "rank", "id", "title", "poster", "tagline", "score")


def max_score_cards(spark: SparkSession, base: str, k: int = 12) -> DataFrame:
    """Per generate request, the best candidates by best score, as cards."""
    sets = _generate_sets(spark, base)
    answers = recommend.recommend_max(read_table(spark, base, "cosine_edges"), sets, k)
    return _with_cards(recommend.answer_baskets(sets, answers, card_catalog(spark, base)))


def token_cards(spark: SparkSession, base: str, k: int = 12) -> DataFrame:
    """Per generate request, cards recommended straight from token bags."""
    sets = _generate_sets(spark, base)
    answers = recommend.recommend_from_tokens(credit_items(spark, base), sets, k)
    return _with_cards(recommend.answer_baskets(sets, answers, card_catalog(spark, base)))


def token_documents(spark: SparkSession, base: str, k: int = 12) -> DataFrame:
    """Per generate request, flat documents recommended straight from their token bags."""
    sets = _generate_sets(spark, base)
    answers = recommend.recommend_from_tokens(flat_items(spark, base), sets, k, id_col="doc_id")
    docs = read_table(spark, base, "movie_docs").select(F.col("_id.$oid").alias("doc_id"), "title", "poster")
    first = first_per_key(docs.where("title is not null"), "title", [F.col("doc_id").asc_nulls_first()])
    return recommend.answer_baskets(sets, answers, first).select("basket_id", "rank", "doc_id", "title", "poster", "score")


def generate_requests(spark: SparkSession, base: str, k: int = 12) -> DataFrame:
    """Generate route: cards ranked the way the service's cursor scan ranks them."""
    sets = _generate_sets(spark, base)
    answers = recommend.recommend_last_seen(read_table(spark, base, "cosine_edges"), sets, k)
    return _with_cards(recommend.answer_baskets(sets, answers, card_catalog(spark, base)))


def seed_top_edges(spark: SparkSession, base: str, titles: list[str] | None = None, k: int = 10) -> DataFrame:
    """The ``k`` best stored edges touching the first two titles."""
    return edge_ops.top_edges(read_table(spark, base, "cosine_edges"), titles or DEFAULT_SEEDS, k)


def basket_top_edges(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per basket, the ``k`` best stored edges touching its first two titles."""
    reqs = _requests(spark, base).select(F.col("basket_id").alias("request_id"), "titles")
    out = edge_ops.top_pairs_for_requests(read_table(spark, base, "cosine_edges"), reqs, k)
    return out.withColumnRenamed("request_id", "basket_id")


def seed_edges(spark: SparkSession, base: str, title: str = DEFAULT_SEED_TITLE) -> DataFrame:
    """All stored edges touching one title, bound as a literal."""
    return edge_ops.edges_touching(read_table(spark, base, "cosine_edges"), [title])


def seed_set_edges(spark: SparkSession, base: str, seeds: list[str] | None = None) -> DataFrame:
    """All stored edges touching any title of a seed set."""
    return edge_ops.edges_touching(read_table(spark, base, "cosine_edges"), seeds or DEFAULT_SEEDS)


def edge_endpoints(spark: SparkSession, base: str) -> DataFrame:
    """Stored edges unpivoted to one row per endpoint."""
    return edge_ops.unpivot(read_table(spark, base, "cosine_edges"))


def stored_neighbours(spark: SparkSession, base: str, title: str = DEFAULT_SEED_TITLE, k: int = 20) -> DataFrame:
    """The ``k`` best neighbours of a seed title from the stored pair table."""
    return edge_ops.neighbours_from_edges(read_table(spark, base, "cosine_edges"), title, k)


def title_search(spark: SparkSession, base: str, pattern: str = "the", page: int = 0) -> DataFrame:
    """One page of cards whose title matches ``pattern``."""
    return search.search_page(card_catalog(spark, base), pattern, page).select(
        "row", "id", "title", "poster", "tagline", "next_page", "prev_page"
    )


def title_search_sample(spark: SparkSession, base: str, pattern: str = "the", n: int = 10) -> DataFrame:
    """Up to ``n`` cards whose title matches ``pattern``, as a quick look."""
    return search.search_page(card_catalog(spark, base), pattern, 0, n).select("id", "title", "poster", "tagline")


def field_search(spark: SparkSession, base: str, pattern: str = "harbor", page: int = 0) -> DataFrame:
    """One page of documents matching ``pattern`` in any text field."""
    return search.search_fields(read_table(spark, base, "movie_docs"), pattern, page)


def search_status(spark: SparkSession, base: str) -> DataFrame:
    """Classification of every logged search request."""
    reqs = read_table(spark, base, "searches").dropDuplicates(["query_id"])
    return search.classify_requests(reqs).select("query_id", "status", "page_used")


def _searches(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "searches").dropDuplicates(["query_id"])


def search_requests(spark: SparkSession, base: str) -> DataFrame:
    """A page of matching cards for every logged search request."""
    return search.search_requests(card_catalog(spark, base), _searches(spark, base))


def literal_search_requests(spark: SparkSession, base: str) -> DataFrame:
    """A page of cards for every logged search request, whose text is taken as it stands."""
    return search.search_literal_requests(card_catalog(spark, base), _searches(spark, base))


def field_search_requests(spark: SparkSession, base: str) -> DataFrame:
    """A page of documents for every logged search request, found by any of their text fields."""
    return search.search_field_requests(read_table(spark, base, "movie_docs"), _searches(spark, base))


def search_hits(spark: SparkSession, base: str) -> DataFrame:
    """How often each text was searched for, and how many cards it finds."""
    return search.hits_report(card_catalog(spark, base), read_table(spark, base, "searches"))
