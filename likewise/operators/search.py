"""Regular-expression search over card titles and document fields, with paging.

Patterns are unanchored and case-insensitive with simple Unicode case
folding; ``''`` matches everything. Invalid patterns and negative pages are
classified, never raised.

Batch search answers a whole table of requests. Requests are reduced to
distinct patterns first (popular queries repeat heavily), and matching runs
once per distinct pattern:

* Most patterns can only match texts that hold certain words or parts of words,
  even with wildcards between them. One inverted index over the trigrams of all
  searched texts finds what holds the rarest trigram that a pattern requires, and
  only that is checked with the regular expression.
* A pattern without such text, like ``''`` or ``^a``, is checked against every
  text. These patterns are few and travel in lists.

All matches are numbered in order of pattern and key by ranges, so no pattern's
matches gather in one task, whatever the keys look like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from likewise.functions.text import is_valid_regex, matches
from likewise.operators.numbering import number_rows
from likewise.sources.tables import write_once

PAGE_SIZE = 12
#: Patterns checked against every text in one go.
PATTERN_LIST = 256
_GRAM = 3


def classify_requests(requests: DataFrame) -> DataFrame:
    """``status`` (``ok``, ``invalid_pattern``, ``negative_page``) and ``page_used``."""
    page_used = F.coalesce(F.col("page"), F.lit(0)).cast("int")
    status = (
        F.when(~is_valid_regex(F.col("query")), "invalid_pattern")
        .when(page_used < 0, "negative_page")
        .otherwise("ok")
    )
    return requests.withColumn("page_used", page_used).withColumn("status", status)


def _fold(text: Column) -> Column:
    # Upper of lower maps every character Java's simple folding equates with
    # an ASCII letter onto that letter, except the dotted capital I, which
    # comes back as itself (or as I plus a combining dot); both are mapped to
    # I here. Extra folds only add candidates, which the regex check removes.
    return F.translate(F.upper(F.lower(text)), "\u0130\u0307", "I")


def _trigrams(s: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(s, F.lit(f"(?s)(?=(.{{{_GRAM}}}))"), 1))


def required_trigrams(pattern: Column) -> Column:
    """Upper-case trigrams that every text matched by a valid ``pattern`` holds.

    Only plain ASCII text outside of groups and brackets counts, and not what a quantifier makes optional.
    Alternatives, flags and rarer escapes give an empty list, which requires nothing.
    """
    gap = "\n"
    text = F.regexp_replace(pattern, r"\\(?:[^A-Za-z0-9]|[bBdDwWsSAzZ])", gap)
    unclear = text.rlike(r"[\\|]|\(\?|&&|\[[^\]]*\[")
    steps = [
        r"\[\^?\]?[^\]]*\]",  # one of several characters
        *[r"\([^()]*\)"] * 3,  # groups, from the inside
        r"(?s).(?:[*?]|\{[^}]*\})[+?]?",  # what may be missing, or come a number of times
        r"\+[+?]?",
        r"[.^$]|[^ -~]+",
    ]
    for step in steps:
        text = F.regexp_replace(text, step, gap)
    pieces = F.split(text, gap)
    grams = F.array_distinct(F.flatten(F.transform(pieces, lambda p: _trigrams(F.upper(p)))))
    return F.when(unclear | text.contains("("), F.array().cast("array<string>")).otherwise(grams)


def match_texts(texts: DataFrame, patterns: DataFrame, key: str) -> DataFrame:
    """Distinct ``(pattern, key)`` where some text of ``key`` matches ``pattern``.

    ``texts`` has a row for each ``key`` with all its searchable ``texts`` in a list, which may hold nulls;
    ``patterns`` has distinct valid ``pattern`` values.
    """
    texts = write_once(texts.select(key, "texts"))
    asked = write_once(patterns.select("pattern", required_trigrams(F.col("pattern")).alias("grams")))
    grams = asked.select("pattern", F.explode("grams").alias("gram"))
    # Of the index, only what is asked for is written.
    all_grams = texts.select(key, F.explode(F.array_distinct(F.flatten(F.transform(F.filter("texts", lambda t: t.isNotNull()), lambda t: _trigrams(_fold(t)))))).alias("gram"))
    index = write_once(all_grams.join(grams.select("gram").distinct(), "gram", "left_semi"))
    held = index.groupBy("gram").count()
    rarest = grams.join(held, "gram", "left").groupBy("pattern").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "gram"))["gram"].alias("gram"))
    likely = rarest.join(index, "gram").select("pattern", key)
    found = likely.join(texts, key).where(F.exists("texts", lambda t: matches(t, F.col("pattern")))).select("pattern", key)

    rest = asked.where(F.size("grams") == 0).select("pattern")
    lists = rest.count() // PATTERN_LIST + 1
    listed = rest.groupBy(F.pmod(F.xxhash64("pattern"), F.lit(lists)).alias("list")).agg(F.collect_list("pattern").alias("patterns"))
    each = texts.withColumn("list", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(lists - 1).cast("bigint")))).join(listed, "list")
    hits = F.filter("patterns", lambda p: F.exists("texts", lambda t: matches(t, p)))
    return found.unionByName(each.select(F.explode(hits).alias("pattern"), key))


def page_rows(hits: DataFrame, pages: DataFrame, key: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Rows of the requested pages: ``pattern, page, row, key, next_page, prev_page``.

    ``hits`` has distinct ``pattern`` and ``key`` of any sortable type, null first; ``pages`` has distinct
    ``pattern, page`` with ``page >= 0``.
    """
    numbered = number_rows(write_once(hits), F.col("pattern"), F.col(key), name="_number")
    sizes = numbered.groupBy("pattern").agg(F.min("_number").alias("_first"), F.count("*").alias("_size"))
    # What a page shows is known from the pattern's first number alone, so pages meet their rows by number.
    start = F.col("_first") + F.col("page").cast("bigint") * page_size
    wanted = pages.join(sizes, "pattern").where(F.col("page").cast("bigint") * page_size < F.col("_size"))
    more = (F.col("page").cast("bigint") + 1) * page_size < F.col("_size")
    slots = wanted.select(
        "page",
        F.posexplode(F.sequence(start, F.least(start + page_size, F.col("_first") + F.col("_size")) - 1)).alias("_row", "_number"),
        F.when(more, F.col("page") + 1).otherwise(F.lit(-1)).cast("int").alias("next_page"),
    )
    return slots.join(numbered, "_number").select(
        "pattern", "page", (F.col("_row") + 1).alias("row"), key, "next_page", (F.col("page") - 1).cast("int").alias("prev_page")
    )


def _answered(requests: DataFrame, texts: DataFrame, key: str, page_size: int) -> DataFrame:
    """``query_id`` with the rows of its page, for requests that have a pattern and a page."""
    # Written once: distinct patterns, distinct pages and the final join all reuse it.
    ok = write_once(
        classify_requests(requests)
        .where(F.col("status") == "ok")
        .select("query_id", F.col("query").alias("pattern"), F.col("page_used").alias("page"))
    )
    hits = match_texts(texts, ok.select("pattern").distinct(), key)
    rows = page_rows(hits, ok.select("pattern", "page").distinct(), key, page_size)
    return ok.join(rows, ["pattern", "page"]).select("query_id", "row", key, "next_page", "prev_page")


def search_requests(cards: DataFrame, requests: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Answer every valid search request over card titles.

    ``requests`` has ``query_id, query, page``. Columns: ``query_id, row, id,
    title, poster, tagline, next_page, prev_page``.
    """
    rows = _answered(requests, cards.select("id", F.array("title").alias("texts")), "id", page_size)
    return rows.join(cards, "id").select("query_id", "row", "id", "title", "poster", "tagline", "next_page", "prev_page")


def literal(text: Column) -> Column:
    """A pattern that matches ``text`` as it stands."""
    return F.regexp_replace(text, r"([\\^$.|?*+()\[\]{}])", r"\\$1")


def search_literal_requests(cards: DataFrame, requests: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """As :func:`search_requests`, but no character of a request has a special meaning, and no text is invalid."""
    return search_requests(cards, requests.withColumn("query", literal(F.col("query"))), page_size)


def field_texts(docs: DataFrame) -> DataFrame:
    """``_id, texts``: title, plot, and each name and genre of the documents."""
    lists = [F.coalesce(F.col(c), F.array().cast("array<string>")) for c in ("cast", "genres", "directors")]
    return docs.select("_id", F.concat(F.array("title", "plot"), *lists).alias("texts"))


def search_field_requests(docs: DataFrame, requests: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Answer every valid search request over all text fields of the documents, in order of their ids.

    Each list element is a text of its own, so anchors apply to it. Columns: ``query_id, row, doc_id, title,
    poster, next_page, prev_page``.
    """
    # The whole _id is the key, as the text in it may be null.
    rows = _answered(requests, field_texts(docs), "_id", page_size).join(docs.select("_id", "title", "poster"), "_id")
    return rows.select("query_id", "row", F.col("_id.$oid").alias("doc_id"), "title", "poster", "next_page", "prev_page")


def hits_report(cards: DataFrame, requests: DataFrame) -> DataFrame:
    """``query, requests, matches``: how often each text was asked for, and how many cards it finds.

    ``matches`` is null for texts that are no valid pattern.
    """
    asked = write_once(requests.groupBy("query").agg(F.count_distinct("query_id").alias("requests")))
    valid = asked.where(is_valid_regex(F.col("query"))).select(F.col("query").alias("pattern"))
    found = match_texts(cards.select("id", F.array("title").alias("texts")), valid, "id").groupBy("pattern").agg(F.count("*").alias("n"))
    counted = asked.join(found.withColumnRenamed("pattern", "query"), "query", "left")
    return counted.select("query", "requests", F.when(is_valid_regex(F.col("query")), F.coalesce("n", F.lit(0))).alias("matches"))


def _single_page(matched: DataFrame, key: str, valid: bool, page: int, page_size: int) -> DataFrame:
    """Page ``page`` of ``matched`` ordered by ``key``, with one look-ahead row.

    The offset and limit stay a top-k, so no task holds more than
    ``(page + 1) * page_size + 1`` rows per input partition.
    """
    if page < 0 or not valid:
        matched = matched.limit(0)
    window = matched.orderBy(key).offset(max(page, 0) * page_size).limit(page_size + 1)
    numbered = window.withColumn("row", F.row_number().over(Window.orderBy(key)).cast("int"))
    more = F.max("row").over(Window.partitionBy(F.lit(1))) > page_size
    return (
        numbered.withColumn("_more", more)
        .where(F.col("row") <= page_size)
        .select(
            "row",
            *matched.columns,
            F.when(F.col("_more"), F.lit(page + 1)).otherwise(F.lit(-1)).cast("int").alias("next_page"),
            F.lit(page - 1).cast("int").alias("prev_page"),
        )
    )


def _valid(spark, pattern: str) -> bool:
    return bool(spark.range(1).select(is_valid_regex(F.lit(pattern)).alias("ok")).first()["ok"])


def search_page(cards: DataFrame, pattern: str, page: int = 0, page_size: int = PAGE_SIZE) -> DataFrame:
    """One page of cards whose title matches ``pattern``, ordered by id."""
    ok = _valid(cards.sparkSession, pattern)
    hit = matches(F.col("title"), F.lit(pattern)) if ok else F.lit(False)
    return _single_page(cards.where(hit), "id", ok, page, page_size)


def search_fields(docs: DataFrame, pattern: str, page: int = 0, page_size: int = PAGE_SIZE) -> DataFrame:
    """One page of documents matching ``pattern`` in title, plot or any list element.

    Each list element is matched on its own, so anchors apply per element.
    """
    ok = _valid(docs.sparkSession, pattern)
    p = F.lit(pattern)

    def any_of(arr: str) -> Column:
        return F.coalesce(F.exists(F.col(arr), lambda x: matches(x, p)), F.lit(False))

    hit = (
        matches(F.col("title"), p) | matches(F.col("plot"), p) | any_of("cast") | any_of("genres") | any_of("directors")
        if ok
        else F.lit(False)
    )
    d = docs.where(hit).select(F.col("_id.$oid").alias("doc_id"), "title", "poster")
    return _single_page(d, "doc_id", ok, page, page_size)
