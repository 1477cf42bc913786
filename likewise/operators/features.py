"""From catalog rows to bags of tokens, term counts and the vocabulary.

Two token presets mirror the two catalog shapes:

* ``credits``: a catalog joined to credits, with JSON-text cells. Tokens are
  the first three usable keyword, cast and genre names plus the first
  director, cleaned by deleting spaces and lower-casing.
* ``flat``: documents that already hold string lists. Tokens are the first
  five usable genres, cast and directors, reduced to ASCII letters and digits.

All fields share one token space and repeats count (an actor who also directs
has a term count of 2). Term counts are computed inside each row from its own
token array, so building postings needs no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from likewise.functions.nested import (
    CAST_SCHEMA,
    CREW_SCHEMA,
    NAMED_SCHEMA,
    clean_alphanumeric,
    clean_spaces,
    first_director,
    leading_names,
    leading_strings,
    parse_json_array,
)
from likewise.operators.numbering import number_rows
from likewise.sources.schemas import FLAT_SCHEMA

def _empty() -> Column:
    return F.array().cast(T.ArrayType(T.StringType()))


def join_credits(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Attach credits to the catalog by movie id (inner join).

    Exact repeated rows count once. Both inputs hold copies only as whole-row
    repeats of the same id, so deduplicating on the id keeps the semantics of
    a whole-row distinct while hashing one column; the join then reuses that
    hash partitioning instead of shuffling again.
    """
    m = movies.select("id", "title", "keywords", "genres").dropDuplicates(["id"])
    c = (
        credits.select(
            F.col("movie_id").alias("id"),
            F.col("title").alias("credits_title"),
            "cast",
            "crew",
        )
        .where(F.col("id").isNotNull())
        .dropDuplicates(["id"])
    )
    return m.join(c, "id", "inner").select(
        "id", "title", "keywords", "genres", "credits_title", "cast", "crew"
    )


def parse_nested(joined: DataFrame) -> DataFrame:
    """Parse the cast, crew, keywords and genres JSON cells into typed arrays."""
    return joined.select(
        "id",
        "title",
        parse_json_array("cast", CAST_SCHEMA).alias("cast"),
        parse_json_array("crew", CREW_SCHEMA).alias("crew"),
        parse_json_array("keywords", NAMED_SCHEMA).alias("keywords"),
        parse_json_array("genres", NAMED_SCHEMA).alias("genres"),
    )


def directors(credits: DataFrame) -> DataFrame:
    """First exact ``Director`` of each distinct credited movie."""
    c = credits.select("movie_id", "crew").dropDuplicates(["movie_id"])
    return c.select(
        "movie_id", first_director(parse_json_array("crew", CREW_SCHEMA)).alias("director")
    )


def leading_name_lists(parsed: DataFrame, n: int = 3) -> DataFrame:
    """First ``n`` usable names of cast, keywords and genres per movie."""
    return parsed.select(
        "id",
        leading_names("cast", n).alias("cast_names"),
        leading_names("keywords", n).alias("keyword_names"),
        leading_names("genres", n).alias("genre_names"),
    )


def _cleaned(names: Column, clean) -> Column:
    return F.transform(names, clean)


def credits_tokens(
    parsed: DataFrame, per_field: int = 3, normalizer=clean_spaces
) -> DataFrame:
    """Bag of tokens per credited item: keywords, cast, director, genres.

    ``parsed`` is the output of :func:`parse_nested`. ``normalizer`` maps a
    name Column to a token Column; the default deletes spaces and lower-cases.
    """
    director = first_director("crew")
    director_list = F.when(director.isNull(), _empty()).otherwise(F.array(director))
    tokens = F.concat(
        _cleaned(leading_names("keywords", per_field), normalizer),
        _cleaned(leading_names("cast", per_field), normalizer),
        _cleaned(director_list, normalizer),
        _cleaned(leading_names("genres", per_field), normalizer),
    )
    return parsed.select(F.col("id").alias("item_id"), "title", tokens.alias("tokens"))


def conform(df: DataFrame, schema: T.StructType = FLAT_SCHEMA) -> DataFrame:
    """Keep exactly the declared columns, in order, cast to the declared types."""
    return df.to(schema)


def flat_tokens(
    docs: DataFrame, per_field: int = 5, normalizer=clean_alphanumeric
) -> DataFrame:
    """Bag of tokens per flat document: genres, cast, directors."""
    tokens = F.concat(
        _cleaned(leading_strings("genres", per_field), normalizer),
        _cleaned(leading_strings("cast", per_field), normalizer),
        _cleaned(leading_strings("directors", per_field), normalizer),
    )
    return docs.select(F.col("_id.$oid").alias("doc_id"), "title", tokens.alias("tokens"))


def term_count_map(tokens: Column) -> Column:
    """``map<token, count>`` of one token array, computed within the row."""
    distinct = F.array_distinct(tokens)
    counts = F.transform(distinct, lambda t: F.size(F.filter(tokens, lambda x: x == t)).cast("long"))
    return F.map_from_arrays(distinct, counts)


def postings(items: DataFrame, id_col: str = "item_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (item, token) with the token's count ``tf`` in that item.

    A narrow transformation: each row's term counts come from its own array.
    ``keep`` names extra item columns to carry along (for example ``title``).
    """
    distinct = F.array_distinct("tokens")
    entries = F.transform(
        distinct,
        lambda t: F.struct(
            t.alias("token"),
            F.size(F.filter("tokens", lambda x: x == t)).cast("long").alias("tf"),
        ),
    )
    return items.select(id_col, *keep, F.inline(entries))


def vocabulary(post: DataFrame) -> DataFrame:
    """Every token with its total count and the number of items containing it.

    Partial aggregation runs before the shuffle, so a token held by a third
    of all items still sends one row per map task.
    """
    return post.groupBy("token").agg(
        F.sum("tf").alias("term_count"), F.count(F.lit(1)).alias("doc_count")
    )


def vocabulary_capped(vocab: DataFrame, max_terms: int = 262144) -> DataFrame:
    """The ``max_terms`` most frequent tokens, numbered from 0.

    Order is term count descending, then token ascending. Tokens are numbered by range,
    so that no task holds more than its share of them, whatever the cap.
    """
    numbered = number_rows(vocab, F.col("term_count").desc(), F.col("token").asc())
    return numbered.where(F.col("number") <= max_terms).select(
        "token", (F.col("number") - 1).cast("int").alias("term_index"), "term_count"
    )


def item_norms(items: DataFrame) -> DataFrame:
    """Token count, distinct-term count and squared norm of each item's vector."""
    tf = term_count_map(F.col("tokens"))
    sq = F.aggregate(F.map_values(tf), F.lit(0).cast("long"), lambda acc, c: acc + c * c)
    return items.select(
        "item_id",
        F.size("tokens").cast("int").alias("n_tokens"),
        F.size(F.array_distinct("tokens")).cast("int").alias("n_terms"),
        sq.alias("sq_norm"),
    )


def row_index(df: DataFrame) -> DataFrame:
    """Add a unique 64-bit ``row_id``.

    Ids come from the position of each row within its input split; callers
    materialise the result once (see ``sources.tables.cut_lineage``) so every
    later read sees the same ids.
    """
    return df.withColumn("row_id", F.monotonically_increasing_id())
