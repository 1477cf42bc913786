"""Declared schemas of the catalog, credits, documents, pair and request tables.

Readers use these instead of inferring types, so a scan never runs an extra
inference job and a malformed file cannot silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("runtime", T.IntegerType()),
        T.StructField("budget", T.LongType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("tagline", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("keywords", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

# The reconciled catalog: a movie with its poster.
ENRICHED_SCHEMA = T.StructType([*MOVIES_SCHEMA.fields, T.StructField("poster", T.StringType())])

CREDITS_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("cast", T.StringType()),
        T.StructField("crew", T.StringType()),
    ]
)

# The flat document shape: Extended-JSON object id, string lists, poster.
FLAT_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StructType([T.StructField("$oid", T.StringType())])),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("plot", T.StringType()),
        T.StructField("cast", T.ArrayType(T.StringType())),
        T.StructField("directors", T.ArrayType(T.StringType())),
    ]
)

MOVIE_DOCS_SCHEMA = T.StructType(
    FLAT_SCHEMA.fields
    + [
        T.StructField("poster", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField(
            "imdb",
            T.StructType(
                [T.StructField("rating", T.DoubleType()), T.StructField("votes", T.LongType())]
            ),
        ),
    ]
)

EDGES_SCHEMA = T.StructType(
    [
        T.StructField("title_i", T.StringType()),
        T.StructField("title_j", T.StringType()),
        T.StructField("cosine_similarity", T.DoubleType()),
    ]
)

BASKETS_SCHEMA = T.StructType(
    [
        T.StructField("basket_id", T.LongType()),
        T.StructField("route", T.StringType()),
        T.StructField("titles", T.ArrayType(T.StringType())),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SEARCHES_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "movies": MOVIES_SCHEMA,
    "credits": CREDITS_SCHEMA,
    "movie_docs": MOVIE_DOCS_SCHEMA,
    "cosine_edges": EDGES_SCHEMA,
    "edge_refresh": EDGES_SCHEMA,
    "baskets": BASKETS_SCHEMA,
    "searches": SEARCHES_SCHEMA,
}
