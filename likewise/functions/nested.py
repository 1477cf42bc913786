"""Expressions over the JSON-text cells of a catalog and the lists they hold.

Catalog exports keep cast, crew, keywords and genres as JSON text. These
helpers parse them with declared schemas and reduce them to lists of names
without leaving the JVM: no Python UDF is involved, so whole-stage codegen
and the optimizer see every step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CAST_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("cast_id", T.IntegerType()),
            T.StructField("character", T.StringType()),
            T.StructField("credit_id", T.StringType()),
            T.StructField("gender", T.IntegerType()),
            T.StructField("id", T.IntegerType()),
            T.StructField("name", T.StringType()),
            T.StructField("order", T.IntegerType()),
        ]
    )
)

CREW_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("credit_id", T.StringType()),
            T.StructField("department", T.StringType()),
            T.StructField("gender", T.IntegerType()),
            T.StructField("id", T.IntegerType()),
            T.StructField("job", T.StringType()),
            T.StructField("name", T.StringType()),
        ]
    )
)

# keywords and genres share one shape: [{"id": int, "name": string}]
NAMED_SCHEMA = T.ArrayType(
    T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
)

def _empty_strings() -> Column:
    return F.array().cast(T.ArrayType(T.StringType()))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json_array(text: Column | str, schema: T.ArrayType) -> Column:
    """Parse JSON text into an array of structs.

    Null, empty, malformed or truncated text gives null, and so does text with
    single quotes or with anything after its end; a lone object gives a
    one-element array; missing fields and fields of the wrong type are null.
    Permissive parsing means a bad cell never fails the job.
    """
    cell = _col(text)
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    fields = schema.elementType.fields
    # As a variant, a text field keeps its JSON type, so that numbers don't turn into text.
    is_text = {f.name: isinstance(f.dataType, T.StringType) for f in fields}
    loose = T.ArrayType(T.StructType([T.StructField(f.name, T.VariantType() if is_text[f.name] else f.dataType) for f in fields]))

    def strict(entry: Column, name: str) -> Column:
        value = entry[name]
        if not is_text[name]:
            return value.alias(name)
        return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string")).alias(name)

    entries = F.transform(F.from_json(cell, loose, options), lambda e: F.when(e.isNotNull(), F.struct(*(strict(e, f.name) for f in fields))))
    # The parser stops at the end of a value; inside an object, what follows makes the object malformed.
    whole = F.from_json(F.concat(F.lit('{"v":'), cell, F.lit("}")), "v variant", options)["v"]
    return F.when(whole.isNotNull(), entries)


def first_director(crew: Column | str, job: str = "Director") -> Column:
    """Name of the first crew entry whose job equals ``job`` exactly, else null.

    Only the first matching entry is consulted, so a null name there gives
    null even when a later entry has the same job.
    """
    hits = F.filter(_col(crew), lambda e: e["job"] == F.lit(job))
    return F.get(hits, 0)["name"]


def leading_strings(values: Column | str, n: int) -> Column:
    """First ``n`` elements that are neither null nor ``''``, in list order.

    A null list gives an empty array, never null.
    """
    kept = F.filter(_col(values), lambda x: x.isNotNull() & (x != F.lit("")))
    return F.coalesce(F.slice(kept, 1, n), _empty_strings())


def leading_names(entries: Column | str, n: int) -> Column:
    """First ``n`` usable ``name`` fields of an array of structs, by list position."""
    return leading_strings(F.transform(_col(entries), lambda e: e["name"]), n)


def clean_spaces(name: Column) -> Column:
    """Delete every U+0020 space, then lower-case (full Unicode mapping)."""
    return F.lower(F.translate(name, " ", ""))


def clean_alphanumeric(name: Column) -> Column:
    """Keep only ASCII letters and digits, then lower-case; may give ``''``."""
    return F.lower(F.regexp_replace(name, "[^A-Za-z0-9]", ""))
