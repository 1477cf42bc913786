"""File formats the catalog and pair tables travel in: JSON lines, CSV, text.

Options are chosen so a write followed by a read gives back the same rows:
nulls stay distinct from empty strings, spaces are not trimmed, quotes are
doubled, and cells may span lines. Serving tables are Parquet folders;
loads append, upserts write a new folder, and truncation rewrites the
folder with no rows but the same schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# On read, an unquoted empty field comes back as the parser's null marker and a
# quoted one as the empty value. A marker no cell text contains keeps the two apart.
_READ_NULL_MARKER = "\u0000null\u0000"


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line, nulls written as JSON null, replacing ``path``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines with a declared schema; nothing is inferred."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def read_json_arrays(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Rows of JSON files that each hold one array of objects, over any number of lines.

    A file can't be split, so each is one task; exports should come as many files. Files may lie in subfolders.
    An empty array gives no rows.
    """
    return spark.read.schema(schema).options(multiLine="true", recursiveFileLookup="true", mode="FAILFAST").json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header, quoted where needed, replacing ``path``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Quoted CSV with a header and cells spanning lines, with a declared schema.

    An unquoted empty field reads as null and a quoted one as ``''``. Files
    with multi-line cells cannot be split, so each file is one task; large
    exports should come as many files, each with the header, in any subfolders.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("nullValue", _READ_NULL_MARKER)
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("recursiveFileLookup", "true")
        .csv(path)
    )


def write_lines(df: DataFrame, path: str) -> None:
    """One value per line, no header; a value with a line break fails the job."""
    col = df.columns[0]
    safe = F.when(
        F.col(col).rlike("[\\r\\n]"),
        F.raise_error(F.concat(F.lit("line break in a value of "), F.lit(col))),
    ).otherwise(F.col(col))
    df.select(safe.cast("string").alias("value")).write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text folder back, one row per line, in column ``value``."""
    return spark.read.text(path)


def append(df: DataFrame, table: str) -> int:
    """Append ``df`` to the Parquet table at ``table`` and return its new row count."""
    df.write.mode("append").parquet(table)
    return read_loaded(df.sparkSession, table, df.schema).count()


def read_loaded(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows of a Parquet table that batch loads append to and streams add folders to."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(table)


def truncate(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Replace the table's contents with no rows, keeping the schema."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def upsert(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``old`` whose key is absent from ``new``, plus every row of ``new``.

    Write the result to a new location: overwriting an input while it is
    being read would lose rows.
    """
    new_keys = new.select(*keys).distinct()
    cond = [old[k].eqNullSafe(new_keys[k]) for k in keys]
    return old.join(new_keys, cond, "left_anti").unionByName(new)
