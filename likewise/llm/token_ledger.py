"""Token totals by source, language and tokenizer, maintained by signed changes.

Counts come in batches. Against what the ledger holds, each row is an insert, a revised count
or a delete, and is stored as signed rows: what it takes back and what it adds. Each batch
also stores the sums of its signed rows, so totals only add up a few small tables. A batch
has folders of its own, which a repeated commit replaces, so committing twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ("source", "lang", "tokenizer")
ROWS = "doc_id bigint, source string, lang string, tokenizer string, tokens bigint, docs bigint, batch bigint"
SUMS = "source string, lang string, tokenizer string, tokens bigint, docs bigint, batch bigint"


class Ledger:
    """A ledger in ``folder``, which must be shared between all machines. One writer commits at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def _read(self, part: str, schema: str) -> DataFrame:
        """All batches written so far; none if there are none yet."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{part}")
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{part}")

    def commit(self, batch: int, counts: DataFrame) -> None:
        """Take in ``doc_id, source, lang, tokenizer, tokens``; null ``tokens`` delete a document's count.

        A document has one count for each tokenizer. Rows that repeat one within a batch count once, with the largest
        number; those without an id are left out. Null keys are a group of their own. To repair an old batch,
        commit it and all later ones again, in order.
        """
        given = counts.where("doc_id is not null").groupBy("doc_id", "tokenizer").agg(F.max(F.struct("tokens", "source", "lang")).alias("new"))
        named = given.select(F.col("doc_id").alias("id"), F.col("tokenizer").alias("by"))
        # Only what earlier batches say about the documents named is summed.
        earlier = self._read("rows", ROWS).where(F.col("batch") < batch)
        earlier = earlier.join(named, (F.col("doc_id") == F.col("id")) & F.col("tokenizer").eqNullSafe(F.col("by")), "left_semi")
        back = earlier.groupBy("doc_id", *KEYS).agg(F.sum("tokens").alias("tokens"), F.sum("docs").alias("docs")).where("docs != 0")
        signed = given.where("new.tokens is not null").select("doc_id", "new.source", "new.lang", "tokenizer", "new.tokens", F.lit(1).cast("bigint").alias("docs")).unionByName(
            back.select("doc_id", *KEYS, (-F.col("tokens")).alias("tokens"), (-F.col("docs")).alias("docs"))
        )
        rows = f"{self.folder}/rows/batch={batch}"
        signed.write.mode("overwrite").parquet(rows)
        sums = self.spark.read.parquet(rows).groupBy(*KEYS).agg(F.sum("tokens").alias("tokens"), F.sum("docs").alias("docs"))
        sums.write.mode("overwrite").parquet(f"{self.folder}/sums/batch={batch}")

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, docs, tokens`` over all batches, without groups that have no documents left."""
        return self._read("sums", SUMS).groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs != 0")
