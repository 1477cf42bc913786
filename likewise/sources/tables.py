"""Reading input tables and choosing where a job may write.

Tables are Parquet folders or files named ``<base>/<name>.parquet``. Writes
go to the shared folder the cluster names in ``spark.checkpoint.dir``, never
to a machine-local temporary folder, because any executor may run any task
and executors can be lost at any time.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from likewise.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base``; declared tables are checked by name and type."""
    df = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
    schema = SCHEMAS.get(name)
    if schema is not None:
        # Reorder and cast by name; a missing nullable column reads as null.
        df = df.to(schema)
    return df


def _checkpoint_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    if spark.sparkContext.master.startswith("local"):
        # Single-machine session: every task runs in this process, so a fresh
        # local folder is shared by construction.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="likewise-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder every executor can reach; "
        "jobs write their tables and cut lineage there"
    )


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint root for one job run."""
    return f"{_checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def lasting_folder(spark: SparkSession, name: str) -> str:
    """The folder ``name`` that all runs share, for tables that outlive the run."""
    root = spark.conf.get("spark.checkpoint.dir", None) or _checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}"


def write_once(df: DataFrame) -> DataFrame:
    """The rows as a Parquet table in the shared folder, for results that several steps read."""
    path = shared_folder(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Later stages read the written copy, so a lost executor re-reads it instead
    of recomputing the whole lineage, and non-deterministic columns keep the
    values they were written with.
    """
    _checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
