"""End-to-end jobs over a folder of input tables.

Every job here takes ``(spark, base)`` where ``base`` is a folder holding the
input tables as ``<name>.parquet``, and returns a DataFrame. Jobs that publish
tables write them under the shared folder named by ``spark.checkpoint.dir``.
"""
