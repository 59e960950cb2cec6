"""Batch and streaming access to the Parquet tables a job is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` as a batch DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, *, bytes_per_batch: int | None = None) -> DataFrame:
    """A table of ``tables_dir`` read as a stream, oldest files first.

    A table is one file or a folder of part files.  ``bytes_per_batch`` bounds a micro-batch, which has one file at least.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(load(spark, tables_dir, name).schema)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory():
        path = tables_dir.rstrip("/")
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(path)
