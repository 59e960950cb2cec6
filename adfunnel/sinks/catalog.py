"""Catalog tables over folders, for jobs that go on from an earlier run."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adfunnel.workspace import path_exists


def table_of_run(kind: str, run_dir: str) -> str:
    """A table name that belongs to one run folder."""
    return f"{kind}_{zlib.crc32(run_dir.encode()):08x}"


def open_table(spark: SparkSession, table: str, path: str, schema: StructType, partition_by: Sequence[str], *,
               buckets: tuple[int, str] | None = None) -> None:
    """Makes sure that the catalog has ``table`` over the Parquet files in ``path``.

    Partition columns come last.  Partitions that a session with another catalog has written are entered once.
    """
    if spark.catalog.tableExists(table):
        return
    started = path_exists(spark, path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    clustered = f"CLUSTERED BY ({buckets[1]}) INTO {buckets[0]} BUCKETS " if buckets else ""
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet OPTIONS (compression 'snappy') "
              f"PARTITIONED BY ({', '.join(partition_by)}) {clustered}LOCATION '{path}'")
    if started:
        spark.catalog.recoverPartitions(table)


def replace_partitions(rows: DataFrame, table: str) -> None:
    """Replaces the partitions of a catalog table that ``rows`` has; the others stay as they are."""
    conf, mode = rows.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(mode)
    conf.set(mode, "dynamic")  # inserts into a table take this from the session alone
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        conf.set(mode, before)
