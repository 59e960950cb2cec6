"""The activation registry as an append-only Parquet table in buckets of devices."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.operators.registry import INSTALL_EVENT, KEY, REGISTRY_COLUMNS, first_activation, registry_entries
from adfunnel.workspace import path_exists

#: Folders that devices are dealt into.  A lookup of a few devices reads the folders of these alone.
BUCKETS = 64
STORED = "game_code string, distinct_id string, last_active_time string, jsonstr string, bucket int"


def device_bucket(buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("int")


class ActivationRegistry:
    """Stored first activations; rows are only ever added, never changed.

    ``known`` are rows kept elsewhere: a table, which is read in place and in full, or another registry.
    """

    def __init__(self, spark: SparkSession, path: str, known: DataFrame | ActivationRegistry | None = None):
        self.spark, self.path, self.known = spark, path.rstrip("/"), known

    def _append(self, rows: DataFrame) -> None:
        (rows.select(*REGISTRY_COLUMNS, device_bucket().alias("bucket")).repartition("bucket")
         .write.mode("append").partitionBy("bucket").parquet(self.path))

    def seed(self, rows: DataFrame) -> None:
        """Copies the rows that the registry starts from into its buckets, unless it was started before."""
        if not path_exists(self.spark, self.path):
            self._append(rows)

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """All stored rows, or those of some buckets."""
        parts = []
        if self.known is not None:
            parts.append(self.known.read(buckets) if isinstance(self.known, ActivationRegistry) else self.known)
        if path_exists(self.spark, self.path):
            stored = self.spark.read.schema(STORED).parquet(self.path)
            parts.append(stored if buckets is None else stored.where(F.col("bucket").isin(buckets)))
        empty = self.spark.createDataFrame([], STORED)
        return reduce(DataFrame.union, (rows.select(*REGISTRY_COLUMNS) for rows in parts or [empty]))

    def lookup(self, devices: DataFrame) -> DataFrame:
        """The stored rows that may belong to ``devices``: those of their buckets."""
        return self.read([r[0] for r in devices.select(device_bucket()).distinct().collect()])

    def resolve(self, installs: DataFrame, stage_dir: str) -> DataFrame:
        """First activation of every install key, then store the keys seen for the first time.

        The answer is written before the registry changes, so it reflects the
        registry as it stood when the installs arrived.
        """
        answer_path = f"{stage_dir.rstrip('/')}/first_activation-{uuid.uuid4().hex[:8]}"
        # Without buckets of its own there is nothing to narrow down.
        stored = self.lookup(installs) if path_exists(self.spark, self.path) or isinstance(self.known, ActivationRegistry) else self.read()
        first_activation(installs, stored).write.mode("errorifexists").parquet(answer_path)
        answer = self.spark.read.parquet(answer_path)
        # Entries are keys the registry lacked when the answer was taken, so a
        # plain append stores each once; a rerun sees them stored and adds none.
        self._append(registry_entries(answer))
        return answer


def install_rows(matches: DataFrame) -> DataFrame:
    return matches.filter(matches["last_active_event"] == INSTALL_EVENT)
