"""Parquet tables partitioned by day, of which a run replaces whole days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class DayTable:
    """A table partitioned by ``stat_day``.  Running a day again gives the same table, and other days stay as they are."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def replace_day(self, rows: DataFrame, day) -> None:
        """Makes ``rows`` the whole content of ``day``, also if there are none."""
        rows.drop("stat_day").write.mode("overwrite").parquet(f"{self.path}/stat_day={day}")

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path).select(*self.schema.names)
