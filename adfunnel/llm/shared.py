"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.workspace import new_run_dir


class SharedTables:
    """Parquet tables of one run.  Reading them doesn't depend on the executors that wrote them."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)
        self.made = 0

    def save(self, table: DataFrame) -> DataFrame:
        """Writes ``table`` and returns it as read from the shared folder."""
        self.made += 1
        path = f"{self.root}/{self.made}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def drop(self, saved: DataFrame) -> None:
        """Removes a table that this object wrote and nothing reads any more."""
        folder = {name.rsplit("/", 1)[0] for name in saved.inputFiles()}
        for path in folder:
            if path.rsplit("/", 1)[0].split(":", 1)[-1].lstrip("/") == self.root.split(":", 1)[-1].lstrip("/"):
                target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
