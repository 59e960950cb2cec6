"""Writing records to an output topic."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_to_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Sends every ``value`` as a raw message (needs the Kafka connector on the classpath)."""
    records.select("value").write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def publish_to_folder(records: DataFrame, path: str) -> None:
    """Writes every ``value``, which must not hold a line break, as a line of text files."""
    records.select("value").write.text(path)
