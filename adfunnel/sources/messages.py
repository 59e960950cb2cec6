"""Message-log sources: typed match records and raw text per message.

A message log (a Kafka topic, or a table of messages already read from one)
has the columns ``kafka_partition``, ``kafka_offset``, ``kafka_time`` and
``value``.  Decoding is kept apart from transport, so the same decoders run on
a batch table, a file stream, or ``readStream.format("kafka")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.jsonpath import is_json_object, parsed_once, read_object
from adfunnel.functions.timefmt import integer_text

# The fifteen top-level fields of a match record, in their published order.
MATCH_FIELDS = [
    "game_code", "distinct_id", "account_id", "account_infos", "ad_type", "ad_plat", "ad_time",
    "ad_properties", "last_active_time", "last_active_event", "device_properties",
    "last_event_properties", "state_properties", "monitor_id", "package_id",
]
INTEGER_FIELDS = ("ad_type", "monitor_id")
MESSAGE_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_time"]


def read_kafka(spark: SparkSession, servers: str, topic: str, *, starting: str = "earliest",
               starting_timestamp: int | None = None, stream: bool = True,
               fail_on_lost_offsets: bool = True) -> DataFrame:
    """Read a Kafka topic as a message log (needs the Kafka connector on the classpath).

    ``starting`` is "earliest", "latest" or a JSON of per-partition offsets;
    ``starting_timestamp`` (epoch ms) starts every partition at that time.
    Offsets that expired before they were read stop the job unless
    ``fail_on_lost_offsets`` is off.
    """
    reader = (spark.readStream if stream else spark.read).format("kafka") \
        .option("kafka.bootstrap.servers", servers).option("subscribe", topic) \
        .option("failOnDataLoss", str(fail_on_lost_offsets).lower())
    if starting_timestamp is not None:
        reader = reader.option("startingTimestamp", str(starting_timestamp))
    else:
        reader = reader.option("startingOffsets", starting)
    return reader.load().select(
        F.col("partition").cast("bigint").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("kafka_time"),
        F.col("value").cast("string").alias("value"),
    )


def ingest_raw(messages: DataFrame) -> DataFrame:
    """One UTF-8 text column per message, stored bytes unchanged."""
    value = messages["value"]
    if messages.schema["value"].dataType.typeName() == "binary":
        value = value.cast("string")
    return messages.select(*MESSAGE_COLUMNS, value.alias("value"))


def ingest_json(messages: DataFrame, *, keep_value: bool = False) -> DataFrame:
    """Typed match records; a value that is not a JSON object gives NULL fields and corrupt=true.

    Payload objects come back as their JSON text; ``ad_type`` and
    ``monitor_id`` accept integers and quoted integers only.
    """
    rec = read_object(F.col("value"), MATCH_FIELDS)
    extra = ["value"] if keep_value else []
    parsed = messages.select(*MESSAGE_COLUMNS, *extra, parsed_once(r=rec))
    ok = is_json_object(F.col("r"))
    cols = []
    for name in MATCH_FIELDS:
        c = F.when(ok, F.col("r")[name])
        if name in INTEGER_FIELDS:
            c = integer_text(c)
        cols.append(c.alias(name))
    return parsed.select(*MESSAGE_COLUMNS, *cols, (~ok).alias("corrupt"), *extra)
