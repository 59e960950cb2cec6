"""Landing raw click and game-server logs in partitioned Parquet.

The landed logs are catalog tables over partitioned folders.  The committer's
``_SUCCESS`` file marks a finished write.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.jsonpath import is_json_object, parsed_once, read_object
from adfunnel.functions.timefmt import local_time_of_seconds
from adfunnel.operators.shaping import with_readable_epochs
from adfunnel.sinks.catalog import open_table
from adfunnel.streaming.runner import run_batches


def click_time(value: Column, zone: str = "UTC") -> Column:
    """Wall-clock time of the epoch second in the first 10 characters of $.created_at, NULL when unreadable."""
    rec = read_object(value, ["created_at"])
    head = F.substring(rec["created_at"], 1, 10)
    secs = F.when(is_json_object(rec) & head.rlike(r"^-?\d+$"), head.try_cast("bigint"))
    return local_time_of_seconds(secs, zone)


def click_day(value: Column, zone: str = "UTC") -> Column:
    """The day of ``click_time`` as 'yyyy-MM-dd'."""
    return F.date_format(click_time(value, zone), "yyyy-MM-dd")


def click_rows(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    return messages.select(F.col("value").alias("info"), click_day(F.col("value"), zone).alias("dt"))


def event_rows(messages: DataFrame, zone: str = "UTC", shift_ms: int = 8 * 3600 * 1000) -> DataFrame:
    """``message`` with readable times, plus _accountid, _time, date and eventname of the raw value.

    ``_time`` and ``date`` use the epoch second of ``$._time`` without the shift.
    """
    rec = read_object(F.col("value"), ["_accountid", "_eventname", "_time"])
    df = with_readable_epochs(messages, shift_ms=shift_ms, zone=zone).select("message", "error", parsed_once(r=rec))
    head = F.substring(F.col("r")["_time"], 1, 10)
    secs = F.when(head.rlike(r"^-?\d+$"), head.try_cast("bigint"))
    time_text = F.date_format(local_time_of_seconds(secs, zone), "yyyy-MM-dd HH:mm:ss")
    ok = F.col("error").isNull()
    return df.select(
        "message",
        F.when(ok, F.col("r")["_accountid"]).alias("_accountid"),
        F.when(ok, time_text).alias("_time"),
        F.when(ok, F.substring(time_text, 1, 10)).alias("date"),
        F.when(ok, F.col("r")["_eventname"]).alias("eventname"),
        "error")


def land(stream: DataFrame, shape: Callable[[DataFrame], DataFrame], table: str, path: str, checkpoint: str,
         partition_by: list[str], *, continuous: bool = False):
    """Lands every micro-batch of ``shape(stream)`` in the catalog table ``table``, whose files are under ``path``.

    The table is partitioned by batch and then by ``partition_by``.  A batch replaces the partitions of its own number, so
    a replay leaves no copies, and enters only these with the catalog, however many the table has.
    """
    spark = stream.sparkSession
    open_table(spark, table, path, shape(stream).withColumn("batch_id", F.lit(0).cast("long")).schema, ["batch_id", *partition_by])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = shape(batch)
        ordered = rows.select(*(c for c in rows.columns if c not in partition_by), *partition_by).hint("rebalance", *partition_by)
        batch.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (batch_id = {batch_id}, {', '.join(partition_by)}) "
                               "SELECT * FROM {rows}", rows=ordered)

    return run_batches(stream, handle, checkpoint, continuous=continuous)
