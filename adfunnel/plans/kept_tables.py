"""Daily jobs that keep a table between runs.

Each job takes the folder of its table.  Naming the same folder again goes on from what earlier runs stored, and running
the same input again changes nothing.  Without a folder the job starts a new table in the workspace.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.timefmt import parse_wallclock
from adfunnel.operators import shaping
from adfunnel.operators.event_log import MESSAGE, common_events
from adfunnel.operators.profiles import current_properties, property_updates
from adfunnel.operators.registry import KEY, usable_key
from adfunnel.operators.tracking import import_track_events
from adfunnel.plans.match_reports import usable
from adfunnel.sinks.keyed import append_only_new
from adfunnel.sinks.registry_store import install_rows
from adfunnel.sources.tables import load
from adfunnel.workspace import new_run_dir

ONE_MESSAGE = ["kafka_partition", "kafka_offset"]


def registry_daily_job(spark: SparkSession, tables_dir: str, registry_dir: str | None = None) -> DataFrame:
    """The activation registry after a run for each day of arrivals, with the day on which a device was stored.

    A day's run stores the devices that the registry lacks, with their earliest install of that day.  A device is thus
    stored on the first day it arrives, so all days that are due are worked out in one pass.
    """
    path = registry_dir or f"{new_run_dir(spark, 'registry_daily')}/devices"
    known = load(spark, tables_dir, "install_registry")
    first = F.min(F.struct(F.to_date("kafka_time").alias("day"), F.col("last_active_time").alias("time")))
    devices = install_rows(usable(spark, tables_dir)).where(usable_key()).groupBy(*KEY).agg(first.alias("first"))
    new = devices.join(known.select(*KEY), KEY, "left_anti").select(
        *KEY, F.col("first.time").alias("first_time_active_time"), F.col("first.day").alias("stored_on"))
    append_only_new(spark, path, new, KEY)
    stored = spark.read.schema(new.schema).parquet(path)
    return known.select(*KEY, parse_wallclock(F.col("last_active_time")).alias("first_time_active_time"),
                        F.lit(None).cast("date").alias("stored_on")).union(stored)


def event_log_job(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """The events of game SDKs, game servers and the tracking SDK in one log, partitioned by day.

    Messages that can't be reshaped go to the folder ``rejected`` beside the log, with their source and the reason.
    """
    root = log_dir or new_run_dir(spark, "event_log")

    def once(name: str) -> DataFrame:
        return load(spark, tables_dir, name).dropDuplicates(ONE_MESSAGE)

    server = shaping.conform_epoch_events(once("epoch_event_log"), zone_ms=0).withColumn("game_code", F.lit("sxg"))
    events = reduce(DataFrame.union, [
        common_events("sdk", shaping.conform_sdk_events(once("sdk_event_log"))),
        common_events("server", server),
        common_events("tracking", import_track_events(once("tracking_envelopes")))])
    accepted = events.where("error IS NULL").drop("error")
    append_only_new(spark, f"{root}/events", accepted, MESSAGE, partition_by=["stat_day"])
    append_only_new(spark, f"{root}/rejected", events.where("error IS NOT NULL").select(*MESSAGE, F.col("error").alias("reason")),
                    MESSAGE)
    return spark.read.schema(accepted.schema).parquet(f"{root}/events").select(*accepted.columns)


def user_profile_job(spark: SparkSession, tables_dir: str, profile_dir: str | None = None) -> DataFrame:
    """The current properties of every account.

    The kept table holds the typed updates, because one that arrives late can change what later updates add up to.
    """
    path = profile_dir or f"{new_run_dir(spark, 'user_profiles')}/updates"
    updates = property_updates(load(spark, tables_dir, "user_updates").dropDuplicates(ONE_MESSAGE))
    append_only_new(spark, path, updates, ["account_id", "property", "at"])
    return current_properties(spark.read.schema(updates.schema).parquet(path))
