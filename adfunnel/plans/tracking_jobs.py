"""Jobs over tracking envelopes and click callbacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.codes import code_of
from adfunnel.functions.jsonpath import read_fields
from adfunnel.functions.useragent import device_signature, ios_version
from adfunnel.operators import tracking as tr
from adfunnel.sinks.topic import publish_to_folder
from adfunnel.sources.messages import ingest_raw
from adfunnel.sources.tables import load
from adfunnel.workspace import new_run_dir

APP_ID = "5d1c0f7e9ab34c21a8e6f0b2c7d94e13"
ALLOWED_EVENTS = ("login", "register", "pay")


def _envelopes(spark, tables_dir) -> DataFrame:
    return ingest_raw(load(spark, tables_dir, "tracking_envelopes"))


def filter_tracking(spark: SparkSession, tables_dir: str, appid: str = APP_ID, events=ALLOWED_EVENTS):
    return tr.filter_tracking(_envelopes(spark, tables_dir), appid, events)


def flatten_tracking(spark: SparkSession, tables_dir: str, appid: str = APP_ID, game_code: str = "ro"):
    return tr.flatten_tracking(_envelopes(spark, tables_dir), appid, game_code).select(*tr.EVENT_FIELDS)


def import_track_events(spark: SparkSession, tables_dir: str):
    return tr.import_track_events(_envelopes(spark, tables_dir))


def publish_records(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """The messages that the output topic in ``topic_dir`` (a new one by default) got: a JSON record for each event."""
    topic = topic_dir or f"{new_run_dir(spark, 'publish_records')}/topic"
    rows = tr.flatten_tracking(_envelopes(spark, tables_dir), APP_ID, "ro")
    publish_to_folder(rows.select(tr.record_json(rows).alias("value")), topic)
    return spark.read.text(topic)


def _signatures(spark, tables_dir) -> DataFrame:
    log = ingest_raw(load(spark, tables_dir, "callback_log"))
    ua = read_fields(F.col("value"), ["user_agent"])["user_agent"]
    return log.select("kafka_partition", "kafka_offset", ua.alias("ua")).withColumn("sig", device_signature(F.col("ua")))


def device_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _signatures(spark, tables_dir)


def ios_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _signatures(spark, tables_dir).select("kafka_partition", "kafka_offset", "sig",
                                                 ios_version(F.col("sig")).alias("ios_version"))


def assign_codes(spark: SparkSession, tables_dir: str, length: int = 6, seed: str = "0") -> DataFrame:
    registry = load(spark, tables_dir, "install_registry")
    return registry.select("game_code", "distinct_id",
                           code_of([F.col("game_code"), F.col("distinct_id")], length, seed).alias("code"))
