"""Tracking-SDK envelopes: filter one app, flatten its first event, import all apps.

An envelope is ``{"appid", "client_ip", "data_object": {"#app_id", "data": [event, …]},
"data_source", "receive_time"}``; ``data_object`` sometimes arrives as the
same object encoded in a JSON string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions import jsonobject as jo

IDS = ["kafka_partition", "kafka_offset"]
EVENT_FIELDS = ["game_code", "event_name", "record_time", "account_id", "distinct_id", "event_properties",
                "device_properties", "package_id"]


def _envelope(df: DataFrame) -> DataFrame:
    return df.withColumn("_env", jo.object_map(F.col("value")))


def _data_object_is_object() -> Column:
    d = jo.get(F.col("_env"), "data_object")
    return F.coalesce(F.schema_of_variant(d).startswith("OBJECT"), F.lit(False))


def filter_tracking(messages: DataFrame, appid: str, events: Sequence[str]) -> DataFrame:
    """Envelopes of ``appid`` whose first event's name is in ``events``; malformed ones fail."""
    df = _envelope(messages)
    first_name = F.try_variant_get(jo.get(F.col("_env"), "data_object"), "$.data[0]['#event_name']", "string")
    df = df.withColumn("event_name", F.when(_data_object_is_object(), first_name))
    keep = (jo.get_text(F.col("_env"), "appid") == appid) & F.col("event_name").isin(list(events))
    return df.filter(F.coalesce(keep, F.lit(False))).select(
        *IDS, jo.get_text(F.col("_env"), "appid").alias("appid"), "event_name")


def flatten_tracking(messages: DataFrame, appid: str, game_code: str) -> DataFrame:
    """The first event of each envelope of ``appid`` as a common event record, '#' removed everywhere.

    Later events of an envelope are ignored.
    """
    df = _envelope(messages).filter(F.coalesce(jo.get_text(F.col("_env"), "appid") == appid, F.lit(False)))
    data_object = jo.value_text(jo.get(F.col("_env"), "data_object"))
    first = F.get_json_object(data_object, "$.data[0]")
    df = df.withColumn("_d", F.regexp_replace(first, "#", ""))
    d = F.col("_d")
    return df.select(
        *IDS,
        F.lit(game_code).alias("game_code"),
        F.get_json_object(d, "$.event_name").alias("event_name"),
        F.get_json_object(d, "$.time").alias("record_time"),
        F.get_json_object(d, "$.account_id").alias("account_id"),
        F.get_json_object(d, "$.distinct_id").alias("distinct_id"),
        F.get_json_object(d, "$.properties").alias("event_properties"),
        F.lit("").alias("device_properties"),
        F.lit("").alias("package_id"))


def record_json(rows: DataFrame) -> Column:
    """The eight event fields as one JSON object, NULL fields omitted."""
    return F.to_json(F.struct(*[F.col(c) for c in EVENT_FIELDS]))


def import_track_events(messages: DataFrame, game_code: str = "ro") -> DataFrame:
    """The first event of every envelope, '#' kept inside properties."""
    df = _envelope(messages)
    d = jo.get(F.col("_env"), "data_object")
    df = df.withColumn("_e", F.when(_data_object_is_object(), F.try_variant_get(d, "$.data[0]", "variant")))
    e = F.col("_e")

    def field(name: str) -> Column:
        return jo.value_text(F.try_variant_get(e, f"$['{name}']", "variant"))

    props = F.try_variant_get(e, "$.properties", "variant")
    error = (F.when(F.col("_env").isNull(), F.lit("not a JSON object"))
             .when(~_data_object_is_object(), F.lit("data_object is not an object"))
             .when(e.isNull() | F.is_variant_null(e), F.lit("data is empty"))
             .when(props.isNull(), F.lit("properties is missing")))
    fields = [("game_code", F.lit(game_code)), ("event_name", field("#event_name")),
              ("record_time", field("#time")), ("account_id", field("#account_id")),
              ("distinct_id", field("#distinct_id")), ("event_properties", F.to_json(props)),
              ("device_properties", F.lit("")), ("package_id", F.lit(""))]
    return df.select(*IDS, *[F.when(error.isNull(), c).alias(n) for n, c in fields], error.alias("error"))
