"""Jobs reshaping the SDK, game-server, user-update and callback logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.operators import shaping as sh
from adfunnel.sources.messages import ingest_raw
from adfunnel.sources.tables import load


def _log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return ingest_raw(load(spark, tables_dir, name))


def ingest_sdk_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _log(spark, tables_dir, "sdk_event_log")


def conform_sdk_events(spark, tables_dir):
    return sh.conform_sdk_events(_log(spark, tables_dir, "sdk_event_log"))


def conform_game_events(spark, tables_dir):
    return sh.conform_game_events(_log(spark, tables_dir, "sdk_event_log"))


def conform_epoch_events(spark, tables_dir):
    return sh.conform_epoch_events(_log(spark, tables_dir, "epoch_event_log"))


def conform_keyed_events(spark, tables_dir):
    return sh.conform_keyed_events(_log(spark, tables_dir, "sdk_event_log"))


def conform_keyed_epoch_events(spark, tables_dir):
    return sh.conform_keyed_epoch_events(_log(spark, tables_dir, "epoch_event_log"))


def conform_installs(spark, tables_dir):
    return sh.conform_installs(_log(spark, tables_dir, "sdk_event_log"))


def extract_ad_users(spark, tables_dir):
    return sh.extract_ad_users(_log(spark, tables_dir, "sdk_event_log"))


def extract_launch_users(spark, tables_dir):
    return sh.extract_launch_users(_log(spark, tables_dir, "user_updates"))


def export_track_events(spark, tables_dir):
    return sh.export_track_events(_log(spark, tables_dir, "epoch_event_log"))


def export_user_updates(spark, tables_dir):
    return sh.export_user_updates(_log(spark, tables_dir, "user_updates"))


def export_user_profiles(spark, tables_dir):
    return sh.export_user_profiles(_log(spark, tables_dir, "user_updates"))


def rewrite_epoch_fields(spark, tables_dir):
    return sh.rewrite_epoch_fields(_log(spark, tables_dir, "epoch_event_log"))


def pack_json_records(spark, tables_dir):
    return sh.pack_json_records(load(spark, tables_dir, "ad_callbacks").select(
        "impression_id", "callback", "adgroup_id", "ad_id", "click_time"))


def shred_json_log(spark, tables_dir):
    return sh.shred_json_log(_log(spark, tables_dir, "tracking_envelopes"))
