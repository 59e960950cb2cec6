"""Warehouse logs: load, project to unified columns, de-duplicate, retain, sample.

The mini-game and app logs are partitioned by ``stat_day``, the day of
``last_active_time``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.jsonpath import is_json_object, read_fields, read_object
from adfunnel.functions.timefmt import integer_text, parse_wallclock
from adfunnel.operators.facts import os_family, parse_payloads, weixin_ad
from adfunnel.sources.messages import MATCH_FIELDS, ingest_json

LOG_COLUMNS = MATCH_FIELDS + ["stat_day", "update_at", "kafka_event_time", "kafka_partition", "kafka_offset"]
UNIFIED_COLUMNS = [
    "stat_day", "ad_uniqid", "client", "os", "game_code", "distinct_id", "account_id", "ad_type", "ad_plat",
    "ad_time", "campaign_id", "ad_id", "adcreative_id", "last_active_time", "last_active_event",
    "first_time_active_time", "match_state", "monitor_id", "package_id", "register_time", "first_pay_time",
    "last_pay_amount", "ad_properties", "last_event_properties", "account_infos", "device_properties",
    "state_properties", "update_at",
]
DEDUP_COLUMNS = [
    "game_code", "distinct_id", "account_id", "stat_day", "client", "os", "ad_type", "ad_plat", "ad_time",
    "campaign_id", "ad_id", "adcreative_id", "ad_uniqid", "last_active_time", "last_active_event",
    "first_time_active_time", "match_state", "monitor_id", "package_id", "register_time", "first_pay_time",
    "last_pay_amount", "ad_properties", "last_event_properties", "account_infos", "device_properties",
    "state_properties", "update_at",
]
EVENT_KEY = ["game_code", "distinct_id", "account_id", "last_active_time", "last_active_event"]
KAFKA_COLUMNS = ["kafka_event_time", "kafka_partition", "kafka_offset"]


def load_match_log(messages: DataFrame, counts: Observation | None = None) -> DataFrame:
    """Rows of the day-partitioned match log; messages that are not JSON objects are rejected.

    ``update_at`` is the message's append time, so reloading agrees.  ``counts`` receives the numbers of ``loaded`` and
    ``rejected`` messages when the rows are written.
    """
    rec = ingest_json(messages)
    if counts:
        rec = rec.observe(counts, F.count_if(~F.col("corrupt")).alias("loaded"), F.count_if("corrupt").alias("rejected"))
    rec = rec.filter(~F.col("corrupt"))
    t = parse_wallclock(F.col("last_active_time"))
    return rec.select(
        *[(parse_wallclock(F.col(c)) if c in ("ad_time", "last_active_time") else F.col(c)).alias(c)
          for c in MATCH_FIELDS],
        F.to_date(t).alias("stat_day"), F.col("kafka_time").alias("update_at"),
        F.col("kafka_time").alias("kafka_event_time"), "kafka_partition", "kafka_offset")


def is_rejected(value: Column) -> Column:
    """Whether ``load_match_log`` rejects a message, told without reading its fields."""
    return ~is_json_object(read_object(value, []))


def rejected_messages(messages: DataFrame) -> DataFrame:
    return ingest_json(messages).filter(F.col("corrupt"))


def _valid_log_rows(log: DataFrame) -> DataFrame:
    return log.filter(F.col("ad_plat").isNotNull() & (F.col("ad_plat") != "")
                      & F.col("last_active_event").isNotNull() & F.col("last_active_time").isNotNull())


def _parsed(log: DataFrame) -> DataFrame:
    return parse_payloads(log).withColumnsRenamed({"ad": "_ad", "state": "_state", "event": "_event", "acct": "_acct"})


def _unified(ad_uniqid: Column, ad_id: Column, adcreative_id: Column, client: str, device_os: Column,
             extra: list[str]) -> list[Column]:
    state, acct = F.col("_state"), F.col("_acct")
    return [
        F.to_date("last_active_time").alias("stat_day"), ad_uniqid.alias("ad_uniqid"), F.lit(client).alias("client"),
        os_family(device_os).alias("os"), "game_code", "distinct_id", "account_id", "ad_type", "ad_plat", "ad_time",
        F.col("_ad")["campaign_id"].alias("campaign_id"), ad_id.alias("ad_id"), adcreative_id.alias("adcreative_id"),
        "last_active_time", "last_active_event",
        parse_wallclock(state["first_time_active_time"]).alias("first_time_active_time"),
        integer_text(state["match_state"]).alias("match_state"), "monitor_id", "package_id",
        parse_wallclock(acct["register_time"]).alias("register_time"),
        parse_wallclock(acct["first_pay_time"]).alias("first_pay_time"),
        acct["last_pay_amount"].try_cast("double").alias("last_pay_amount"),
        "ad_properties", "last_event_properties", "account_infos", "device_properties", "state_properties",
        "update_at", *extra]


def mini_events(log: DataFrame, *, keep_kafka: bool = False) -> DataFrame:
    """The mini-game log in the 28 unified columns, raw payloads kept; duplicates stay."""
    rows = _parsed(_valid_log_rows(log))
    ad = F.col("_ad")
    tencent = F.col("ad_plat") == "2"
    wx = weixin_ad(ad)
    return rows.select(*_unified(F.when(tencent, wx).otherwise(ad["creative_id"]),
                                 F.when(tencent, wx).otherwise(ad["ad_id"]), ad["creative_id"], "mp",
                                 F.col("_state")["device_os"], KAFKA_COLUMNS if keep_kafka else []))


def app_events(log: DataFrame, *, keep_kafka: bool = False) -> DataFrame:
    """The app log in the 28 unified columns, with the app's id rules."""
    rows = _parsed(_valid_log_rows(log))
    ad = F.col("_ad")
    tencent = F.col("ad_plat") == "mp"
    uniq = F.when(tencent, ad["ad_id"]).otherwise(ad["cid"])
    return rows.select(*_unified(uniq, F.when(tencent, ad["adgroup_id"]).otherwise(ad["aid"]), uniq, "app",
                                 F.col("_event")["device_os"], KAFKA_COLUMNS if keep_kafka else []))


def unified_events(mini_log: DataFrame, app_log: DataFrame) -> DataFrame:
    """Mini-game rows followed by app rows, by column name; nothing removed."""
    return mini_events(mini_log).unionByName(app_events(app_log))


def _day(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def last_loaded_copies(unified: DataFrame, columns: Sequence[str] = DEDUP_COLUMNS) -> DataFrame:
    """One row per business event: the latest ``update_at``, then the greatest payload texts.

    The event key is always returned, before those of the other ``columns`` that aren't part of it.

    Copies collapse in each task before the shuffle; the text columns are sorted for it on both sides.
    """
    order = F.struct("update_at", "ad_properties", "last_event_properties", "state_properties", "account_infos")
    others = [c for c in columns if c not in EVENT_KEY]
    return unified.groupBy(*EVENT_KEY).agg(F.max_by(F.struct(*others), order).alias("b")).select(*EVENT_KEY, "b.*")


def dedup_events(unified: DataFrame, day) -> DataFrame:
    """The de-duplicated rows of one day (non-null ad_uniqid)."""
    rows = unified.filter(F.col("ad_uniqid").isNotNull() & (F.col("stat_day") == F.lit(_day(day))))
    return last_loaded_copies(rows).select(*DEDUP_COLUMNS)


def dedup_days(unified: DataFrame, first_day, last_day) -> DataFrame:
    """``dedup_events`` for every day of a range in one job; days are independent, so this is the same."""
    rows = unified.filter(F.col("ad_uniqid").isNotNull()
                          & F.col("stat_day").between(F.lit(_day(first_day)), F.lit(_day(last_day))))
    return last_loaded_copies(rows).select(*DEDUP_COLUMNS)


def dedup_offsets(app_rows: DataFrame, day) -> DataFrame:
    """One row per (kafka_partition, kafka_offset) of a day: the latest load."""
    rows = app_rows.filter(F.col("ad_uniqid").isNotNull() & (F.col("stat_day") == F.lit(_day(day))))
    key = ["kafka_partition", "kafka_offset"]
    others = [c for c in rows.columns if c not in key]
    best = F.max_by(F.struct(*others), F.col("update_at"))
    return rows.groupBy(*key).agg(best.alias("b")).select(*key, "b.*").select(*rows.columns)


def retained_range(as_of_day, keep_days: int = 31) -> tuple[dt.date, dt.date]:
    """First and last day kept: ``as_of_day − keep_days`` and ``as_of_day + 3``."""
    day = _day(as_of_day)
    return day - dt.timedelta(days=keep_days), day + dt.timedelta(days=3)


def retain_days(log: DataFrame, as_of_day, keep_days: int = 31) -> DataFrame:
    """Rows whose day lies in the retained range; those without a day are dropped."""
    start, end = retained_range(as_of_day, keep_days)
    return log.filter(F.col("stat_day").between(F.lit(start), F.lit(end)))


def drop_expired_days(spark: SparkSession, table: str, first_day: dt.date, last_day: dt.date) -> None:
    """Drops the ``stat_day`` partitions of a catalog table outside a range; files of an external table stay."""
    days = [row[0].partition("=")[2] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    for day in days:
        if not str(first_day) <= day <= str(last_day):
            spark.sql(f"ALTER TABLE {table} DROP PARTITION (stat_day = DATE'{day}')")


def latest_ad_sample(unified: DataFrame) -> DataFrame:
    """The newest ad parameters per (game, client, network): latest time, then load, then text."""
    rows = unified.filter(F.col("ad_plat").isNotNull() & (F.col("ad_plat") != ""))
    key = ["game_code", "client", "ad_plat"]
    best = F.max_by(F.struct("ad_properties", "last_active_time", "update_at"),
                    F.struct("last_active_time", "update_at", "ad_properties"))
    return rows.groupBy(*key).agg(best.alias("b")).select(*key, "b.ad_properties", "b.last_active_time",
                                                          "b.update_at")


def with_role_id(rows: DataFrame) -> DataFrame:
    """Adds ``role_id`` from the event payload, for the role metrics of the reports."""
    return rows.withColumn("role_id", read_fields(F.col("last_event_properties"), ["role_id"])["role_id"])
