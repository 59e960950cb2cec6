"""Match records to report facts: validity, quarantine, flattening, horizon.

A fact is one mini-game match record flattened into the 24 columns that every
ad report reads.  ``record_facts`` parses the payloads; ``with_first_activation``
then joins install rows to the first activations, so the rest of the topic
never takes part in that shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.jsonpath import parsed_once, read_fields, text_map
from adfunnel.functions.timefmt import epoch_ntz, parse_wallclock
from adfunnel.operators.registry import INSTALL_EVENT, KEY, usable_key
from adfunnel.sources.messages import ingest_json

FACT_COLUMNS = [
    "stat_day", "ad_uniqid", "client", "os", "game_code", "distinct_id", "account_id", "ad_type", "ad_plat",
    "ad_time", "campaign_id", "ad_id", "adcreative_id", "last_active_time", "last_active_event",
    "first_time_active_time", "match_state", "monitor_id", "package_id", "register_time", "first_pay_time",
    "last_pay_amount", "role_id", "first_create_game_role_time",
]
TIME_FACTS = ["ad_time", "last_active_time", "first_time_active_time", "register_time", "first_pay_time",
              "first_create_game_role_time"]

AD_KEYS = ["weixinadinfo", "creative_id", "campaign_id", "ad_id", "gdt_vid", "adgroup_id", "cid", "aid"]
STATE_KEYS = ["device_os", "first_time_active_time", "match_state", "first_create_game_role_time"]
EVENT_KEYS = ["role_id", "device_os"]
ACCOUNT_KEYS = ["register_time", "first_pay_time", "last_pay_amount"]


def valid_condition() -> Column:
    """A record names an ad network, an event and a readable event time."""
    return (F.col("ad_plat").isNotNull() & (F.col("ad_plat") != "")
            & F.col("last_active_event").isNotNull() & F.col("last_active_time").isNotNull())


def usable_matches(records: DataFrame) -> DataFrame:
    """``ingest_json`` rows with a parsed event time, kept when they pass ``valid_condition``."""
    return (records.withColumn("last_active_time", parse_wallclock(F.col("last_active_time")))
            .filter(valid_condition()))


def valid_matches(records: DataFrame) -> DataFrame:
    return usable_matches(records).select(
        "kafka_partition", "kafka_offset", "game_code", "distinct_id", "account_id", "ad_plat",
        "last_active_event", "last_active_time")


def rejection_reason() -> Column:
    """The first failed test of a message, NULL when it passes them all."""
    return (F.when(F.col("corrupt"), "not_json")
            .when(F.col("ad_plat").isNull() | (F.col("ad_plat") == ""), "no_ad_plat")
            .when(F.col("last_active_event").isNull(), "no_event")
            .when(parse_wallclock(F.col("last_active_time")).isNull(), "no_time"))


def quarantine_match_messages(messages: DataFrame) -> DataFrame:
    """Messages the reports cannot use, each with the first reason it fails.

    Together with ``valid_matches`` the rows cover every message copy once.
    """
    records = ingest_json(messages, keep_value=True)
    return (records.select("kafka_partition", "kafka_offset", "value", rejection_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))


def parse_payloads(matches: DataFrame) -> DataFrame:
    """Adds structs ``ad``, ``state``, ``event`` and ``acct`` (the record's own account entry)."""
    account_entry = F.try_element_at(text_map(F.col("account_infos")), F.col("account_id"))
    return matches.select("*", parsed_once(
        ad=read_fields(F.col("ad_properties"), AD_KEYS),
        state=read_fields(F.col("state_properties"), STATE_KEYS),
        event=read_fields(F.col("last_event_properties"), EVENT_KEYS),
        acct=read_fields(account_entry, ACCOUNT_KEYS)))


def os_family(device_os: Column) -> Column:
    low = F.lower(device_os)
    return (F.when(low.contains("android"), "android")
            .when(low.contains("ios"), "ios")
            .otherwise("unknown"))


def weixin_ad(ad: Column) -> Column:
    """The part of ``weixinadinfo`` before its first dot."""
    return F.split_part(ad["weixinadinfo"], F.lit("."), F.lit(1))


def cents(amount_text: Column) -> Column:
    """Currency units as BIGINT cents, truncated as the upstream double arithmetic does."""
    return (amount_text.try_cast("double") * F.lit(100)).try_cast("bigint")


def paid_cents() -> Column:
    """The last payment of a parsed record's account; 0 if there is none."""
    return F.coalesce(cents(F.col("acct")["last_pay_amount"]), F.lit(0).cast("bigint"))


def mini_fact_columns(first_time: Column) -> list[Column]:
    ad, state, event, acct = F.col("ad"), F.col("state"), F.col("event"), F.col("acct")
    tencent = F.col("ad_plat") == "2"
    wx = weixin_ad(ad)
    uniq = F.when(tencent, wx).otherwise(ad["creative_id"])
    uniq = F.when(uniq == "0", F.concat(F.col("monitor_id").cast("string"), F.lit("_unknown"))).otherwise(uniq)
    return [
        F.to_date("last_active_time").alias("stat_day"),
        uniq.alias("ad_uniqid"),
        F.lit("mp").alias("client"),
        os_family(state["device_os"]).alias("os"),
        "game_code", "distinct_id", "account_id", "ad_type", "ad_plat",
        parse_wallclock(F.col("ad_time")).alias("ad_time"),
        ad["campaign_id"].alias("campaign_id"),
        F.when(tencent, wx).otherwise(ad["ad_id"]).alias("ad_id"),
        ad["creative_id"].alias("adcreative_id"),
        "last_active_time", "last_active_event",
        first_time.alias("first_time_active_time"),
        state["match_state"].alias("match_state"),
        "monitor_id", "package_id",
        parse_wallclock(acct["register_time"]).alias("register_time"),
        parse_wallclock(acct["first_pay_time"]).alias("first_pay_time"),
        paid_cents().alias("last_pay_amount"),
        event["role_id"].alias("role_id"),
        parse_wallclock(state["first_create_game_role_time"]).alias("first_create_game_role_time"),
    ]


def record_facts(matches: DataFrame) -> DataFrame:
    """24-column facts of ``usable_matches`` rows, with the first activation that the record itself states."""
    stated = parse_wallclock(F.col("state")["first_time_active_time"])
    return parse_payloads(matches).select(*mini_fact_columns(stated))


def with_first_activation(facts: DataFrame, first_activations: DataFrame) -> DataFrame:
    """Facts whose install rows have the device's first activation from the answer of ``first_activation``."""
    is_install = F.coalesce(F.col("last_active_event") == INSTALL_EVENT, F.lit(False))
    answers = first_activations.select(*KEY, F.col("first_time_active_time").alias("_first"))
    installs = facts.filter(is_install).join(answers, KEY, "left") \
        .withColumn("first_time_active_time", F.when(~usable_key(), epoch_ntz()).otherwise(F.col("_first")))
    return installs.select(*FACT_COLUMNS).unionByName(facts.filter(~is_install).select(*FACT_COLUMNS))


def horizon_start(as_of: dt.datetime | str | None, hours: float) -> dt.date:
    """The first day inside a horizon of ``hours`` before ``as_of`` (now when None)."""
    if as_of is None:
        as_of = dt.datetime.now()
    elif isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return (as_of - dt.timedelta(hours=hours)).date()


def acquired_by_ad() -> Column:
    return F.coalesce(F.col("ad_type"), F.lit(1)) == 1


def recent_acquisitions(facts: DataFrame, as_of=None, horizon_hours: float = 120) -> DataFrame:
    """Ad-acquired facts (ad_type 1 or NULL) whose day lies inside the horizon."""
    start = horizon_start(as_of, horizon_hours)
    return facts.filter(acquired_by_ad() & (F.col("stat_day") >= F.lit(start)))


def drop_null_keys(facts: DataFrame, keys=("stat_day", "ad_uniqid", "client")) -> DataFrame:
    """Drop rows whose report key is incomplete, instead of failing the keyed write."""
    return facts.dropna(subset=list(keys))
