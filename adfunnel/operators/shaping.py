"""Log-shaping jobs: reshape SDK, game-server and user-update messages.

Every job maps one message to one row (or drops it) with built-in map and
variant functions, so it runs inside the JVM and scales with the number of
partitions.  A message that is not a JSON object, or repeats a key, gets a
reason in ``error`` and NULL fields instead of half a record.

Configuration (keys to drop, rename, move, copy; value rewrites) is plain
Python, unrolled into the expression when the plan is built.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions import jsonobject as jo
from adfunnel.functions.jsonpath import parsed_once
from adfunnel.functions.timefmt import local_time_of_millis

IDS = ["kafka_partition", "kafka_offset"]

# Device values that carry no information and are not copied.
PLACEHOLDER_MAC = "02:00:00:00:00:00"
PLACEHOLDER_OAID = "00000000-0000-0000-0000-000000000000"


def _finish(messages: DataFrame, error: Column, fields: list[tuple[str, Column]]) -> DataFrame:
    """Select ids, fields (NULL when ``error`` is set) and ``error``."""
    return messages.select(*IDS, *[F.when(error.isNull(), c).alias(n) for n, c in fields], error.alias("error"))


def _rewrite_chain(value: Column, rewrites: Sequence[tuple[str, str]]) -> Column:
    """Apply (from, to) rewrites in order, so they chain."""
    for old, new in rewrites:
        value = F.when(value == old, F.lit(new)).otherwise(value)
    return value


def conform_sdk_events(messages: DataFrame, *, drop_keys: Sequence[str] = ("env",),
                       mapped: Mapping[str, str] | None = None,
                       device_keys: Sequence[str] = ("real_ip", "mac_address", "oaid", "android_id",
                                                     "device_ua", "os")) -> DataFrame:
    """Flat SDK events into the common envelope, with cleaned device properties.

    Mapped keys move to the top level; ``real_ip`` moves into the device
    properties as ``ip``; other device keys are copied there, skipping
    placeholder MAC and OAID values; what is left is ``event_properties``.
    """
    mapped = dict(mapped or {"game_code": "game_code", "eventname": "event_name", "record_time": "record_time",
                             "account_id": "account_id", "distinct_id": "distinct_id"})
    df = messages.withColumn("_m", jo.drop(jo.object_map(F.col("value")), drop_keys))
    top = [(dst, jo.get_text(F.col("_m"), src)) for src, dst in mapped.items()]
    df = df.withColumns({f"_top_{dst}": c for dst, c in top})
    top = [(dst, F.col(f"_top_{dst}")) for dst, _c in top]
    df = df.withColumn("_m", jo.drop(F.col("_m"), mapped.keys()))
    m = F.col("_m")
    device = []
    for key in device_keys:
        v = jo.get(m, key)
        text = jo.value_text(v)
        if key == "real_ip":
            device.append(("ip", v))
        elif key == "mac_address":
            device.append(("mac", F.when(~text.isin("", PLACEHOLDER_MAC), v)))
        elif key == "oaid":
            device.append(("oaid", F.when(~text.isin("", PLACEHOLDER_OAID), v)))
        else:
            device.append((key, v))
    if "real_ip" in device_keys:
        m = jo.drop(m, ["real_ip"])
    fields = top + [("device_properties", jo.to_text(jo.from_pairs(device))),
                    ("event_properties", jo.to_text(m))]
    return _finish(df, jo.object_error(F.col("value")), fields)


def _game_steps(df: DataFrame, *, drop_keys, renames, move_up, rewrite_key, rewrites) -> DataFrame:
    """Drop, rename in order, move keys up, rewrite one moved value; one projection per step.

    Each edit reads the previous step's column, so the map expression never
    grows with the number of steps.
    """
    df = df.withColumn("_m", jo.drop(F.col("_m"), drop_keys))
    for src, dst in renames:
        df = df.withColumn("_m", jo.rename(F.col("_m"), src, dst))
    df = df.withColumns({f"_top_{k}": jo.get_text(F.col("_m"), k) for k in move_up})
    df = df.withColumn("_m", jo.drop(F.col("_m"), move_up))
    if rewrite_key in move_up:
        df = df.withColumn(f"_top_{rewrite_key}", _rewrite_chain(F.col(f"_top_{rewrite_key}"), rewrites))
    return df


GAME_REWRITES = [("heartbeat", "login"), ("login", "log_in"), ("install", "install_active"),
                 ("create_role", "create_game_role"), ("pay", "purchase")]


def conform_game_events(messages: DataFrame, *, game_code: str = "sxg",
                        drop_keys: Sequence[str] = ("env", "app_version"),
                        renames: Sequence[tuple[str, str]] = (("eventname", "event_name"), ("real_ip", "ip")),
                        move_up: Sequence[str] = ("event_name", "record_time", "account_id", "distinct_id", "ip"),
                        rewrites: Sequence[tuple[str, str]] = tuple(GAME_REWRITES)) -> DataFrame:
    """SDK events of one game: renames in order, keys moved up, chained event-name rewrites."""
    df = messages.withColumn("_m", jo.distinct_key_map(F.col("value")))
    df = _game_steps(df, drop_keys=drop_keys, renames=renames, move_up=list(move_up),
                     rewrite_key="event_name", rewrites=rewrites)
    fields = [("game_code", F.lit(game_code))] + [(k, F.col(f"_top_{k}")) for k in move_up] + \
             [("event_properties", jo.to_text(F.col("_m")))]
    return _finish(df, jo.object_error(F.col("value")), fields)


def _epoch_time_error(m: Column, time_key: str) -> Column:
    v = jo.get(m, time_key)
    return (F.when(~jo.is_integer(v), F.lit(f"{time_key} is missing or not an integer"))
            .when(local_time_of_millis(jo.integer_value(v)).isNull(), F.lit(f"{time_key} is not a readable time")))


def _millis_text(v: Column, zone_ms: int) -> Column:
    millis = F.try_subtract(jo.integer_value(v), F.lit(zone_ms))
    return F.date_format(local_time_of_millis(millis), "yyyy-MM-dd HH:mm:ss.SSS")


def conform_epoch_events(messages: DataFrame, *, time_key: str = "_time", zone_ms: int = 28_800_000,
                         drop_keys: Sequence[str] = ("_ip", "_server"),
                         renames: Sequence[tuple[str, str]] = (("_accountid", "account_id"),
                                                              ("_eventname", "event_name"),
                                                              ("_deviceid", "distinct_id"),
                                                              ("_time", "record_time")),
                         move_up: Sequence[str] = ("account_id", "event_name", "distinct_id", "record_time"),
                         rewrites: Sequence[tuple[str, str]] = (("role_login", "log_in"),
                                                               ("recharge", "purchase"))) -> DataFrame:
    """Game-server events with an epoch-millisecond time, shifted by ``zone_ms`` and formatted."""
    df = messages.withColumn("_m0", jo.distinct_key_map(F.col("value")))
    df = df.withColumn("_m", jo.put(F.col("_m0"), time_key,
                                    jo.as_variant(_millis_text(jo.get(F.col("_m0"), time_key), zone_ms))))
    df = _game_steps(df, drop_keys=drop_keys, renames=renames, move_up=list(move_up),
                     rewrite_key="event_name", rewrites=rewrites)
    error = F.coalesce(jo.object_error(F.col("value")), _epoch_time_error(F.col("_m0"), time_key))
    fields = [(k, F.col(f"_top_{k}")) for k in move_up] + [("event_properties", jo.to_text(F.col("_m")))]
    return _finish(df, error, fields)


def _keyed(messages: DataFrame, *, game_code, account_key, event_key, time_key, drop_keys, device_keys,
           zone_ms: int | None) -> DataFrame:
    df = messages.withColumn("_m0", jo.distinct_key_map(F.col("value")))
    df = df.withColumn("_m", jo.drop(F.col("_m0"), drop_keys))
    m = F.col("_m")
    if zone_ms is None:
        record_time = jo.get_text(m, time_key)
        error = jo.object_error(F.col("value"))
    else:
        record_time = _millis_text(jo.get(m, time_key), zone_ms)
        error = F.coalesce(jo.object_error(F.col("value")), _epoch_time_error(F.col("_m0"), time_key))
    fields = [("game_code", F.lit(game_code)), ("record_time", record_time),
              ("event_name", jo.get_text(m, event_key)), ("account_id", jo.get_text(m, account_key)),
              ("device_properties", jo.to_text(jo.from_pairs([(k, jo.get(m, k)) for k in device_keys]))),
              ("event_properties", jo.to_text(jo.drop(m, [*device_keys, time_key, event_key, account_key])))]
    return _finish(df, error, fields)


def conform_keyed_events(messages: DataFrame, *, game_code: str = "sxg", account_key: str = "account_id",
                         event_key: str = "eventname", time_key: str = "record_time",
                         drop_keys: Sequence[str] = ("env",),
                         device_keys: Sequence[str] = ("android_id", "oaid", "device_ua", "real_ip",
                                                       "mac_address")) -> DataFrame:
    """SDK events by named account, event and time keys; device keys moved without cleaning."""
    return _keyed(messages, game_code=game_code, account_key=account_key, event_key=event_key,
                  time_key=time_key, drop_keys=drop_keys, device_keys=device_keys, zone_ms=None)


def conform_keyed_epoch_events(messages: DataFrame, *, game_code: str = "sxg", account_key: str = "_accountid",
                               event_key: str = "_eventname", time_key: str = "_time",
                               zone_ms: int = 28_800_000, drop_keys: Sequence[str] = ("_server",),
                               device_keys: Sequence[str] = ("_deviceid", "_ip")) -> DataFrame:
    """Game-server events by named keys, the epoch-millisecond time shifted and formatted."""
    return _keyed(messages, game_code=game_code, account_key=account_key, event_key=event_key,
                  time_key=time_key, drop_keys=drop_keys, device_keys=device_keys, zone_ms=zone_ms)


def conform_installs(messages: DataFrame, *, drop_keys: Sequence[str] = ("env",),
                     mapped: Mapping[str, str] | None = None,
                     device_keys: Sequence[str] = ("android_id", "oaid", "device_ua", "real_ip", "mac_address",
                                                   "os")) -> DataFrame:
    """Install-style events: mapped keys copied up (and kept), device keys moved."""
    mapped = dict(mapped or {"game_code": "game_code", "eventname": "event_name", "record_time": "record_time",
                             "account_id": "account_id", "distinct_id": "distinct_id"})
    m = jo.drop(jo.object_map(F.col("value")), drop_keys)
    top = {dst: jo.get_text(m, src) for src, dst in mapped.items()}
    device = jo.to_text(jo.from_pairs([(k, jo.get(m, k)) for k in device_keys]))
    m = jo.drop(m, device_keys)
    order = ["game_code", "event_name", "record_time", "account_id", "distinct_id"]
    fields = [(k, top.get(k)) for k in order if k in top] + [("device_properties", device),
                                                             ("event_properties", jo.to_text(m))]
    return _finish(messages, jo.object_error(F.col("value")), fields)


def _non_empty(text: Column) -> Column:
    return F.when(text != "", text)


def export_track_events(messages: DataFrame, *, account_key: str = "_accountid", device_key: str = "_deviceid",
                        time_key: str = "_time", event_key: str = "_eventname", ip_key: str | None = None,
                        seed: str = "track") -> DataFrame:
    """Events in the tracking format; with neither id, a repeatable ``system_<n>`` account.

    n is the first byte of md5(seed || message) modulo 10, so retries agree.
    """
    m = jo.object_map(F.col("value"))
    account = _non_empty(jo.get_text(m, account_key))
    device = _non_empty(jo.get_text(m, device_key))
    first_byte = F.conv(F.substring(F.md5(F.concat(F.lit(seed), F.col("value"))), 1, 2), 16, 10).cast("int")
    fallback = F.concat(F.lit("system_"), (first_byte % 10).cast("string"))
    moved = [account_key, device_key, time_key, event_key] + ([ip_key] if ip_key else [])
    fields = [("account_id", F.when(account.isNull() & device.isNull(), fallback).otherwise(account)),
              ("distinct_id", device), ("type", F.lit("track")),
              ("time", jo.get_text(m, time_key)), ("event_name", jo.get_text(m, event_key))]
    if ip_key:
        fields.append(("ip", jo.get_text(m, ip_key)))
    fields.append(("properties", jo.to_text(jo.drop(m, moved))))
    return _finish(messages, jo.object_error(F.col("value")), fields)


def _as_of_text(as_of) -> Column:
    return F.date_format(F.lit(str(as_of)).try_cast("timestamp_ntz"), "yyyy-MM-dd HH:mm:ss")


def export_user_updates(messages: DataFrame, *, account_key: str = "uid", device_key: str = "device_id",
                        type_key: str = "type", as_of="2025-03-31 00:00:00") -> DataFrame:
    """User-property updates in the tracking format, typed by a named key; other keys discarded."""
    m = jo.object_map(F.col("value"))
    props = jo.get(m, "value")
    fields = [("account_id", jo.get_text(m, account_key)), ("distinct_id", jo.get_text(m, device_key)),
              ("type", jo.get_text(m, type_key)), ("time", _as_of_text(as_of)),
              ("properties", F.when(~F.is_variant_null(props), F.to_json(props)))]
    return _finish(messages, jo.object_error(F.col("value")), fields)


def export_user_profiles(messages: DataFrame, *, account_key: str = "uid", device_key: str = "device_id",
                         casts: Sequence[tuple[str, str, str]] = (("attrs", "attrs", "json"),),
                         as_of="2025-03-31 00:00:00") -> DataFrame:
    """User profiles as ``user_set`` records; JSON-string attributes parsed into objects."""
    m0 = jo.object_map(F.col("value"))
    m = jo.drop(m0, [account_key, device_key])
    errors = [jo.object_error(F.col("value"))]
    for src, dst, tag in casts:
        if tag != "json":
            continue
        parsed = F.try_parse_json(jo.get_text(m, src))
        is_obj = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
        errors.append(F.when(jo.present(m, src) & ~is_obj, F.lit(f"{src} is not a JSON object")))
        m = F.when(jo.present(m, src), jo.put(jo.drop(m, [src]), dst, parsed)).otherwise(m)
    fields = [("account_id", jo.get_text(m0, account_key)), ("distinct_id", jo.get_text(m0, device_key)),
              ("type", F.lit("user_set")), ("time", _as_of_text(as_of)), ("properties", jo.to_text(m))]
    return _finish(messages, F.coalesce(*errors), fields)


AD_USER_REWRITES = [("login", "log_in"), ("install", "install_active")]


def extract_ad_users(messages: DataFrame, *, game_code: str = "sxg",
                     required: Sequence[tuple[str, str]] = (("clickid", "clickid"), ("aid", "ad_id"),
                                                            ("cid", "creative_id"), ("campaign_id", "campaign_id")),
                     rewrites: Sequence[tuple[str, str]] = tuple(AD_USER_REWRITES)) -> DataFrame:
    """Match records from SDK events that carry ad parameters.

    Rows without ad parameters, or missing a required one, are not ad users
    and are dropped.  Registrations also carry the account and state entries
    the reports read.
    """
    m = jo.object_map(F.col("value"))
    ad_info = jo.get(m, "adInfo")
    info = F.when(F.schema_of_variant(ad_info).startswith("OBJECT"), ad_info)
    other = F.try_variant_get(info, "$.otherInfo", "variant")
    params = F.when(other.isNotNull() & ~F.is_variant_null(other), other).otherwise(info)
    pmap = F.from_json(F.to_json(params), jo.OBJECT_MAP)
    event = _rewrite_chain(jo.get_text(m, "eventname"), rewrites)
    account = jo.get_text(m, "account_id")
    record_time = jo.get_text(m, "record_time")
    is_register = F.coalesce(event == "register", F.lit(False))
    account_entry = F.to_json(F.struct(F.lit(1).alias("ad_type"), record_time.alias("register_time")))
    state = F.to_json(F.struct(record_time.alias("first_time_active_time"), F.lit(1).alias("match_state"),
                               F.coalesce(jo.get_text(m, "os"), F.lit("unknown")).alias("device_os")))
    keep = jo.object_error(F.col("value")).isNull() & pmap.isNotNull() & (F.size(pmap) > 0)
    for src, _dst in required:
        keep = keep & jo.present(pmap, src)
    rows = messages.filter(F.coalesce(keep, F.lit(False)))
    return rows.select(
        *IDS, F.lit(game_code).alias("game_code"), jo.get_text(m, "distinct_id").alias("distinct_id"),
        account.alias("account_id"), F.lit(1).cast("bigint").alias("ad_type"),
        event.alias("last_active_event"), record_time.alias("last_active_time"),
        *[jo.get_text(pmap, src).alias(dst) for src, dst in required],
        F.to_json(params).alias("ad_properties"),
        F.when(is_register & account.isNotNull(), F.to_json(F.create_map(account, account_entry))).alias("account_infos"),
        F.when(is_register, state).alias("state_properties"),
        F.col("value").alias("last_event_properties"))


def extract_launch_users(messages: DataFrame, *, game_code: str = "sxg",
                         required: Sequence[str] = ("weixinadinfo", "gdt_vid", "aid"),
                         account_key: str = "uid") -> DataFrame:
    """Ad-user records from the query of mini-program launch options in user updates."""
    m = jo.object_map(F.col("value"))
    query = F.try_variant_get(jo.get(m, "value"), "$.options.query", "variant")
    q = F.when(F.coalesce(F.schema_of_variant(query).startswith("OBJECT"), F.lit(False)), query)
    qmap = F.from_json(F.to_json(q), jo.OBJECT_MAP)
    keep = m.isNotNull() & qmap.isNotNull()
    for key in required:
        keep = keep & jo.present(qmap, key)
    return messages.filter(F.coalesce(keep, F.lit(False))).select(
        *IDS, F.lit(game_code).alias("game_code"), jo.get_text(m, account_key).alias("account_id"),
        *[jo.get_text(qmap, k).alias(k) for k in required],
        F.to_json(q).alias("ad_properties"), F.lit(1).cast("bigint").alias("ad_type"))


EPOCH_FIELDS = ("_time", "get_order_time", "time_stamp")


def with_readable_epochs(messages: DataFrame, *, fields: Sequence[str] = EPOCH_FIELDS,
                         shift_ms: int = 8 * 3600 * 1000, zone: str = "UTC") -> DataFrame:
    """``messages`` with the columns ``message`` and ``error`` of ``rewrite_epoch_fields``."""
    df = messages.select("*", parsed_once(_m=jo.distinct_key_map(F.col("value")), _problem=jo.object_error(F.col("value"))))
    millis = {}
    for name in fields:
        v = jo.get(F.col("_m"), name)
        missing = v.isNull() | F.is_variant_null(v)
        millis[name] = F.when(missing, F.lit(0).cast("bigint")).otherwise(jo.integer_value(v, quoted=True))
    df = df.select("*", parsed_once(_millis=F.struct(*(c.alias(name) for name, c in millis.items()))))
    texts = {name: F.date_format(local_time_of_millis(F.try_subtract(F.col("_millis")[name], F.lit(shift_ms)), zone),
                                 "yyyy-MM-dd HH:mm:ss") for name in fields}
    df = df.select("*", parsed_once(_texts=F.struct(*(c.alias(name) for name, c in texts.items()))))
    errors, entries = [F.col("_problem")], []
    for name in fields:
        text = F.col("_texts")[name]
        errors.append(F.when(F.col("_millis")[name].isNull(), F.lit(f"{name} is not an integer"))
                      .when(text.isNull(), F.lit(f"{name} is not a readable time")))
        entries += [F.lit(name), jo.as_variant(text)]
    df = df.withColumn("error", F.coalesce(*errors))
    rewritten = F.to_json(F.map_concat(jo.drop(F.col("_m"), fields), F.create_map(*entries)))
    return df.withColumn("message", F.when(F.col("error").isNull(), rewritten).otherwise(F.col("value"))) \
        .drop("_m", "_problem", "_millis", "_texts")


def rewrite_epoch_fields(messages: DataFrame, *, fields: Sequence[str] = EPOCH_FIELDS,
                         shift_ms: int = 8 * 3600 * 1000, zone: str = "UTC") -> DataFrame:
    """Epoch-millisecond fields as 'yyyy-MM-dd HH:mm:ss' of (value − shift) in ``zone``.

    A missing field counts as 0 and is added; an integer inside a string is
    read as that integer.  On a bad message ``message`` keeps the raw text.
    """
    return with_readable_epochs(messages, fields=fields, shift_ms=shift_ms, zone=zone).select(*IDS, "message", "error")


def pack_json_records(rows: DataFrame, *, time_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """One JSON record per row: every column as a string, NULL values omitted."""
    cols = []
    for name, dtype in rows.dtypes:
        c = F.col(name)
        if dtype.startswith("timestamp") or dtype == "date":
            c = F.date_format(c, time_format if dtype != "date" else "yyyy-MM-dd")
        cols.append(c.cast("string").alias(name))
    return rows.select(F.to_json(F.struct(*cols)).alias("record"))


def shred_json_log(messages: DataFrame, paths: Mapping[str, str] | None = None) -> DataFrame:
    """One column per JSON path; containers come back as JSON text, misses as NULL."""
    paths = dict(paths or {
        "appid": "$.appid", "receive_time": "$.receive_time",
        "first_event": "$.data_object.data[0]['#event_name']",
        "second_event": "$.data_object.data[1]['#event_name']",
        "data": "$.data_object.data"})
    return messages.select(*IDS, *[F.get_json_object("value", p).alias(n) for n, p in paths.items()])
