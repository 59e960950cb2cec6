"""What each job makes of single messages, worked out by hand.  All messages are made up for the tests."""

import datetime as dt
import hashlib
import json

import pytest

from adfunnel.functions.codes import code_of
from adfunnel.operators import shaping as sh
from adfunnel.operators import tracking as tr
from adfunnel.sources.messages import ingest_json
from pyspark.sql import functions as F

SDK = {"env": "prod", "app_version": "1.2", "eventname": "install", "record_time": "2025-03-03 10:00:00", "account_id": 17,
       "distinct_id": "d", "real_ip": "10.0.0.1", "mac_address": "02:00:00:00:00:00", "oaid": "", "os": "android",
       "amount": 6.5, "gone": None}
SERVER = {"_accountid": "a", "_eventname": "recharge", "_deviceid": "d", "_time": 1741000000123, "_ip": "10.0.0.2",
          "_server": "s1", "money": 30}
ADS = {"clickid": "c", "aid": 2, "cid": "3", "campaign_id": "4", "more": [1]}
UPDATE = {"uid": 5, "device_id": "", "type": "user_set", "ts": 1, "value": {"level": 3}, "attrs": '{"vip":true}'}
LAUNCH = {"uid": "u", "value": {"options": {"query": {"weixinadinfo": "w.1", "gdt_vid": "v", "aid": 9, "x": "y"}}}}
EVENT = {"#account_id": "a#1", "#distinct_id": "d", "#time": "2025-03-03 10:00:00", "#event_name": "login",
         "properties": {"#k": "x#y", "n": 1}}
ENVELOPE = {"appid": "app", "receive_time": "r", "data_object": {"#app_id": "app", "data": [EVENT, {"#event_name": "pay"}]}}
AS_TEXT = ENVELOPE | {"data_object": json.dumps(ENVELOPE["data_object"])}

REGISTER_TIME = "2025-03-04 00:00:00"
AT = "2025-03-31 00:00:00"
FLAT = {"game_code": "ro", "event_name": "login", "record_time": "2025-03-03 10:00:00", "distinct_id": "d", "device_properties": "",
        "package_id": ""}

CASES = {
    "game events": (sh.conform_game_events, SDK, {
        "game_code": "sxg", "event_name": "install_active", "record_time": "2025-03-03 10:00:00", "account_id": "17",
        "distinct_id": "d", "ip": "10.0.0.1",
        "event_properties": {"mac_address": "02:00:00:00:00:00", "oaid": "", "os": "android", "amount": 6.5}}),
    "epoch events": (sh.conform_epoch_events, SERVER, {
        "account_id": "a", "event_name": "purchase", "distinct_id": "d", "record_time": "2025-03-03 03:06:40.123",
        "event_properties": {"money": 30}}),
    "quoted epoch": (sh.conform_epoch_events, SERVER | {"_time": "1741000000123"}, {"error": True}),
    "keyed events": (sh.conform_keyed_events, SDK, {
        "game_code": "sxg", "record_time": "2025-03-03 10:00:00", "event_name": "install", "account_id": "17",
        "device_properties": {"real_ip": "10.0.0.1", "mac_address": "02:00:00:00:00:00", "oaid": ""},
        "event_properties": {"app_version": "1.2", "distinct_id": "d", "os": "android", "amount": 6.5}}),
    "keyed epoch events": (sh.conform_keyed_epoch_events, SERVER, {
        "game_code": "sxg", "record_time": "2025-03-03 03:06:40.123", "event_name": "recharge", "account_id": "a",
        "device_properties": {"_deviceid": "d", "_ip": "10.0.0.2"}, "event_properties": {"money": 30}}),
    "installs": (sh.conform_installs, SDK | {"game_code": "g"}, {
        "game_code": "g", "event_name": "install", "record_time": "2025-03-03 10:00:00", "account_id": "17", "distinct_id": "d",
        "device_properties": {"real_ip": "10.0.0.1", "mac_address": "02:00:00:00:00:00", "oaid": "", "os": "android"},
        "event_properties": {"app_version": "1.2", "eventname": "install", "record_time": "2025-03-03 10:00:00",
                             "account_id": 17, "distinct_id": "d", "game_code": "g", "amount": 6.5}}),
    "ad user": (sh.extract_ad_users,
                {"eventname": "register", "account_id": "a", "record_time": REGISTER_TIME, "adInfo": {"otherInfo": ADS}}, {
                    "game_code": "sxg", "account_id": "a", "ad_type": 1, "last_active_event": "register",
                    "last_active_time": REGISTER_TIME, "clickid": "c", "ad_id": "2", "creative_id": "3", "campaign_id": "4",
                    "ad_properties": ADS,
                    "account_infos": {"a": json.dumps({"ad_type": 1, "register_time": REGISTER_TIME}, separators=(",", ":"))},
                    "state_properties": {"first_time_active_time": REGISTER_TIME, "match_state": 1, "device_os": "unknown"},
                    "last_event_properties": {"eventname": "register", "account_id": "a", "record_time": REGISTER_TIME,
                                              "adInfo": {"otherInfo": ADS}}}),
    "no ad user": (sh.extract_ad_users, {"eventname": "login", "adInfo": {"clickid": "c", "aid": "2", "cid": "3"}}, None),
    "launch user": (sh.extract_launch_users, LAUNCH, {
        "game_code": "sxg", "account_id": "u", "weixinadinfo": "w.1", "gdt_vid": "v", "aid": "9",
        "ad_properties": LAUNCH["value"]["options"]["query"], "ad_type": 1}),
    "launch without options": (sh.extract_launch_users, {"uid": "u", "value": {"options": ""}}, None),
    "user update": (sh.export_user_updates, UPDATE, {
        "account_id": "5", "distinct_id": "", "type": "user_set", "time": AT, "properties": {"level": 3}}),
    "user profile": (sh.export_user_profiles, UPDATE, {
        "account_id": "5", "distinct_id": "", "type": "user_set", "time": AT,
        "properties": {"type": "user_set", "ts": 1, "value": {"level": 3}, "attrs": {"vip": True}}}),
    "broken profile": (sh.export_user_profiles, UPDATE | {"attrs": "{vip"}, {"error": True}),
    "shredded": (sh.shred_json_log, ENVELOPE, {
        "appid": "app", "receive_time": "r", "first_event": "login", "second_event": "pay",
        "data": ENVELOPE["data_object"]["data"]}),
    "shredded text": (sh.shred_json_log, AS_TEXT, {"appid": "app", "receive_time": "r"}),
    "filtered": (lambda m: tr.filter_tracking(m, "app", ["login"]), ENVELOPE, {"appid": "app", "event_name": "login"}),
    "filtered by second event": (lambda m: tr.filter_tracking(m, "app", ["pay"]), ENVELOPE, None),
    "filtered text": (lambda m: tr.filter_tracking(m, "app", ["login"]), AS_TEXT, None),
    "flattened": (lambda m: tr.flatten_tracking(m, "app", "ro"), AS_TEXT,
                  FLAT | {"account_id": "a1", "event_properties": {"k": "xy", "n": 1}}),
    "imported": (tr.import_track_events, ENVELOPE, FLAT | {"account_id": "a#1", "event_properties": {"#k": "x#y", "n": 1}}),
    "imported text": (tr.import_track_events, AS_TEXT, {"error": True}),
    "match record": (ingest_json, {"game_code": "g", "ad_type": "1", "monitor_id": 1.5, "ad_properties": {"a": 1}, "AD_PLAT": "2"},
                     {"game_code": "g", "ad_type": 1, "ad_properties": {"a": 1}, "corrupt": False}),
}


def parsed(value):
    """JSON containers as Python values, so that the order of keys doesn't count."""
    return json.loads(value) if isinstance(value, str) and value[:1] in ("{", "[") else value


@pytest.mark.parametrize("name", CASES)
def test_message(spark, name):
    job, message, expected = CASES[name]
    messages = spark.createDataFrame(
        [(0, 1, dt.datetime(2025, 3, 3), json.dumps(message))],
        "kafka_partition long, kafka_offset long, kafka_time timestamp_ntz, value string")
    found = [{k: parsed(v) for k, v in r.asDict().items() if v is not None and not k.startswith("kafka_")} for r in job(messages).collect()]
    if expected == {"error": True}:
        assert [list(r) for r in found] == [["error"]]
    else:
        assert found == ([] if expected is None else [expected])


def test_records_leave_out_nulls(spark):
    rows = spark.createDataFrame([("", None, dt.datetime(2025, 3, 3, 1, 2, 3, 900000))] * 2, "a string, b string, t timestamp_ntz")
    assert [json.loads(r.record) for r in sh.pack_json_records(rows).collect()] == [{"a": "", "t": "2025-03-03 01:02:03"}] * 2


def test_codes_follow_the_digest(spark):
    signs = "ABCDEFGHJKLMNPQRSTUVWXYZ23456789"
    expected = "".join(signs[hashlib.md5(f"0|g|dé|{i}".encode()).digest()[0] % 32] for i in range(6))
    row = spark.createDataFrame([("g", "dé")], "game string, device string")
    assert row.select(code_of([F.col("game"), F.col("device")], 6, "0")).first()[0] == expected
