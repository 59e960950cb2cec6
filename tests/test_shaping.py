import json

from adfunnel.operators import shaping as sh
from adfunnel.functions.useragent import device_signature, ios_version
from pyspark.sql import functions as F


def _messages(spark, values):
    return spark.createDataFrame([(0, i, v) for i, v in enumerate(values)],
                                 "kafka_partition bigint, kafka_offset bigint, value string")


def test_sdk_events_skip_placeholder_device_ids(spark):
    # made-up device identifiers
    value = json.dumps({"game_code": "g", "eventname": "login", "env": "prod", "real_ip": "10.0.0.1",
                        "mac_address": "02:00:00:00:00:00", "oaid": "00000000-0000-0000-0000-000000000000",
                        "android_id": "", "level": 3})
    row = sh.conform_sdk_events(_messages(spark, [value, '{"a":1,"a":2}', "{broken"])).collect()
    device = json.loads(row[0]["device_properties"])
    assert device == {"ip": "10.0.0.1", "android_id": ""}
    props = json.loads(row[0]["event_properties"])
    assert "real_ip" not in props and props["level"] == 3 and "env" not in props
    assert row[1]["error"] and row[1]["event_properties"] is None
    assert row[2]["error"]


def test_game_event_rewrites_chain(spark):
    rows = sh.conform_game_events(_messages(spark, ['{"eventname":"heartbeat","event_name":"x"}'])).collect()
    assert rows[0]["event_name"] == "log_in" and rows[0]["game_code"] == "sxg"


def test_missing_epoch_field_reads_as_zero(spark):
    row = sh.rewrite_epoch_fields(_messages(spark, ['{"_time":"1740960136620","k":[1]}'])).collect()[0]
    msg = json.loads(row["message"])
    assert msg["get_order_time"] == "1969-12-31 16:00:00"
    assert msg["_time"] == "2025-03-02 16:02:16" and msg["k"] == [1]


def test_fallback_account_is_repeatable(spark):
    df = _messages(spark, ['{"_accountid":"","_eventname":"e","_time":1}'] * 2)
    rows = sh.export_track_events(df).collect()
    assert rows[0]["account_id"] == rows[1]["account_id"]
    assert rows[0]["account_id"].startswith("system_") and rows[0]["distinct_id"] is None


def test_user_agent_signatures(spark):
    cases = [
        ("Mozilla/5.0 (iPhone; CPU iPhone OS 13_6 like Mac OS X) AppleWebKit", "iPhone;CPUiPhoneOS13_6likeMacOSX",
         "iphone13_6"),
        ("Mozilla/5.0 (Linux; Android 10; SM-G973F Build/QP1A)", "Android10SM-G973F", ""),
        ("News 7.0 (iPad; iOS 14.2; en_US)", "iPad;iOS14.2;en_US", "ipad14.2"),
        ("  ", "", ""),
        (None, "", ""),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "ua string")
    df = df.select(device_signature(F.col("ua")).alias("sig"))
    out = df.select("sig", ios_version(F.col("sig")).alias("v")).collect()
    assert [(r["sig"], r["v"]) for r in out] == [(c[1], c[2]) for c in cases]
