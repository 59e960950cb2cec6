"""Warehouse projections and de-duplication, worked out by hand.  All rows are made up for the tests."""

import datetime as dt
import json

import pytest

from adfunnel.operators import warehouse as wh
from adfunnel.sources.messages import MATCH_FIELDS

DAY, NOON = dt.date(2025, 3, 3), dt.datetime(2025, 3, 3, 12)
ACCOUNT = {"register_time": "2025-03-02 01:00:00", "first_pay_time": None, "last_pay_amount": 6.5}
RECORD = {
    "game_code": "g", "distinct_id": "d", "account_id": "a", "account_infos": json.dumps({"a": json.dumps(ACCOUNT)}), "ad_type": 1,
    "last_active_time": NOON, "last_active_event": "purchase", "monitor_id": 7, "stat_day": DAY, "update_at": NOON,
    "kafka_event_time": NOON, "kafka_partition": 0, "kafka_offset": 1}


@pytest.fixture
def log(spark):
    types = {"ad_type": "long", "monitor_id": "long", "ad_time": "timestamp_ntz", "last_active_time": "timestamp_ntz",
             "stat_day": "date", "update_at": "timestamp_ntz", "kafka_event_time": "timestamp_ntz", "kafka_partition": "long",
             "kafka_offset": "long"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in wh.LOG_COLUMNS)
    assert set(MATCH_FIELDS) < set(wh.LOG_COLUMNS)

    def build(*changes, **common):
        rows = [RECORD | common | change for change in changes]
        return spark.createDataFrame([tuple(r.get(c) for c in wh.LOG_COLUMNS) for r in rows], schema)

    return build


def test_mini_game_ids(log):
    tencent = {"weixinadinfo": "11.22.33", "campaign_id": 4, "creative_id": "5", "ad_id": "6"}
    state = json.dumps({"device_os": "iPhone IOS 17", "match_state": "2", "first_time_active_time": "2025-03-01 00:00:00.000"})
    rows = wh.mini_events(log(
        {"ad_plat": "2"}, {"ad_plat": "1"}, {"ad_plat": ""}, {"ad_plat": None}, {"ad_plat": "2", "last_active_event": None},
        {"ad_plat": "2", "last_active_time": None}, ad_properties=json.dumps(tencent), state_properties=state)).collect()
    assert [(r.ad_plat, r.ad_uniqid, r.ad_id, r.adcreative_id, r.campaign_id) for r in rows] == [
        ("2", "11", "11", "5", "4"), ("1", "5", "6", "5", "4")]
    assert {(r.client, r.os, r.match_state, r.first_time_active_time, r.register_time, r.first_pay_time, r.last_pay_amount, r.stat_day)
            for r in rows} == {("mp", "ios", 2, dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2, 1), None, 6.5, DAY)}


def test_app_ids(log):
    ads = json.dumps({"ad_id": "1", "adgroup_id": "2", "cid": "3", "aid": "4", "campaign_id": "5"})
    rows = wh.app_events(log({"ad_plat": "mp"}, {"ad_plat": "1"}, ad_properties=ads,
                             last_event_properties='{"device_os":"HarmonyOS"}')).collect()
    assert [(r.client, r.os, r.ad_uniqid, r.ad_id, r.adcreative_id) for r in rows] == [
        ("app", "unknown", "1", "2", "1"), ("app", "unknown", "3", "4", "3")]


def test_last_loaded_copy_stays(log):
    later = NOON + dt.timedelta(hours=1)
    ads = [json.dumps({"cid": "1", "n": n}) for n in range(3)]
    events = wh.app_events(log(
        {"ad_properties": ads[2]}, {"ad_properties": ads[0], "update_at": later}, {"ad_properties": ads[1], "update_at": later},
        {"ad_properties": ads[0], "account_id": None}, {"ad_properties": ads[1], "account_id": None},
        {"ad_properties": "{}", "account_id": "no ad"},
        {"ad_properties": ads[0], "last_active_time": NOON + dt.timedelta(days=1)}, ad_plat="1"))
    kept = {(r.account_id, r.ad_properties) for r in wh.dedup_events(events, DAY).collect()}
    assert kept == {("a", ads[1]), (None, ads[1])}
    newest = wh.latest_ad_sample(events).collect()
    assert [(r.game_code, r.client, r.ad_plat, r.ad_properties) for r in newest] == [("g", "app", "1", ads[0])]


def test_one_row_for_each_offset(log):
    rows = wh.app_events(log({}, {"update_at": NOON + dt.timedelta(hours=1)}, {"kafka_offset": 2}, ad_plat="1",
                             ad_properties='{"cid":"1"}'), keep_kafka=True)
    assert sorted((r.kafka_offset, r.update_at.hour) for r in wh.dedup_offsets(rows, DAY).collect()) == [(1, 13), (2, 12)]
