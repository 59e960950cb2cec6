"""Jobs over a topic of a few messages, with results worked out by hand.  All messages are made up for the tests."""

import datetime as dt
import json
from collections import Counter

import pytest

from adfunnel.plans import match_reports, stream_jobs, tracking_jobs, warehouse_jobs
from adfunnel.sources.tables import load

DAY, OLD = dt.date(2025, 3, 29), dt.date(2025, 3, 24)
ACCOUNT = {"register_time": "2025-03-29 11:00:00", "first_pay_time": "2025-03-29 12:00:00", "last_pay_amount": 6.5}
BASE = {"game_code": "g", "distinct_id": "d", "account_id": "a", "account_infos": {"a": json.dumps(ACCOUNT)}, "ad_type": 1,
        "ad_plat": "2", "ad_properties": {"weixinadinfo": "111.x"}, "monitor_id": 7,
        "state_properties": {"device_os": "Android 14", "match_state": "1", "first_time_active_time": "2025-03-29 10:00:00"},
        "last_event_properties": {"role_id": "r"}}


def message(event, time, **changes):
    return json.dumps(BASE | {"last_active_event": event, "last_active_time": time} | changes)


@pytest.fixture(scope="module")
def tables(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    values = [message("install_active", "2025-03-29 10:00:00"), message("register", "2025-03-29 11:00:00"),
              message("purchase", "2025-03-29 12:00:00"), message("log_in", "2025-03-24 09:00:00", account_id="b"),
              message("log_in", "2025-03-29 10:30:00", ad_plat=""), message("log_in", "soon"), message(None, "2025-03-29 10:30:00"), "{"]
    rows = [(0, i, dt.datetime(2025, 3, 30), v) for i, v in enumerate(values)]
    rows.append(rows[2])  # the purchase is delivered twice
    columns = "kafka_partition long, kafka_offset long, kafka_time timestamp_ntz, value string"
    spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{folder}/match_topic.parquet")
    registry = load(spark, odd, "install_registry").limit(0)
    registry.write.parquet(f"{folder}/install_registry.parquet")
    load(spark, odd, "app_match_log").limit(0).write.parquet(f"{folder}/app_match_log.parquet")

    def image(time):
        return ("g", "d", time, "") if time else None

    changes = [("c", 1, None, image("2025-01-01 00:00:00")), ("d", 3, image("2025-01-01 00:00:00"), None),
               ("c", 4, None, image("2025-02-02 00:00:00")), ("u", 2, None, image("2025-01-05 00:00:00"))]
    side = "struct<game_code:string,distinct_id:string,last_active_time:string,jsonstr:string>"
    spark.createDataFrame(changes, f"op string, seq long, before {side}, after {side}").write.parquet(f"{folder}/registry_changes.parquet")
    return folder


def test_reports_count_a_redelivered_purchase_once(spark, tables):
    paid_twice, paid_once = (f(spark, tables).collect() for f in (match_reports.daily_overview, match_reports.daily_overview_deduped))
    assert [(r.stat_day, r.ad_uniqid, r.new_pay_amount) for r in paid_twice] == [(DAY, "111", 1300)]
    row = paid_once[0].asDict()
    assert {k: v for k, v in row.items() if v} == {
        "stat_day": DAY, "ad_uniqid": "111", "client": "mp", "monitor_id": 7, "ad_id": "111", "new_active": 1, "new_reg": 1,
        "new_account": 1, "new_pay_user": 1, "new_pay_amount": 650, "new_pay_amount_android": 650, "first_pay_amount": 650,
        "new_pay_user_by_device": 1}
    both = warehouse_jobs.unified_daily_overview(spark, tables).collect()
    assert [(r.stat_day, r.ad_uniqid, r.new_pay_amount, r.new_pay_user) for r in both] == [(DAY, "111", 6.5, 1)]


def test_rejected_messages_are_set_aside_and_counted(spark, tables, tmp_path):
    rows = match_reports.quarantine_match_messages(spark, tables, str(tmp_path)).collect()
    assert {r.kafka_offset: r.reason for r in rows} == {4: "no_ad_plat", 5: "no_time", 6: "no_event", 7: "not_json"}
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/counts").collect()} == {(r.reason, 1) for r in rows}


def test_first_activation_follows_the_changelog(spark, tables):
    found = match_reports.first_activation_from_changelog(spark, tables).collect()
    assert [tuple(r) for r in found] == [("g", "d", dt.datetime(2025, 2, 2), False)]


def test_raw_messages_are_unchanged(spark, odd):
    stored = load(spark, odd, "sdk_event_log").select("kafka_partition", "kafka_offset", "kafka_time", "value")
    assert Counter(map(tuple, match_reports.ingest_raw_sdk_log(spark, odd).collect())) == Counter(map(tuple, stored.collect()))


def test_tracking_events_reach_the_topic_once(spark, odd, tmp_path):
    events = tracking_jobs.flatten_tracking(spark, odd).collect()
    relayed = stream_jobs.tracking_relay_job(spark, odd, run_dir=f"{tmp_path}/run")
    again = stream_jobs.tracking_relay_job(spark, odd, run_dir=f"{tmp_path}/run")
    assert relayed.count() == again.count() == len(events) > 0

    expected = Counter(json.dumps({k: v for k, v in e.asDict().items() if v is not None}, sort_keys=True) for e in events)
    for lines in (tracking_jobs.publish_records(spark, odd), spark.read.text(f"{tmp_path}/run/topic").select("value")):
        assert Counter(json.dumps(json.loads(r.value), sort_keys=True) for r in lines.collect()) == expected
