"""No single message may stop a shaping job.  All messages here are made up for the tests."""

import datetime as dt

import pytest

from adfunnel.operators import shaping as sh

BAD = [
    None, "", "{}", "[]", "null", "{\"a\":", "not json",
    '{"eventname":"pay","eventname":"login","record_time":"2025-03-03 00:00:00"}',
    '{"_accountid":"a","_accountid":"b","_eventname":"e","_time":1741000000000}',
    '{"_accountid":"a","_eventname":"e","_time":9223372036854775807,"time_stamp":9223372036854775807}',
    '{"_accountid":"a","_eventname":"e","_time":-9223372036854775808}',
    '{"_accountid":"a","_eventname":"e","_time":"soon"}',
    '{"eventname":"register","distinct_id":"d","adInfo":{"clickid":"1","aid":"2","cid":"3","campaign_id":"4"}}',
    '{"uid":null,"type":"launch","value":{"options":{"query":{"weixinadinfo":"1","gdt_vid":"2","aid":"3"}}}}',
]
JOBS = [sh.conform_sdk_events, sh.conform_game_events, sh.conform_epoch_events, sh.conform_keyed_events,
        sh.conform_keyed_epoch_events, sh.conform_installs, sh.extract_ad_users, sh.extract_launch_users,
        sh.export_track_events, sh.export_user_updates, sh.export_user_profiles, sh.rewrite_epoch_fields,
        sh.pack_json_records]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(0, i, dt.datetime(2025, 3, 3), value) for i, value in enumerate(BAD)]
    return spark.createDataFrame(rows, "kafka_partition long, kafka_offset long, kafka_time timestamp_ntz, value string")


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_message_gives_a_row_or_a_reason(job, messages):
    job(messages).collect()


def test_repeated_keys_and_unreadable_times_are_reported(messages):
    game = {r.kafka_offset: r.error for r in sh.conform_game_events(messages).collect()}
    assert game[7] == "repeated key"
    epoch = {r.kafka_offset: r.error for r in sh.conform_epoch_events(messages).collect()}
    assert epoch[8] == "repeated key"
    assert epoch[9] and epoch[10] and epoch[11]


def test_registration_without_account_has_no_account_entry(messages):
    users = sh.extract_ad_users(messages).collect()
    assert [(u.kafka_offset, u.account_infos) for u in users] == [(12, None)]
