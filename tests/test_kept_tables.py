"""Jobs that keep a table, against plain Python versions and over repeated runs."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from adfunnel.operators.profiles import current_properties, property_updates
from adfunnel.plans import kept_tables
from adfunnel.plans.match_reports import valid_matches
from adfunnel.sources.tables import load

LOG = "kafka_partition bigint, kafka_offset bigint, value string"


def usable_update(text):
    def unique(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        found = json.loads(text, object_pairs_hook=unique, parse_float=Decimal, parse_int=Decimal)
    except (TypeError, ValueError):
        return None
    good = isinstance(found, dict) and found.get("uid") not in (None, "") and isinstance(found.get("ts"), Decimal) \
        and isinstance(found.get("value"), dict) and found.get("type") in ("user_set", "user_setOnce", "user_add")
    return found if good else None


def folded(rows):
    """The updates applied one by one."""
    updates = [(int(u["ts"]), p, o, u) for p, o, u in {(r[0], r[1]): (r[0], r[1], usable_update(r[2])) for r in rows}.values() if u]
    state = {}
    for ts, _, _, update in sorted(updates, key=lambda u: u[:3]):
        for name, value in update["value"].items():
            key, number = (str(update["uid"]), name), isinstance(value, Decimal)
            if value is None or update["type"] == "user_setOnce" and key in state:
                continue
            if update["type"] == "user_add":
                old = state.get(key, (Decimal(0), 0))[0]
                if not number or not isinstance(old, Decimal):
                    continue
                value = old + value
            state[key] = value, ts
    return state


def as_state(table):
    return {(r.account_id, r.property): (json.loads(r.value, parse_float=Decimal, parse_int=Decimal), r.updated_ts)
            for r in table.collect()}


def test_properties_of_made_up_updates(spark):
    # Made up for the test: all update types in odd orders, with values that can't be added.
    updates = [("user_add", 5, {"n": 2, "s": 1}), ("user_setOnce", 1, {"n": 0.1, "s": "x"}), ("user_add", 2, {"n": 0.2, "z": -3}),
               ("user_set", 3, {"n": 10, "z": None}), ("user_add", 4, {"n": "7", "o": {"a": 1}}), ("user_set", 4, {"l": [1, None]}),
               ("user_add", 6, {"z": 3}), ("launch", 9, {"n": 0}), ("user_setOnce", 9, {"n": 1, "": True})]
    rows = [(0, i, json.dumps({"uid": "a", "type": t, "ts": ts, "value": v})) for i, (t, ts, v) in enumerate(updates)]
    rows += [(1, 0, '{"uid":"a","uid":"b","type":"user_set","ts":1,"value":{"q":1}}'), (1, 1, None), (1, 2, "[]"), (1, 3, '{"uid":')]
    rows += [(1, 4, '{"uid":"a","type":"user_set","ts":"1","value":{"q":1}}'), (1, 5, '{"uid":"","type":"user_set","ts":1,"value":{"q":1}}'),
             (1, 6, '{"uid":"a","type":"user_set","ts":1,"value":"q"}'), (1, 7, '{"uid":7,"type":"user_set","ts":1,"value":{"q":{"r":1}}}')]
    expected = folded(rows)
    assert expected[("a", "n")] == (12, 5) and expected[("a", "z")] == (0, 6)
    assert as_state(current_properties(property_updates(spark.createDataFrame(rows, LOG)))) == expected


def test_numbers_add_up_exactly(spark):
    # Made up for the test: numbers with many digits, and very large and small ones.
    cases = {"long": ["0.12345678901234", "0.1"], "large": ["1e30", "1"], "mixed": ["-3", "0.25", "0.75", "1E-20"],
             "whole": ["123456789012345678901234567890", "5"], "none": ["0.10"]}
    rows = [(0, 10 * i + j, f'{{"uid":"a","type":"user_add","ts":{j + 1},"value":{{"{name}":{text}}}}}')
            for i, (name, texts) in enumerate(cases.items()) for j, text in enumerate(texts)]
    got = {name: value for (_, name), (value, _) in as_state(current_properties(property_updates(spark.createDataFrame(rows, LOG)))).items()}
    assert got == {"long": Decimal("0.22345678901234"), "large": 10 ** 30 + 1, "mixed": Decimal("-1.99999999999999999999"),
                   "whole": 123456789012345678901234567895, "none": Decimal("0.1")}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_user_profiles(spark, request, tmp_path, tables):
    folder = request.getfixturevalue(tables)
    rows = load(spark, folder, "user_updates").select("kafka_partition", "kafka_offset", "value").collect()
    expected = folded([tuple(r) for r in rows])
    for _ in range(2):
        assert as_state(kept_tables.user_profile_job(spark, folder, f"{tmp_path}/profiles")) == expected


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_registry_keeps_what_each_day_stored(spark, request, tmp_path, tables):
    folder = request.getfixturevalue(tables)
    arrival = {(r.kafka_partition, r.kafka_offset): r.kafka_time.date() for r in load(spark, folder, "match_topic").collect()}
    known = {(r.game_code, r.distinct_id) for r in load(spark, folder, "install_registry").collect()}
    installs = {}
    for r in valid_matches(spark, folder).where("last_active_event = 'install_active'").collect():
        installs.setdefault(arrival[r.kafka_partition, r.kafka_offset], []).append(r)
    expected = {}
    for day in sorted(installs):
        stored = set(expected)
        for r in installs[day]:
            key = r.game_code, r.distinct_id
            if all(key) and key not in known and key not in stored:
                expected[key] = min(expected.get(key, (r.last_active_time, day)), (r.last_active_time, day))
    for _ in range(2):
        rows = kept_tables.registry_daily_job(spark, folder, f"{tmp_path}/registry").collect()
        assert len(rows) == len(known) + len(expected)
        assert {(r.game_code, r.distinct_id): (r.first_time_active_time, r.stored_on) for r in rows if r.stored_on} == expected


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_event_log_has_every_message_once(spark, request, tmp_path, tables):
    folder = request.getfixturevalue(tables)
    sources = {"sdk": "sdk_event_log", "server": "epoch_event_log", "tracking": "tracking_envelopes"}
    messages = {(s, r[0], r[1]): r[2] for s, table in sources.items()
                for r in load(spark, folder, table).select("kafka_partition", "kafka_offset", "value").collect()}
    for _ in range(2):
        rows = kept_tables.event_log_job(spark, folder, str(tmp_path)).collect()
        rejected = spark.read.parquet(f"{tmp_path}/rejected").collect()
        keys = [(r.source, r.kafka_partition, r.kafka_offset) for r in rows + rejected]
        assert len(keys) == len(messages) and set(keys) == set(messages)
    assert all(r.reason for r in rejected)
    assert not {"login", "role_login", "pay", "recharge", "install"} & {r.event_name for r in rows}
    for r in rows:
        raw = json.loads(messages[r.source, r.kafka_partition, r.kafka_offset])
        if r.source == "server":
            time = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=raw["_time"])
            assert (r.event_time, r.stat_day, r.game_code) == (time, time.date(), "sxg") and r.device_properties is None
        assert r.account_id != "" and r.distinct_id != "" and isinstance(json.loads(r.event_properties), dict)
