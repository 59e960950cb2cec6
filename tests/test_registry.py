import datetime as dt
import tempfile

from adfunnel.operators.registry import apply_changelog, first_activation
from adfunnel.sinks.registry_store import ActivationRegistry

INSTALLS = "game_code string, distinct_id string, last_active_time timestamp_ntz"
REGISTRY = "game_code string, distinct_id string, last_active_time string, jsonstr string"


def test_stored_time_never_changes_and_new_keys_take_the_earliest(spark):
    installs = spark.createDataFrame([
        ("g", "stored", dt.datetime(2025, 3, 1, 8)),
        ("g", "new", dt.datetime(2025, 3, 5, 9)), ("g", "new", dt.datetime(2025, 3, 4, 9)),
        ("g", "", dt.datetime(2025, 3, 4, 9)), (None, "x", dt.datetime(2025, 3, 4, 9)),
        ("g", "New", dt.datetime(2025, 3, 6, 9)),
    ], INSTALLS)
    registry = spark.createDataFrame([("g", "stored", "2025-03-02 00:00:00", "")], REGISTRY)
    out = {(r["game_code"], r["distinct_id"]): r for r in first_activation(installs, registry).collect()}
    assert out[("g", "stored")]["first_time_active_time"] == dt.datetime(2025, 3, 2)
    assert not out[("g", "stored")]["is_new"]
    assert out[("g", "new")]["first_time_active_time"] == dt.datetime(2025, 3, 4, 9)
    assert out[("g", "New")]["is_new"]
    assert out[("g", "")]["first_time_active_time"] == dt.datetime(1970, 1, 1)
    assert out[(None, "x")]["first_time_active_time"] == dt.datetime(1970, 1, 1)


def test_registry_stores_new_devices_once(spark):
    root = tempfile.mkdtemp(prefix="registry-test-")
    installs = spark.createDataFrame([("g", "d1", dt.datetime(2025, 3, 4, 9)),
                                      ("g", "", dt.datetime(2025, 3, 4, 9))], INSTALLS)
    reg = ActivationRegistry(spark, f"{root}/registry")
    reg.seed(spark.createDataFrame([("g", "d0", "2025-03-01 00:00:00", "")], REGISTRY))
    first = reg.resolve(installs, f"{root}/stage")
    assert {r["distinct_id"]: r["is_new"] for r in first.collect()}["d1"]
    assert reg.read().count() == 2
    again = reg.resolve(installs, f"{root}/stage")
    assert not {r["distinct_id"]: r["is_new"] for r in again.collect()}["d1"]
    assert reg.read().count() == 2


CHANGES = ("op string, seq bigint, before struct<game_code:string,distinct_id:string,last_active_time:string,"
           "jsonstr:string>, after struct<game_code:string,distinct_id:string,last_active_time:string,jsonstr:string>")


def test_changelog_keeps_deletes_against_late_updates(spark):
    img = lambda d, t: ("g", d, t, "{}")
    rows = [("r", 1, None, img("a", "2025-01-01 00:00:00")), ("r", 2, None, img("b", "2025-01-02 00:00:00")),
            ("d", 5, img("a", "2025-01-01 00:00:00"), None),
            ("u", 4, img("a", "2025-01-01 00:00:00"), img("a", "2025-01-03 00:00:00")),
            ("u", 6, img("b", "2025-01-02 00:00:00"), img("b", "2025-01-05 00:00:00")),
            ("u", 6, img("b", "2025-01-02 00:00:00"), img("b", "2025-01-05 00:00:00"))]
    state = apply_changelog(spark.createDataFrame(rows, CHANGES)).collect()
    assert [(r["distinct_id"], r["last_active_time"], r["seq"]) for r in state] == [("b", "2025-01-05 00:00:00", 6)]
