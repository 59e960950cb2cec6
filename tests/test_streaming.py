"""Streaming jobs over several batches, late rows, restarts and replays.  All rows written here are made up for the tests."""

import datetime as dt

import pytest
from adfunnel.plans import stream_jobs
from adfunnel.plans.match_reports import report_facts
from adfunnel.sources.tables import load
from adfunnel.streaming.counters import run_word_count, windowed_counts
from adfunnel.streaming.first_seen import remember_first_seen

AS_OF = "2025-03-31 00:00:00"


def replay_last_batch(folder):
    """Forgets that the last batch was committed, as a stop right before that would."""
    last = max((p for p in (folder / "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    for path in (last, last.with_name(f".{last.name}.crc")):
        path.rename(folder / f"forgotten{path.suffix}-{last.name}")


@pytest.fixture(scope="module")
def relay(spark, odd, tmp_path_factory):
    """Report facts in three files, the latest events first."""
    path = str(tmp_path_factory.mktemp("relay") / "facts")
    facts = report_facts(spark, odd)
    for low, high in ((20, 99), (10, 20), (0, 10)):
        facts.where(f"day(last_active_time) >= {low} AND day(last_active_time) < {high}").coalesce(1).write.mode("append").parquet(path)
    return path


def streamed(spark, path):
    return spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", 1).parquet(path)


def test_late_words_are_added_to_stored_counts(spark, tmp_path):
    t = dt.datetime(2025, 3, 3, 0, 0, 1)
    batches = [[(t, "a b  "), (t, " a"), (t, "")], [(t + dt.timedelta(days=9), "a"), (t + dt.timedelta(seconds=6), "A\tb   ")],
               [(t + dt.timedelta(seconds=3), "a")]]
    schema = "line_time timestamp_ntz, value string"
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/lines")
        lines = spark.readStream.schema(schema).parquet(f"{tmp_path}/lines")
        run_word_count(spark, lines, f"{tmp_path}/job")
    replay_last_batch(tmp_path / "job" / "checkpoint")
    got = {(r.window_start.day, r.window_start.second, r.word): r.word_count for r in run_word_count(spark, lines, f"{tmp_path}/job").collect()}
    assert got == {(3, 0, "a"): 3, (3, 0, "b"): 1, (3, 0, ""): 2, (3, 5, "A\tb"): 1, (12, 0, "a"): 1}
    assert windowed_counts(spark.read.parquet(f"{tmp_path}/lines")).count() == len(got)


def test_first_seen_devices_are_remembered(spark, tmp_path):
    def install(device, day, event="install_active"):
        return (f'{{"game_code":"g","distinct_id":"{device}","ad_plat":"2","last_active_event":"{event}",'
                f'"last_active_time":"2025-03-{day:02} 08:00:00"}}')

    registry = spark.createDataFrame([("g", "old", "2025-01-01 00:00:00", "")], "game_code string, distinct_id string, last_active_time string, jsonstr string")
    schema = "kafka_partition long, kafka_offset long, kafka_time timestamp_ntz, value string"
    batches = [[install("old", 2), install("a", 5), install("a", 4), install("b", 6, "log_in"), install("", 1), "{"],
               [install("a", 3), install("b", 7)], [install("c", 9)]]
    for i, values in enumerate(batches):
        rows = [(i, n, dt.datetime(2025, 3, 9), v) for n, v in enumerate(values)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
        # Only the first run reads the registry.
        messages = spark.readStream.schema(schema).parquet(f"{tmp_path}/topic")
        found = remember_first_seen(messages, registry if i == 0 else registry.where("false"), f"{tmp_path}/job")
    replay_last_batch(tmp_path / "job" / "checkpoint")
    found = remember_first_seen(messages, registry, f"{tmp_path}/job")
    assert {r.distinct_id: str(r.first_time_active_time)[:10] for r in found.collect()} == {
        "old": "2025-01-01", "a": "2025-03-04", "b": "2025-03-07", "c": "2025-03-09"}


def test_landed_clicks_enter_the_catalog_batch_by_batch(spark, odd, tmp_path):
    clicks = load(spark, odd, "callback_log")
    partitions = []
    for part in (0, 1):
        clicks.where(f"pmod(kafka_offset, 2) = {part}").coalesce(1).write.mode("append").parquet(f"{tmp_path}/callback_log.parquet")
        got = stream_jobs.land_click_log(spark, str(tmp_path), run_dir=f"{tmp_path}/run", table="clicks_for_test")
        partitions.append({r.partition for r in spark.sql("SHOW PARTITIONS clicks_for_test").collect()})
    assert all(p.startswith("batch_id=0/dt=") for p in partitions[0]) and partitions[0] < partitions[1]
    assert {p[:10] for p in partitions[1]} == {"batch_id=0", "batch_id=1"}
    replay_last_batch(tmp_path / "run" / "checkpoint")
    spark.sql("DROP TABLE clicks_for_test")  # as in a new session whose catalog starts empty
    got = stream_jobs.land_click_log(spark, str(tmp_path), run_dir=f"{tmp_path}/run", table="clicks_for_test")
    assert {r.partition for r in spark.sql("SHOW PARTITIONS clicks_for_test").collect()} == partitions[1]
    assert sorted(r.info or "" for r in got.collect()) == sorted(r.value or "" for r in clicks.collect())
    assert (tmp_path / "run" / "clicks" / "_SUCCESS").exists()
