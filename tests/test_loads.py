"""Loads that count what they reject, and the retained log."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from adfunnel.operators.warehouse import is_rejected, load_match_log, rejected_messages
from adfunnel.plans.stream_jobs import load_match_log_stream
from adfunnel.plans.warehouse_jobs import retain_days
from adfunnel.sources.relay import from_lines, line_counts, to_lines
from adfunnel.sources.tables import load


def put_messages(spark, folder, values):
    # Messages made up for the test.
    rows = [(0, i, dt.datetime(2025, 3, 3), value) for i, value in enumerate(values)]
    spark.createDataFrame(rows, "kafka_partition long, kafka_offset long, kafka_time timestamp_ntz, value string") \
        .coalesce(1).write.mode("append").parquet(f"{folder}/match_topic.parquet")


def test_load_resumes_and_stops_over_its_budget(spark, tmp_path):
    run = f"{tmp_path}/run"
    put_messages(spark, tmp_path, ['{"game_code":"a","ad_type":"1","last_active_time":"2025-03-03 10:00:00.5"}', "{}", "", None])
    first = load_match_log_stream(spark, str(tmp_path), 2, run).collect()
    assert sorted((r.game_code or "", r.ad_type, r.stat_day, r.last_active_time) for r in first) == [
        ("", None, None, None), ("a", 1, dt.date(2025, 3, 3), dt.datetime(2025, 3, 3, 10, 0, 0, 500000))]
    assert [tuple(r) for r in spark.read.parquet(f"{run}/batches").collect()] == [(2, 2, 0)]
    put_messages(spark, tmp_path, ['{"game_code":"b"}', "[", "1", "x"])
    with pytest.raises(StreamingQueryException, match="rejected 3 messages"):
        load_match_log_stream(spark, str(tmp_path), 2, run)
    assert spark.read.parquet(f"{run}/batches").count() == 1
    assert {r.game_code for r in load_match_log_stream(spark, str(tmp_path), 3, run).collect()} == {None, "a", "b"}


def test_a_load_of_many_files_keeps_its_budget_for_each_batch(spark, tmp_path):
    values = ["not json"] * 40 + ['{"game_code":"a"}'] * 5
    for _ in range(4):
        put_messages(spark, tmp_path, values)
    assert load_match_log_stream(spark, str(tmp_path), 50, f"{tmp_path}/run", batch_bytes=1).count() == 20
    batches = spark.read.parquet(f"{tmp_path}/run/batches").collect()
    assert [(r.loaded, r.rejected) for r in batches] == [(5, 40)] * 4


def test_a_large_file_is_loaded_in_batches_with_a_budget_each(spark, tmp_path):
    # Messages made up for the test: one in 250 is broken, 1,200 in all.
    spark.range(300_000).selectExpr(
        "id % 3 AS kafka_partition", "id AS kafka_offset", "TIMESTAMP_NTZ'2025-03-03 00:00:00' AS kafka_time",
        """if(id % 250 = 7, '{"game_code":', '{"game_code":"a"}') AS value""") \
        .coalesce(1).write.parquet(f"{tmp_path}/match_topic.parquet")
    assert load_match_log_stream(spark, str(tmp_path), run_dir=f"{tmp_path}/run").count() == 298_800
    batches = spark.read.parquet(f"{tmp_path}/run/batches").collect()
    assert [(r.loaded, r.rejected) for r in batches] == [(99_600, 400)] * 3


def test_a_load_stops_at_a_stretch_of_bad_messages_in_a_large_file(spark, tmp_path):
    put_messages(spark, tmp_path, ["{}"] * 20 + ["not json"] * 6 + ["{}"] * 34)
    with pytest.raises(StreamingQueryException, match="rejected 6 messages"):
        load_match_log_stream(spark, str(tmp_path), 5, f"{tmp_path}/run", batch_messages=20)
    assert load_match_log_stream(spark, str(tmp_path), 6, f"{tmp_path}/run", batch_messages=20).count() == 54


def test_small_files_share_the_budget_of_a_batch(spark, tmp_path):
    for _ in range(3):
        put_messages(spark, tmp_path, ["{}", "not json", "not json"])
    with pytest.raises(StreamingQueryException, match="rejected 6 messages"):
        load_match_log_stream(spark, str(tmp_path), 5, f"{tmp_path}/run")


def test_messages_are_counted_as_they_are_rejected(spark, tmp_path):
    rejected = ['{"a":"\\q"}', '{"a":"\t"}', '{"a":01}', '{"a":{"b":}}', '{"a":1,}', '{"game_code":', "[{}]", "[]", "null", '"x"', " ", "", None]
    put_messages(spark, tmp_path, [*rejected, "{}", "{} x", '{"a":NaN}', '{"game_code":{"b":1}}'])
    topic = load(spark, str(tmp_path), "match_topic")
    assert topic.where(is_rejected(F.col("value"))).count() == rejected_messages(topic).count() == len(rejected)
    assert topic.where(~is_rejected(F.col("value"))).count() == load_match_log(topic).count() == 4


def test_relay_counts_lines_that_cannot_be_read_back(spark):
    facts = spark.createDataFrame([("a", 1), ("", None), ("tab\there", 2), ("line\nend", 3)], "name string, n long")
    lines = to_lines(facts).selectExpr("explode(split(value, '\\n')) AS value")
    assert sorted(map(tuple, from_lines(lines, facts.schema).collect()), key=str) == [("a", 1), ("end", 3), (None, None)]
    assert tuple(line_counts(lines, facts.schema).first()) == (5, 2)


def test_expired_days_leave_the_retained_table(spark, odd):
    log = load(spark, odd, "app_match_log")
    table = "retained_for_test"
    for last, first_day, last_day in (("2025-03-12", "2025-03-07", "2025-03-15"), ("2025-03-16", "2025-03-11", "2025-03-19")):
        got = retain_days(spark, odd, last, 5, table)
        expected = log.where(f"stat_day BETWEEN DATE'{first_day}' AND DATE'{last_day}'")
        assert got.columns == log.columns and got.dtypes == log.dtypes
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    assert "32" in [r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect() if r.col_name == "Num Buckets"]
