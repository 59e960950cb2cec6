"""Attribution, activity and label reports against plain Python versions and rows worked out by hand."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from adfunnel.operators.asof import with_latest_before
from adfunnel.operators.shaping import extract_ad_users
from adfunnel.plans import activity
from adfunnel.plans.kept_tables import event_log_job
from adfunnel.plans.match_reports import ingest_match_topic, valid_matches
from adfunnel.sources.tables import load


def seconds(text):
    return dt.datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S") if text else None


def test_latest_row_before_each(spark):
    rows = [(1, "a", "2025-01-01 00:00:00"), (2, "a", "2025-01-01 10:00:00"), (3, "a", "2025-01-05 00:00:00"), (4, "b", "2025-01-05 00:00:00"),
            (5, "", "2025-01-05 00:00:00"), (6, None, "2025-01-05 00:00:00"), (7, "a", None), (2, "a", "2025-01-01 10:00:00")]
    seen = [("a", "2025-01-01 10:00:00", 1), ("a", "2025-01-01 10:00:00", 2), ("a", "2025-01-01 10:00:00", None),
            ("a", "2025-01-01 09:00:00", 9), ("b", "2025-01-05 00:00:01", 3), ("", "2025-01-01 00:00:00", 4), ("a", None, 5)]
    asked = spark.createDataFrame(rows, "id int, key string, time string").withColumn("time", F.col("time").cast("timestamp_ntz"))
    lookups = spark.createDataFrame(seen, "key string, time string, n int").withColumn("time", F.col("time").cast("timestamp_ntz"))
    found = with_latest_before(asked, lookups, ["key"], "time").select("id", "found.n").collect()
    assert sorted((r.id, r.n) for r in found) == [(1, None), (2, 2), (2, 2), (3, 2), (4, None), (5, None), (6, None), (7, None)]
    assert with_latest_before(asked, lookups.where("false"), ["key"], "time").where("found IS NULL").count() == len(rows)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_active_accounts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    seen = defaultdict(set)
    for r in event_log_job(spark, folder).where("event_name = 'log_in'").collect():
        if None not in (r.game_code, r.stat_day, r.account_id):
            seen[r.game_code, r.stat_day].add(r.account_id)
    expected = {(game, day): tuple(len(set().union(*(seen.get((game, day - dt.timedelta(days=i)), set()) for i in range(n)))) for n in (1, 7, 30))
                for game, day in list(seen)}
    rows = activity.active_accounts(spark, folder).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in rows} == expected and len(rows) == len(expected) > 0
