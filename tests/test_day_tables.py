"""Tables that several runs write to."""

import datetime as dt

from pyspark.sql import functions as F

from adfunnel.operators import warehouse
from adfunnel.plans import match_reports, warehouse_jobs
from adfunnel.sinks.catalog import table_of_run
from adfunnel.sinks.registry_store import ActivationRegistry
from adfunnel.sources.tables import load


def rows(table):
    return sorted(map(str, table.collect()))


def test_a_run_replaces_its_own_day_only(spark, odd, tmp_path):
    table = f"{tmp_path}/events"
    days = ["2025-03-29", "2025-03-30"]
    first = [rows(warehouse_jobs.dedup_events(spark, odd, day, table)) for day in days]
    assert rows(warehouse_jobs.dedup_events(spark, odd, days[0], table)) == first[0]
    kept = spark.read.parquet(table)
    assert kept.count() == sum(map(len, first)) and kept.where("stat_day = '2025-03-30'").count() == len(first[1]) > 0


def test_warehouse_job_equals_its_days(spark, odd, tmp_path):
    days = [dt.date(2025, 3, 28) + dt.timedelta(days=i) for i in range(3)]
    expected = sorted(r for day in days for r in rows(warehouse_jobs.dedup_events(spark, odd, str(day))))
    for _ in range(2):
        assert rows(warehouse_jobs.warehouse_daily_job(spark, odd, days[0], days[-1], 31, f"{tmp_path}/all")) == expected
    last = warehouse_jobs.warehouse_daily_job(spark, odd, days[-1], days[-1], 1, f"{tmp_path}/all")
    assert {r.stat_day for r in last.select("stat_day").distinct().collect()} == set(days[1:])
    counts = spark.read.parquet(f"{tmp_path}/all/batches").where("source = 'topic'").collect()
    assert sum(r.loaded + r.rejected for r in counts) == load(spark, odd, "match_topic").count() and sum(r.rejected for r in counts)
    # Copies of an event lie in one bucket of the kept log.
    log = spark.table(table_of_run("match_events", f"{tmp_path}/all"))
    plan = warehouse.dedup_events(log, days[-1])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PartitionFilters: [isnotnull(stat_day" in plan


def test_changelog_in_parts_gives_one_state(spark, odd, tmp_path):
    expected = rows(match_reports.apply_registry_changelog(spark, odd))
    changes = load(spark, odd, "registry_changes")
    for name, part in (("late", "seq % 2 = 1"), ("early", "seq % 2 = 0")):
        changes.where(part).write.parquet(f"{tmp_path}/{name}/registry_changes.parquet")
    for name in ("late", "early", "late"):
        state = match_reports.apply_registry_changelog(spark, f"{tmp_path}/{name}", f"{tmp_path}/state")
    assert rows(state) == expected and expected
    kept = spark.read.parquet(f"{tmp_path}/state")
    assert kept.count() == kept.select("game_code", "distinct_id").distinct().count() > len(expected)


def test_a_kept_registry_is_read_by_bucket(spark, odd, tmp_path):
    expected = rows(match_reports.first_activation(spark, odd))
    assert rows(match_reports.first_activation(spark, odd, registry_dir=f"{tmp_path}/registry")) == expected
    again = match_reports.first_activation(spark, odd, registry_dir=f"{tmp_path}/registry")
    assert again.where("is_new AND game_code <> '' AND distinct_id <> ''").count() == 0
    registry = ActivationRegistry(spark, f"{tmp_path}/registry")
    device = registry.read().limit(1)
    found = registry.lookup(device)
    assert found.select(F.input_file_name()).distinct().count() < len(registry.read().inputFiles())
    assert "PartitionFilters: [isnotnull(bucket" in found._jdf.queryExecution().executedPlan().toString()
    assert found.join(device, ["game_code", "distinct_id"], "left_semi").count() == 1
