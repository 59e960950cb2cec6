"""The streaming job from the match topic to the keyed report tables.

A device that the registry held at the start keeps its stored first activation; any other has its earliest install in the
whole topic.  An install that arrives late can thus move a device's first activation to an earlier day, so a batch changes
the days of its own events and those from which such devices move away.  Only these are worked out again, from the landed
facts of their partitions.  Any split of the topic into batches, a restart or a replay gives the same tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adfunnel.operators import facts as fx
from adfunnel.operators import reports as rp
from adfunnel.operators.registry import KEY, first_activation, usable_key
from adfunnel.plans.report_tables import daily_table, shared_hourly_table, upsert_daily, write_cohort_side, write_hourly_side
from adfunnel.sinks.keyed import KeyedTable, read_if_exists
from adfunnel.sinks.registry_store import ActivationRegistry, device_bucket, install_rows
from adfunnel.sources.messages import ingest_json
from adfunnel.sources.relay import to_lines
from adfunnel.streaming.runner import run_batches

FIRSTS = "game_code string, distinct_id string, first_time_active_time timestamp_ntz"
FIRST_BUCKETS = 16


def earliest(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.union(new.select(*old.columns)).groupBy(*KEY).agg(F.min("first_time_active_time").alias("first_time_active_time"))


class MatchTopicJob:
    """One read of the match topic feeding the daily report, hourly report and fact relay."""

    def __init__(self, spark: SparkSession, run_dir: str, seed_registry: DataFrame, *, as_of,
                 hourly: bool = False, horizon_hours: float = 120, hourly_horizon_hours: float = 72):
        self.spark, self.root, self.as_of = spark, run_dir.rstrip("/"), as_of
        self.horizon, self.hourly_horizon = horizon_hours, hourly_horizon_hours
        self.at_start = ActivationRegistry(spark, f"{self.root}/registry_at_start")
        self.at_start.seed(seed_registry)
        self.registry = ActivationRegistry(spark, f"{self.root}/registry", self.at_start)
        self.landed = f"{self.root}/landed"
        self.firsts = KeyedTable(spark, f"{self.root}/first_installs", KEY, FIRSTS, device_bucket(FIRST_BUCKETS))
        self.daily_table = daily_table(spark, f"{self.root}/daily")
        self.hourly_table = shared_hourly_table(spark, f"{self.root}/hourly") if hourly else None
        self.corrupt_counts: dict[int, int] = {}

    def _changed_days(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Pairs of an activation day and an event day whose figures the batch changes.

        The days that devices move away from are written before the first installs change, so a replay finds the same.
        """
        installs = install_rows(rows)
        new = first_activation(installs, self.at_start.lookup(installs)).where(usable_key())
        left = f"{self.root}/left_days/batch_id={batch_id}"
        if read_if_exists(self.spark, left) is None:
            moved = new.join(self.firsts.read().withColumnRenamed("first_time_active_time", "before"), KEY) \
                .where("first_time_active_time < before")
            moved.select(F.to_date("before").alias("activation_day"), F.to_date("before").alias("stat_day")).distinct() \
                .coalesce(1).write.parquet(left)
        self.firsts.merge(new.select(*KEY, "first_time_active_time"), earliest)
        own = fx.with_first_activation(rows, self.firsts.read()) \
            .select(F.to_date("first_time_active_time").alias("activation_day"), "stat_day").distinct()
        own.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/event_days/batch_id={batch_id}")
        return self.spark.read.parquet(left, f"{self.root}/event_days/batch_id={batch_id}")

    def facts(self, days: Iterable[dt.date]) -> DataFrame:
        """The landed facts of some days, read from their partitions alone."""
        landed = self.spark.read.schema(self.schema).parquet(self.landed).where(F.col("stat_day").isin(list(days)))
        return fx.with_first_activation(landed, self.firsts.read())

    def event_days(self, activation_days: Iterable[dt.date]) -> set[dt.date]:
        """The days that can hold events of devices first active on the given days."""
        index = self.spark.read.parquet(f"{self.root}/event_days").where(F.col("activation_day").isin(list(activation_days)))
        found = {r[0] for r in index.select("stat_day").distinct().collect()}
        # Installs of a device that moved here lie within a day of its first one.
        return found.union(*({day, day + dt.timedelta(days=1)} for day in activation_days)) - {None}

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        counts = Observation()
        records = ingest_json(batch).observe(counts, F.count_if("corrupt").alias("corrupt"))
        facts = fx.record_facts(fx.usable_matches(records))
        facts.write.mode("overwrite").partitionBy("stat_day").parquet(f"{self.landed}/batch_id={batch_id}")
        self.corrupt_counts[batch_id] = counts.get["corrupt"]
        self.schema = facts.schema
        mine = self.spark.read.schema(self.schema).parquet(f"{self.landed}/batch_id={batch_id}")
        changed = self._changed_days(mine, batch_id).collect()
        self.registry.resolve(install_rows(mine), f"{self.root}/stage/{batch_id}-{uuid.uuid4().hex[:6]}")
        relay = fx.with_first_activation(mine, self.firsts.read())
        to_lines(relay).write.mode("overwrite").text(f"{self.root}/relay/batch_id={batch_id}")

        def recent(days: Iterable[dt.date | None], horizon: float) -> list[dt.date]:
            return sorted({d for d in days if d and d >= fx.horizon_start(self.as_of, horizon)})

        if days := recent((r["stat_day"] for r in changed), self.horizon):
            upsert_daily(self.daily_table, rp.daily_overview(self.facts(days), self.as_of, self.horizon))
        if self.hourly_table:
            if days := recent((r["stat_day"] for r in changed), self.hourly_horizon):
                write_hourly_side(self.hourly_table, rp.hourly_overview(self.facts(days), self.as_of, self.hourly_horizon))
            if days := recent((r["activation_day"] for r in changed), self.hourly_horizon):
                cohort = rp.cohort_24h(self.facts(self.event_days(days)), self.as_of, self.hourly_horizon)
                write_cohort_side(self.hourly_table, cohort.where(F.col("stat_day").isin(days)), whole_days=days)

    def run(self, stream: DataFrame) -> None:
        run_batches(stream, self.handle, f"{self.root}/checkpoint")
