"""Warehouse jobs over the mini-game and app match logs."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adfunnel.operators import reports as rp
from adfunnel.operators import warehouse as wh
from adfunnel.operators.facts import horizon_start
from adfunnel.sinks.catalog import open_table, replace_partitions, table_of_run
from adfunnel.sinks.day_table import DayTable
from adfunnel.sources.tables import load, stream_table
from adfunnel.streaming.runner import run_batches
from adfunnel.workspace import new_run_dir

DAY = "2025-03-30"
ACCOUNT_BUCKETS = 32


def load_match_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.load_match_log(load(spark, tables_dir, "match_topic"))


def _unified(spark, tables_dir) -> DataFrame:
    return wh.unified_events(load_match_log(spark, tables_dir), load(spark, tables_dir, "app_match_log"))


def mini_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.mini_events(load_match_log(spark, tables_dir))


def app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.app_events(load(spark, tables_dir, "app_match_log"))


def unified_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _unified(spark, tables_dir)


def _replaced_day(spark: SparkSession, job: str, rows: DataFrame, day, table_dir: str | None) -> DataFrame:
    table = DayTable(spark, table_dir or f"{new_run_dir(spark, job)}/table", rows.schema)
    table.replace_day(rows, day)
    return table.read().where(F.col("stat_day") == F.lit(day).cast("date"))


def load_events(spark: SparkSession, tables_dir: str, run_dir: str) -> str:
    """Loads what is new in both match logs into the event log of ``run_dir`` and returns its catalog table.

    The log has day partitions and, in each, buckets by account, which the key of an event contains.  So copies of an event
    lie in one bucket, and de-duplication needs no shuffle.  A batch that a stop makes Spark repeat only adds such copies.
    The folder ``batches`` says how many messages of the topic each batch loaded and rejected.
    """
    table = table_of_run("match_events", run_dir)

    def loader(shape: Callable[[DataFrame, Observation], DataFrame], source: str) -> Callable[[DataFrame, int], None]:
        def handle(batch: DataFrame, batch_id: int) -> None:
            counts = Observation()
            events = shape(batch, counts).where("ad_uniqid IS NOT NULL AND stat_day IS NOT NULL")
            events = events.select(*(c for c in events.columns if c != "stat_day"), "stat_day")
            open_table(spark, table, f"{run_dir}/events", events.schema, ["stat_day"], buckets=(ACCOUNT_BUCKETS, "account_id"))
            events.repartition("stat_day", F.pmod(F.hash("account_id"), F.lit(ACCOUNT_BUCKETS))) \
                .write.mode("append").insertInto(table)
            spark.createDataFrame([(counts.get["loaded"], counts.get["rejected"])], "loaded long, rejected long") \
                .write.mode("overwrite").parquet(f"{run_dir}/batches/source={source}/batch_id={batch_id}")

        return handle

    def app_rows(log: DataFrame, counts: Observation) -> DataFrame:
        return wh.app_events(log.observe(counts, F.count("*").alias("loaded"), F.lit(0).cast("long").alias("rejected")))

    run_batches(stream_table(spark, tables_dir, "match_topic"),
                loader(lambda batch, counts: wh.mini_events(wh.load_match_log(batch, counts)), "topic"), f"{run_dir}/checkpoint_topic")
    run_batches(stream_table(spark, tables_dir, "app_match_log"), loader(app_rows, "app"), f"{run_dir}/checkpoint_app")
    return table


def dedup_events(spark: SparkSession, tables_dir: str, day=DAY, table_dir: str | None = None) -> DataFrame:
    """The day's events without copies, as written to that day of the table in ``table_dir`` (a new one by default)."""
    return _replaced_day(spark, "dedup_events", wh.dedup_events(_unified(spark, tables_dir), day), day, table_dir)


def dedup_offsets(spark: SparkSession, tables_dir: str, day=DAY, table_dir: str | None = None) -> DataFrame:
    """The day's app messages, each once, as written to that day of the table in ``table_dir`` (a new one by default)."""
    rows = wh.dedup_offsets(wh.app_events(load(spark, tables_dir, "app_match_log"), keep_kafka=True), day)
    return _replaced_day(spark, "dedup_offsets", rows, day, table_dir)


def retain_days(spark: SparkSession, tables_dir: str, as_of_day=DAY, keep_days: int = 31,
                table: str | None = None) -> DataFrame:
    """The app log as a catalog table of day partitions with 32 buckets by account, without expired days.

    Naming the ``table`` of an earlier run replaces the days that the log has and drops those that have expired since.  The
    table is external: its expired partitions leave the catalog, and their files are left to the storage's own lifecycle.
    """
    log = load(spark, tables_dir, "app_match_log")
    rows = wh.retain_days(log, as_of_day, keep_days)
    # One task writes a bucket, so a day has as many files as buckets; only a hot account's is larger.
    placed = rows.repartition("stat_day", F.pmod(F.hash("account_id"), F.lit(ACCOUNT_BUCKETS)))
    if table and spark.catalog.tableExists(table):
        columns = spark.table(table).columns
        replace_partitions(placed.select(*columns), table)
    else:
        table = table or f"retained_{uuid.uuid4().hex[:12]}"
        (placed.write.partitionBy("stat_day").bucketBy(ACCOUNT_BUCKETS, "account_id")
         .option("path", f"{new_run_dir(spark, 'retain_days')}/log").saveAsTable(table))
    wh.drop_expired_days(spark, table, *wh.retained_range(as_of_day, keep_days))
    return spark.table(table).select(*log.columns)


def latest_ad_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.latest_ad_sample(_unified(spark, tables_dir))


def unified_daily_overview(spark: SparkSession, tables_dir: str, as_of="2025-03-31 00:00:00",
                           horizon_hours: float = 120) -> DataFrame:
    """Daily metrics per client and ad over the de-duplicated events of both clients, amounts in units.

    Copies of an event have one day, so only the reported days are de-duplicated.
    """
    reported = F.col("stat_day") >= F.lit(horizon_start(as_of, horizon_hours))
    deduped = wh.last_loaded_copies(_unified(spark, tables_dir).filter(F.col("ad_uniqid").isNotNull() & reported))
    return rp.daily_overview(wh.with_role_id(deduped), as_of, horizon_hours, amount_type="double")


def warehouse_daily_job(spark: SparkSession, tables_dir: str, first_day="2025-03-03", last_day=DAY,
                        keep_days: int = 31, run_dir: str | None = None) -> DataFrame:
    """The de-duplicated table after loading both logs and replacing each day from first_day to last_day.

    Days don't depend on each other, so one job de-duplicates all that are due, in the buckets that the event log has.  Days
    past retention leave the table's catalog entry; their files are left to the storage's own lifecycle.
    """
    run = run_dir or new_run_dir(spark, "warehouse")
    last = dt.date.fromisoformat(str(last_day))
    oldest = last - dt.timedelta(days=keep_days)
    log = spark.table(load_events(spark, tables_dir, run))
    rows = wh.dedup_days(log, max(dt.date.fromisoformat(str(first_day)), oldest), last)
    columns = rows.columns
    rows = rows.select(*(c for c in columns if c != "stat_day"), "stat_day")
    table = table_of_run("deduplicated_events", run)
    open_table(spark, table, f"{run}/table", rows.schema, ["stat_day"])
    replace_partitions(rows.hint("rebalance", "stat_day"), table)
    wh.drop_expired_days(spark, table, oldest, last)
    return spark.table(table).select(*columns)
