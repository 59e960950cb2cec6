"""Streaming jobs over the input tables, run until the available messages are processed.

Each job reads its table as a stream, keeps its checkpoint in a run folder
and returns the table it maintains.  The folder is a fresh one of the workspace
unless a job is given that of an earlier run, from which it then goes on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.operators import tracking as tr
from adfunnel.operators.facts import FACT_COLUMNS
from adfunnel.operators.warehouse import LOG_COLUMNS, is_rejected, load_match_log
from adfunnel.plans.match_reports import AS_OF, report_facts
from adfunnel.plans.report_tables import shared_view
from adfunnel.plans.tracking_jobs import APP_ID
from adfunnel.sinks.catalog import table_of_run
from adfunnel.sinks.keyed import read_if_exists
from adfunnel.sources.tables import load, stream_table
from adfunnel.streaming import landing
from adfunnel.streaming.counters import run_visit_report, run_word_count
from adfunnel.streaming.first_seen import remember_first_seen
from adfunnel.streaming.match_jobs import MatchTopicJob
from adfunnel.streaming.runner import run_batches
from adfunnel.streaming.running_reports import keep_daily_report, keep_hourly_report
from adfunnel.workspace import new_run_dir


#: Size of the files that a load reads at once.
LOAD_BYTES = 64 << 20
#: Most messages of a load batch, for which the error budget holds: 1,000 rejected messages are one in a hundred.
LOAD_MESSAGES = 100_000


def windowed_word_count(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Counts of words per 5-second window."""
    return run_word_count(spark, stream_table(spark, tables_dir, "text_lines"), run_dir or new_run_dir(spark, "word_count"))


def visit_report_job(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Page views and unique visitors per page."""
    run = run_dir or new_run_dir(spark, "visit_report")
    return run_visit_report(spark, lambda: stream_table(spark, tables_dir, "visit_log"), run).read()


def land_click_log(spark: SparkSession, tables_dir: str, zone: str = "UTC", run_dir: str | None = None,
                   table: str | None = None) -> DataFrame:
    """Raw click callbacks as a catalog table partitioned by click day."""
    run = run_dir or new_run_dir(spark, "land_click_log")
    table = table or table_of_run("click_log", run)
    landing.land(stream_table(spark, tables_dir, "callback_log"), lambda b: landing.click_rows(b, zone),
                 table, f"{run}/clicks", f"{run}/checkpoint", ["dt"])
    return spark.table(table).select("info", "dt")


def land_event_log(spark: SparkSession, tables_dir: str, zone: str = "UTC", run_dir: str | None = None,
                   table: str | None = None) -> DataFrame:
    """Raw game-server events with readable times as a catalog table partitioned by day and event name."""
    run = run_dir or new_run_dir(spark, "land_event_log")
    table = table or table_of_run("event_log", run)
    # A folder name can't tell an empty event name from none, so the rows keep the name too.
    landing.land(stream_table(spark, tables_dir, "epoch_event_log"),
                 lambda b: landing.event_rows(b, zone).withColumn("name", F.col("eventname")),
                 table, f"{run}/events", f"{run}/checkpoint", ["date", "eventname"])
    return spark.table(table).select("message", "_accountid", "_time", "date", F.col("name").alias("eventname"), "error")


def tracking_relay_job(spark: SparkSession, tables_dir: str, appid: str = APP_ID, game_code: str = "ro",
                       run_dir: str | None = None) -> DataFrame:
    """Flattened events of one app, with the JSON record published per batch to the output topic folder."""
    run = run_dir or new_run_dir(spark, "tracking_relay")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = tr.flatten_tracking(batch, appid, game_code).select(*tr.EVENT_FIELDS)
        rows = rows.withColumn("log", tr.record_json(rows))
        rows.write.mode("overwrite").parquet(f"{run}/rows/batch_id={batch_id}")
        spark.read.parquet(f"{run}/rows/batch_id={batch_id}").select("log").write.mode("overwrite") \
            .text(f"{run}/topic/batch_id={batch_id}")

    run_batches(stream_table(spark, tables_dir, "tracking_envelopes"), handle, f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/rows").drop("batch_id")


def _match_job(spark, tables_dir, name, run_dir, **kw) -> MatchTopicJob:
    run = run_dir or new_run_dir(spark, name)
    job = MatchTopicJob(spark, run, load(spark, tables_dir, "install_registry"), as_of=AS_OF, **kw)
    job.run(stream_table(spark, tables_dir, "match_topic"))
    return job


def daily_report_job(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The daily report table, with the fact relay written beside it."""
    return _match_job(spark, tables_dir, "daily_report", run_dir).daily_table.read()


def fan_out(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Daily report, hourly report and fact relay fed from one read of the topic; returns the daily table."""
    return _match_job(spark, tables_dir, "fan_out", run_dir, hourly=True).daily_table.read()


def stream_first_seen(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The first activation of every device, those of the registry included."""
    return remember_first_seen(stream_table(spark, tables_dir, "match_topic"), load(spark, tables_dir, "install_registry"),
                               run_dir or new_run_dir(spark, "first_seen"))


def _fact_relay(spark: SparkSession, tables_dir: str, run: str) -> Callable[[], DataFrame]:
    """Opens the stream of typed report facts in the run's relay folder, which the first run fills from the topic."""
    path = f"{run}/fact_relay"
    relay = read_if_exists(spark, path)
    if relay is None:
        report_facts(spark, tables_dir).select(*FACT_COLUMNS).write.parquet(path)
        relay = spark.read.parquet(path)
    return lambda: spark.readStream.schema(relay.schema).parquet(path)


def continuous_report(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The daily overview, kept group by group while facts stream in."""
    run = run_dir or new_run_dir(spark, "continuous_report")
    return keep_daily_report(_fact_relay(spark, tables_dir, run)(), run, as_of=AS_OF).read()


def hourly_report_job(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The hourly and the first-24-hours report in one table."""
    run = run_dir or new_run_dir(spark, "hourly_report")
    return shared_view(keep_hourly_report(spark, _fact_relay(spark, tables_dir, run), run, as_of=AS_OF), with_ad_columns=True)


def _load_batches(messages: DataFrame, most: int) -> list[list[int]]:
    """How many messages each load batch loads and rejects; a batch has up to ``most`` messages in the order of files and rows.

    Messages are counted in short stretches of a file, so that large files are divided and small ones share a batch.
    """
    stretch = ["file_modification_time", "file_path", "stretch"]
    counts = (messages.withColumn("stretch", F.floor(F.col("row_index") / max(1, most // 10)))
              .select(*stretch, is_rejected(F.col("value")).alias("rejected"))
              .groupBy(*stretch).agg(F.count("*").alias("messages"), F.count_if("rejected").alias("rejected")))
    batches = [[0, 0]]
    for messages_read, rejected in counts.orderBy(*stretch).select("messages", "rejected").collect():
        if sum(batches[-1]) + messages_read > most:
            batches.append([0, 0])
        batches[-1][0] += messages_read - rejected
        batches[-1][1] += rejected
    return batches


def load_match_log_stream(spark: SparkSession, tables_dir: str, max_errors: int = 1000, run_dir: str | None = None,
                          batch_bytes: int = LOAD_BYTES, batch_messages: int = LOAD_MESSAGES) -> DataFrame:
    """The match log, partitioned by day, loaded from files of ``batch_bytes`` at a time in batches of ``batch_messages``.

    The table ``batches`` in the run folder says how many messages each batch loaded and rejected.  A batch over the error
    budget stops the load before any message read with it is loaded, and only rows of entered batches are returned.
    """
    run = run_dir or new_run_dir(spark, "load_match_log")

    def handle(messages: DataFrame, batch_id: int) -> None:
        batches = _load_batches(messages, batch_messages)
        rejected = max(rejected for _, rejected in batches)
        if rejected > max_errors:
            raise RuntimeError(f"a load batch rejected {rejected} messages, over the budget of {max_errors}")
        load_match_log(messages).write.mode("overwrite").partitionBy("stat_day").parquet(f"{run}/log/batch_id={batch_id}")
        spark.createDataFrame(batches, "loaded long, rejected long").coalesce(1) \
            .write.mode("overwrite").parquet(f"{run}/batches/batch_id={batch_id}")

    topic = stream_table(spark, tables_dir, "match_topic", bytes_per_batch=batch_bytes)
    positions = [f"_metadata.{name}" for name in ("file_modification_time", "file_path", "row_index")]
    run_batches(topic.select("*", *positions), handle, f"{run}/checkpoint")
    entered = spark.read.parquet(f"{run}/batches").select("batch_id")
    return spark.read.parquet(f"{run}/log").join(entered, "batch_id", "left_semi").select(*LOG_COLUMNS)
