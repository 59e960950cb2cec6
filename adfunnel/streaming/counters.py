"""Streaming word counts per 5-second window, and page views / unique visitors per page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.timefmt import epoch_ntz
from adfunnel.sinks.keyed import KeyedTable
from adfunnel.streaming.runner import run_batches


def words_of(value: Column) -> Column:
    """Words split on single spaces: trailing empty tokens dropped, leading and inner ones kept as ''.

    An empty line gives one word ''; a line of spaces gives none.
    """
    trimmed = F.regexp_replace(value, " +$", "")
    return (F.when(value == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def windowed_counts(lines: DataFrame, time_col: str = "line_time", width: str = "5 seconds") -> DataFrame:
    """(window_start, window_end, word, word_count) over tumbling windows aligned to the epoch."""
    # Windows run on the instant of the wall-clock time read as UTC.
    instant = F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch_ntz(), F.col(time_col)))
    words = lines.select(instant.alias("_at"), F.explode(words_of(F.col("value"))).alias("word"))

    def wall_clock(c):
        return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch_ntz())

    return (words.groupBy(F.window("_at", width).alias("w"), "word").agg(F.count("*").alias("word_count"))
            .select(wall_clock(F.col("w.start")).alias("window_start"),
                    wall_clock(F.col("w.end")).alias("window_end"), "word", "word_count"))


WORD_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, word string, word_count long, batch long"


def add_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Adds a batch's counts to the stored ones, unless a stopped attempt at the same batch has added them."""
    again = (F.count("*") == 2) & (F.min("batch") == F.max("batch"))
    return (old.union(new.select(*old.columns)).groupBy("window_start", "window_end", "word")
            .agg(F.when(again, F.max("word_count")).otherwise(F.sum("word_count")).alias("word_count"), F.max("batch").alias("batch")))


def run_word_count(spark: SparkSession, lines: DataFrame, run_dir: str) -> DataFrame:
    """Keeps the word counts of all windows in a table with a folder for each day.

    Each micro-batch counts its own lines and adds them to the table, so no window is held in memory, open or closed, and a
    line counts however late it is.
    """
    table = KeyedTable(spark, f"{run_dir}/word_counts", ["window_start", "word"], WORD_SCHEMA, F.to_date("window_start"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(windowed_counts(batch).withColumn("batch", F.lit(batch_id).cast("long")), add_counts)

    run_batches(lines, handle, f"{run_dir}/checkpoint")
    return table.read().drop("batch")


#: Folders that pages are dealt into; a batch rewrites those of its own pages.
PAGE_BUCKETS = 16
VISIT_SCHEMA = "id long, pv long, uv long"


def run_visit_report(spark: SparkSession, visits_stream, run_dir: str) -> KeyedTable:
    """Page views and unique visitors, each kept by its own query in its own column of one table.

    Unique visitors de-duplicate (page, name) pairs in state keyed by the pair,
    so no page's visitor set is ever held in one row.  The two queries run one
    after the other, so the table has one writer at a time.
    """
    table = KeyedTable(spark, f"{run_dir}/visits", ["id"], VISIT_SCHEMA, F.pmod(F.xxhash64("id"), F.lit(PAGE_BUCKETS)).cast("int"))
    pv = visits_stream().filter(F.col("id").isNotNull()).groupBy("id").agg(F.count("name").alias("pv"))
    run_batches(pv, lambda b, _i: table.upsert(b, owned=["pv"]), f"{run_dir}/checkpoint_pv", output_mode="update")
    uv = (visits_stream().filter(F.col("id").isNotNull()).select("id", "name").dropDuplicates(["id", "name"])
          .groupBy("id").agg(F.count("name").alias("uv")))
    run_batches(uv, lambda b, _i: table.upsert(b, owned=["uv"]), f"{run_dir}/checkpoint_uv", output_mode="update")
    return table
