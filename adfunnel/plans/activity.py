"""How many accounts are active over a day, a week and a month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel.plans.kept_tables import event_log_job


#: Days of the periods; the first one tells on which days anyone was active.
PERIODS = (1, 7, 30)


def rolling_actives(days: DataFrame) -> DataFrame:
    """Distinct accounts per game over the last days, for each day in ``days`` (``game_code``, ``stat_day``, ``account_id``).

    An account counts from a day on which it is active until the period is over or it is active again.  So each active day
    adds one to a running count and takes it back later, and no row is repeated for every day of a period.
    """
    own = Window.partitionBy("game_code", "account_id").orderBy("stat_day")
    active = days.distinct().withColumn("next", F.lead("stat_day").over(own))
    ends = [F.struct(F.least(F.date_add("stat_day", n), "next").alias("day"),
                     *(F.lit(-1 if n == m else 0).alias(f"active_{m}d") for m in PERIODS)) for n in PERIODS]
    start = F.struct(F.col("stat_day").alias("day"), *(F.lit(1).alias(f"active_{m}d") for m in PERIODS))
    steps = (active.select("game_code", F.inline(F.array(start, *ends)))
             .groupBy("game_code", F.col("day").alias("stat_day"))
             .agg(*(F.sum(f"active_{m}d").alias(f"active_{m}d") for m in PERIODS)))
    so_far = Window.partitionBy("game_code").orderBy("stat_day")
    counts = steps.select("game_code", "stat_day", *(F.sum(f"active_{m}d").over(so_far).alias(f"active_{m}d") for m in PERIODS))
    return counts.where("active_1d > 0")


def active_accounts(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Accounts that logged in, per game, over the 1, 7 and 30 days up to each day with a log-in.

    The events are those of the kept event log in ``log_dir``, after it took in what is new.
    """
    log = event_log_job(spark, tables_dir, log_dir).where("event_name = 'log_in'")
    return rolling_actives(log.select("game_code", "stat_day", "account_id").dropna())
