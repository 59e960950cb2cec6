"""One event log for all sources, with common names and times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.timefmt import parse_wallclock

MESSAGE = ["source", "kafka_partition", "kafka_offset"]
#: The name that each source's event names stand for.
COMMON_NAMES = {
    "login": "log_in",
    "role_login": "log_in",
    "install": "install_active",
    "create_role": "create_game_role",
    "pay": "purchase",
    "recharge": "purchase",
}


def common_events(source: str, reshaped: DataFrame) -> DataFrame:
    """Reshaped messages of one source in the columns of the common log, with their ``error``."""
    def text(name: str) -> F.Column:
        return (F.col(name) if name in reshaped.columns else F.lit(None)).cast("string")

    name = F.col("event_name")
    for own, common in COMMON_NAMES.items():
        name = F.when(F.col("event_name") == own, common).otherwise(name)
    time = parse_wallclock(F.col("record_time"))
    return reshaped.select(
        F.lit(source).alias("source"), "kafka_partition", "kafka_offset", F.to_date(time).alias("stat_day"),
        text("game_code").alias("game_code"), name.alias("event_name"), time.alias("event_time"),
        *(F.when(F.col(c) != "", F.col(c)).alias(c) for c in ("account_id", "distinct_id")),
        "event_properties", F.when(text("device_properties") != "", text("device_properties")).alias("device_properties"),
        "error")
