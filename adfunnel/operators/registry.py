"""First activation per device, and the registry that remembers it.

A device is keyed by (game_code, distinct_id).  Its first activation is the
stored time when the registry knows the key, otherwise the earliest install
seen now; a stored value never changes.  Empty keys get 1970-01-01 and are
never stored.  Both sides are aggregated to one row per key before the join,
so a device with millions of installs costs one row in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.timefmt import epoch_ntz, format_wallclock, parse_wallclock

KEY = ["game_code", "distinct_id"]
REGISTRY_COLUMNS = ["game_code", "distinct_id", "last_active_time", "jsonstr"]
INSTALL_EVENT = "install_active"


def usable_key() -> F.Column:
    return (F.col("game_code").isNotNull() & (F.col("game_code") != "")
            & F.col("distinct_id").isNotNull() & (F.col("distinct_id") != ""))


def first_activation(installs: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per install key: (game_code, distinct_id, first_time_active_time, is_new).

    ``installs`` holds install rows with a TIMESTAMP_NTZ ``last_active_time``;
    ``registry`` has the registry columns, its time as text.
    """
    earliest = installs.groupBy(*KEY).agg(F.min("last_active_time").alias("earliest"))
    stored = registry.select(*KEY, parse_wallclock(F.col("last_active_time")).alias("stored_time"),
                             F.lit(True).alias("stored"))
    joined = earliest.join(stored, KEY, "left")
    known = F.coalesce(F.col("stored"), F.lit(False))
    first = (F.when(~usable_key(), epoch_ntz())
             .when(known, F.col("stored_time"))
             .otherwise(F.col("earliest")))
    return joined.select(*KEY, first.alias("first_time_active_time"),
                         (~known | ~usable_key()).alias("is_new"))


def registry_entries(answer: DataFrame) -> DataFrame:
    """Rows to append to the registry for keys ``first_activation`` saw for the first time."""
    text = F.col("first_time_active_time").cast("string")
    return answer.filter(F.col("is_new") & usable_key()).select(
        *KEY, text.alias("last_active_time"),
        F.to_json(F.struct(F.lit(INSTALL_EVENT).alias("last_active_event"),
                           text.alias("last_active_time"))).alias("jsonstr"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change with the highest ``seq`` of every key; rows as ``fold_changelog`` returns them."""
    latest = F.max_by(F.struct("op", "last_active_time", "jsonstr"), F.col("seq"))
    return (changes.groupBy(*KEY).agg(latest.alias("l"), F.max("seq").alias("seq"))
            .select(*KEY, "l.op", "seq", "l.last_active_time", "l.jsonstr"))


def fold_changelog(changes: DataFrame) -> DataFrame:
    """Latest change per key, delete markers included: (key, op, seq, last_active_time, jsonstr).

    A change's key is that of its after image, or of its before image when
    there is none.  The highest ``seq`` wins whatever the arrival order, so a
    late update never revives a deleted key and replays change nothing.
    """
    image = F.coalesce(F.col("after"), F.col("before"))
    return latest_changes(changes.select(
        image["game_code"].alias("game_code"), image["distinct_id"].alias("distinct_id"), "seq", "op",
        F.col("after")["last_active_time"].alias("last_active_time"), F.col("after")["jsonstr"].alias("jsonstr")))


def current_state(folded: DataFrame) -> DataFrame:
    """Keys whose latest change is not a delete, with that change's after image and seq."""
    return folded.filter(F.col("op") != "d").select(*REGISTRY_COLUMNS, "seq")


def apply_changelog(changes: DataFrame) -> DataFrame:
    """Current registry state of a changelog of (op, seq, before, after)."""
    return current_state(fold_changelog(changes))
