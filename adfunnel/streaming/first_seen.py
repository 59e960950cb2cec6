"""First activations of devices, remembered in Spark's keyed state store.

A device's state is its first activation.  It is set once, from the registry or by the first micro-batch that has an
install of the device, and never changes.  The registry is read when the stream starts for the first time; from then on a
batch looks up the state of its own devices only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StringType, StructField, StructType

from adfunnel.functions.timefmt import parse_wallclock
from adfunnel.operators import facts as fx
from adfunnel.operators.registry import KEY, usable_key
from adfunnel.sinks.registry_store import install_rows
from adfunnel.sources.messages import ingest_json
from adfunnel.streaming.runner import run_batches

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SEEN = "game_code string, distinct_id string, first_time_active_time string"


class FirstSeen(StatefulProcessor):
    """Returns a device when it is seen for the first time, with its earliest install of that batch."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getValueState("first", StructType([StructField("time", StringType())]))

    def handleInitialState(self, key: Any, initialState: Row, timerValues: Any) -> None:
        self.first.update((initialState["first_time_active_time"],))

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        earliest = min(row["first_time_active_time"] for row in rows)
        if not self.first.exists():
            self.first.update((earliest,))
            yield Row(game_code=key[0], distinct_id=key[1], first_time_active_time=earliest)

    def close(self) -> None:
        pass


def remember_first_seen(messages: DataFrame, registry: DataFrame, run_dir: str) -> DataFrame:
    """Runs over the available messages and returns ``game_code``, ``distinct_id`` and ``first_time_active_time``.

    The result has the devices of the registry, which ``run_dir`` keeps from the first run, and all that were seen since.
    Installs without a full device key are left out.
    """
    spark = messages.sparkSession
    time = F.date_format("last_active_time", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("first_time_active_time")
    installs = install_rows(fx.usable_matches(ingest_json(messages))).where(usable_key()).select(*KEY, time)
    stored = registry.where(usable_key()).select(*KEY, F.date_format(parse_wallclock(F.col("last_active_time")),
                                                                    "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("first_time_active_time"))
    seen = installs.groupBy(*KEY).transformWithState(FirstSeen(), SEEN, "append", "none", stored.groupBy(*KEY))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{run_dir}/seen/batch_id={batch_id}")

    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # the only store that can keep such state
    try:
        run_batches(seen, store, f"{run_dir}/checkpoint")
    finally:
        spark.conf.set(PROVIDER, before)
    found = spark.read.schema(SEEN).parquet(f"{run_dir}/seen").select(*KEY, "first_time_active_time")
    return stored.join(found, KEY, "left_anti").union(found) \
        .withColumn("first_time_active_time", F.col("first_time_active_time").cast("timestamp_ntz"))
