"""Running a streaming query over everything available, with a checkpoint to resume from."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, *,
                output_mode: str = "append", continuous: bool = False, interval: str = "1 minute"):
    """Feed every micro-batch to ``handle(batch, batch_id)`` until the source is drained.

    ``handle`` must be idempotent per batch id: after a failure Spark replays
    the last uncommitted batch.  With ``continuous`` the query keeps running on
    a processing-time trigger and is returned instead of awaited.
    """
    writer = (stream.writeStream.foreachBatch(handle).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if continuous:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
