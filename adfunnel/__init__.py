"""Game telemetry and ad-attribution analytics on Spark DataFrames.

The package turns raw message-log tables (match records, SDK events, tracking
envelopes, click callbacks) into typed facts, enriches them with first
activations and ad clicks, keeps funnel and revenue reports per ad, and lands
and de-duplicates warehouse logs.  Every operator is a function from
DataFrames to a DataFrame; jobs that keep state (registries, upserted report
tables, landed partitions) write to a workspace folder named by the session's
``spark.checkpoint.dir``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "sinks"]
