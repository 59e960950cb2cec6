"""Reports per ad that are kept current while facts stream in.

Distinct counts stay exact without reading old facts again.  Spark's state store remembers which values a metric of a group
has counted, so only the first occurrence of a value passes on; a second aggregation adds these and the amounts up.  A
micro-batch costs what its own rows cost and returns the groups that it changed.  State and output belong to a batch of
the checkpoint, so a replayed batch returns the same groups again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.operators import reports as rp
from adfunnel.plans.report_tables import report_table, shared_hourly_table, write_cohort_side, write_hourly_side
from adfunnel.sinks.keyed import KeyedTable
from adfunnel.streaming.runner import run_batches


def running_metrics(rows: DataFrame, group: Sequence[str], metrics: Sequence[rp.Metric], as_of=None,
                    horizon_hours: float = 120) -> DataFrame:
    """The totals of every group that a micro-batch changes, for streams in update mode.

    ``rows`` come from ``reports.daily_rows`` or one of its siblings with the same horizon.  A group's state is dropped when
    its day has left the horizon; until then facts may arrive in any order.
    """
    today = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    # Days in the future must not push the horizon on.
    dated = rows.withColumn("_day", F.to_timestamp(F.least("stat_day", today))) \
        .withWatermark("_day", f"{int(horizon_hours) + 24} hours")
    keys = ["_day", *group]
    counted = [m for m in metrics if m.measure != rp.AMOUNT]
    amounts = [m for m in metrics if m.measure == rp.AMOUNT]
    values = F.filter(F.array(*(F.struct(F.lit(m.name).alias("metric"), rp.measure_value(m.measure).alias("value"),
                                         m.holds().alias("holds")) for m in counted)),
                      lambda v: v["holds"] & v["value"].isNotNull())
    first = (dated.select(*keys, F.explode(values).alias("v")).select(*keys, "v.metric", "v.value")
             .dropDuplicates([*keys, "metric", "value"]))
    paid = dated.select(*keys, F.lit(None).cast("string").alias("metric"),
                        *(F.when(m.holds(), F.col("last_pay_amount")).alias(m.name) for m in amounts))
    both = first.select(*keys, "metric", *(F.lit(None).cast("bigint").alias(m.name) for m in amounts)).union(paid)
    totals = [F.coalesce(F.sum(m.name), F.lit(0)).cast("bigint").alias(m.name) if m.measure == rp.AMOUNT
              else F.count_if(F.col("metric") == m.name).alias(m.name) for m in metrics]
    return both.groupBy(*keys).agg(*totals).select(*group, *(m.name for m in metrics))


def keep_daily_report(facts: DataFrame, run_dir: str, *, as_of: str | dt.datetime | None = None,
                      horizon_hours: float = 120) -> KeyedTable:
    """Runs the daily report over a stream of facts; the table has every group of ``reports.daily_overview``."""
    totals = running_metrics(rp.daily_rows(facts, as_of, horizon_hours), rp.DAILY_GROUP, rp.DAILY_METRICS, as_of, horizon_hours)
    table = report_table(facts.sparkSession, f"{run_dir}/daily_groups", rp.DAILY_GROUP, totals.schema)
    run_batches(totals, lambda batch, _: table.upsert(batch), f"{run_dir}/checkpoint", output_mode="update")
    return table


def keep_hourly_report(spark: SparkSession, facts, run_dir: str, *, as_of: str | dt.datetime | None = None,
                       horizon_hours: float = 72) -> KeyedTable:
    """Runs the hourly and the first-24-hours report over the facts; each owns its columns of one table.

    ``facts()`` opens the stream.  The reports have a checkpoint each and run one after the other, so the table has one
    writer at a time.
    """
    shared = shared_hourly_table(spark, f"{run_dir}/hourly")
    sides = (("hourly", rp.hourly_rows, rp.HOURLY_GROUP, rp.HOURLY_METRICS, write_hourly_side),
             ("cohort", rp.cohort_rows, rp.COHORT_GROUP, rp.COHORT_METRICS, write_cohort_side))
    for name, rows, group, metrics, write_side in sides:
        totals = running_metrics(rows(facts(), as_of, horizon_hours), group, metrics, as_of, horizon_hours)
        groups = report_table(spark, f"{run_dir}/{name}_groups", group, totals.schema)

        def handle(batch: DataFrame, _: int, groups=groups, write_side=write_side) -> None:
            # Several groups can share a row of the table, so a changed one is ranked among all of its day.
            if days := groups.upsert(batch):
                write_side(shared, groups.parts(days))

        run_batches(totals, handle, f"{run_dir}/checkpoint_{name}", output_mode="update")
    return shared
