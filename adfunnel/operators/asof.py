"""Joins each row with the latest row of another table that isn't later."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest_before(rows: DataFrame, lookups: DataFrame, key: Sequence[str], time: str) -> DataFrame:
    """``rows`` with the struct ``found``: the row of ``lookups`` with the same ``key`` and the latest ``time`` up to theirs.

    Among equal times the greatest value of the other columns of ``lookups`` decides, in their order, NULL lowest.  ``found``
    is NULL without such a row, and where the time or a part of the key is NULL or empty.  Every row is returned once.

    Both tables are sorted together instead of being joined, so no pairs arise.  Keys are split by day, with the latest row of
    earlier days carried to the start of each, so a key with very many rows is spread over tasks.
    """
    usable = F.coalesce(reduce(and_, (F.col(c) != "" for c in key)) & F.col(time).isNotNull(), F.lit(False))
    found = F.struct(time, *(c for c in lookups.columns if c not in (*key, time)))
    day = F.to_date("at").alias("day")
    seen = lookups.where(usable).select(*key, F.col(time).alias("at"), found.alias("found"))
    nothing = F.lit(None).cast(seen.schema["found"].dataType).alias("found")
    asked = rows.where(usable).select(*key, F.col(time).alias("at"), nothing, F.struct(*rows.columns).alias("row"))

    days = seen.select(*key, day, "found").union(asked.select(*key, day, "found")).groupBy(*key, "day").agg(F.max("found").alias("found"))
    before = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*key, F.col("day").cast("timestamp_ntz").alias("at"), F.max("found").over(before).alias("found"))

    up_to_now = Window.partitionBy(*key, F.to_date("at")).orderBy("at")  # includes rows of the same time
    both = asked.unionByName(seen.union(carried.where("found IS NOT NULL")), allowMissingColumns=True)
    answered = both.withColumn("found", F.max("found").over(up_to_now)).where("row IS NOT NULL").select("row.*", "found")
    return answered.union(rows.where(~usable).select("*", nothing))
