"""Current user properties from a stream of updates.

An account's updates count in the order (ts, partition, offset), whatever order they arrive in.  A property's value has a
base: its last ``user_set``, or without one its first ``user_setOnce`` or ``user_add``.  Every ``user_add`` after the base
adds to it, and a later ``user_setOnce`` changes nothing.  So the fold is two plain aggregations, and an account with very
many updates is summed up in every task before the shuffle.

Numbers are added exactly, whatever their size: first those with equally many digits after the point, then these few sums.
"""

from __future__ import annotations

from decimal import Decimal, localcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adfunnel.functions import jsonobject as jo

SET, SET_ONCE, ADD = "user_set", "user_setOnce", "user_add"
PROPERTY = ["account_id", "property"]
#: A number as its digits and how many of them follow the point.  Numbers of one scale add up exactly.
NUMBER = "struct<digits: decimal(38,0), scale: int>"


def _number(text: Column) -> Column:
    """``NUMBER`` of a JSON number's text, which may have an exponent."""
    whole, fraction, exponent = (F.regexp_extract(text, r"^(-?\d+)(?:\.(\d+))?(?:[eE]([+-]?\d+))?$", i) for i in (1, 2, 3))
    return F.struct(F.concat(whole, fraction).try_cast("decimal(38,0)").alias("digits"),
                    (F.length(fraction) - F.coalesce(exponent.try_cast("int"), F.lit(0))).alias("scale"))


@F.udf(StringType(), useArrow=True)
def _total(parts: list | None) -> str | None:
    """The exact sum of a few numbers, as JSON text."""
    if parts is None:
        return None
    with localcontext(prec=2000):
        return str(sum(Decimal(part["digits"]).scaleb(-part["scale"]) for part in parts))


def property_updates(messages: DataFrame) -> DataFrame:
    """One row per message and property that it can change.

    Columns: ``account_id``, ``property``, ``at`` (the update's place in the order), ``type``, ``value`` (JSON text) and
    ``number`` (NULL unless the value is a JSON number).  Messages that are no usable update give no row.
    """
    parsed = messages.select("kafka_partition", "kafka_offset", jo.distinct_key_map(F.col("value")).alias("m")) \
        .where("m IS NOT NULL")
    m = F.col("m")
    fields = parsed.select(
        jo.get_text(m, "uid").alias("account_id"), jo.get_text(m, "type").alias("type"),
        F.struct(jo.integer_value(jo.get(m, "ts")).alias("ts"), "kafka_partition", "kafka_offset").alias("at"),
        F.from_json(F.to_json(jo.get(m, "value")), jo.OBJECT_MAP).alias("properties"))
    usable = fields.where((F.col("account_id") != "") & F.col("at.ts").isNotNull() & F.col("type").isin(SET, SET_ONCE, ADD))
    kind = F.schema_of_variant("v")
    is_number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return (usable.select("account_id", "type", "at", F.explode("properties").alias("property", "v"))
            .where(~F.is_variant_null("v"))
            .select("account_id", "property", "at", "type", F.to_json("v").alias("value"),
                    F.when(is_number, _number(F.col("v").cast("string"))).alias("number"))
            .where((F.col("type") != ADD) | F.col("number").isNotNull()))


def current_properties(updates: DataFrame) -> DataFrame:
    """The value of every property after all updates: ``account_id``, ``property``, ``value`` and ``updated_ts``."""
    change = F.struct("at", "value", "number")
    is_set = F.col("type") == SET
    base = (updates.groupBy(*PROPERTY)
            .agg(F.coalesce(F.max_by(F.when(is_set, change), F.when(is_set, F.col("at"))), F.min_by(change, "at")).alias("base")))
    added = (updates.where(F.col("type") == ADD).join(base, PROPERTY)
             .where((F.col("at") > F.col("base.at")) & F.col("base.number").isNotNull())
             .groupBy(*PROPERTY, F.col("number.scale").alias("scale"))
             .agg(F.sum("number.digits").cast("decimal(38,0)").alias("digits"), F.max("at.ts").alias("ts"))
             .groupBy(*PROPERTY).agg(F.collect_list(F.struct("digits", "scale")).alias("sums"), F.max("ts").alias("added_ts")))
    changed = base.join(added, PROPERTY, "left")
    total = _total(F.concat("sums", F.array("base.number")))
    return changed.select(
        *PROPERTY, F.coalesce(total, F.col("base.value")).alias("value"),
        F.coalesce("added_ts", "base.at.ts").alias("updated_ts"))
