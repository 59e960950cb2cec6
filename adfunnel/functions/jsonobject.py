"""Editing open-ended JSON objects natively, as map<string, variant>.

``from_json(text, "map<string,variant>")`` keeps unknown keys with their JSON
types; keys are removed with ``map_filter``, set with ``map_concat`` (after
removing the key, as duplicates are rejected) and the object is written back
with ``to_json``.  Values taken out of an object are returned as text: strings
without quotes, anything else as JSON.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_MAP = "map<string,variant>"


def object_map(text: Column) -> Column:
    """The object's entries; NULL when the text is not a JSON object."""
    return F.from_json(text, OBJECT_MAP)


def distinct_key_map(text: Column) -> Column:
    """The object's entries, NULL also when a key is repeated; safe to edit with ``put`` and ``rename``."""
    return F.when(F.try_parse_json(text).isNotNull(), object_map(text))


def object_error(text: Column) -> Column:
    """NULL for a well-formed JSON object without repeated keys, else the reason."""
    parsed = F.try_parse_json(text)
    return (F.when(text.isNull() | object_map(text).isNull(), F.lit("not a JSON object"))
            .when(parsed.isNull(), F.lit("repeated key")))


def present(m: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))


def value_text(v: Column) -> Column:
    """A variant as text: a string's content, other JSON as written; JSON null gives NULL."""
    return F.when(~F.is_variant_null(v), v.cast("string"))


def get_text(m: Column, key: str) -> Column:
    return value_text(F.try_element_at(m, F.lit(key)))


def get(m: Column, key: str) -> Column:
    return F.try_element_at(m, F.lit(key))


def drop(m: Column, keys: Iterable[str]) -> Column:
    keys = list(keys)
    if not keys:
        return m
    return F.map_filter(m, lambda k, _v: ~k.isin(keys))


def put(m: Column, key: str, value: Column) -> Column:
    """Set ``key``; a NULL value leaves the key absent."""
    rest = drop(m, [key])
    return F.when(value.isNull(), rest).otherwise(F.map_concat(rest, F.create_map(F.lit(key), value)))


def rename(m: Column, src: str, dst: str) -> Column:
    """Move ``src`` to ``dst`` (replacing any ``dst``) when ``src`` is present."""
    return F.when(present(m, src), put(drop(m, [src]), dst, get(m, src))).otherwise(m)


def as_variant(c: Column) -> Column:
    return c.cast("variant")


def from_pairs(pairs: list[tuple[str, Column]]) -> Column:
    """An object of (key, variant) pairs; NULL values are omitted when written with ``to_text``."""
    if not pairs:
        return F.create_map().cast(OBJECT_MAP)
    args = []
    for key, value in pairs:
        args += [F.lit(key), value.cast("variant")]
    return F.create_map(*args)


def to_text(m: Column) -> Column:
    """JSON text of an object, entries with null values omitted."""
    return F.to_json(F.map_filter(m, lambda _k, v: v.isNotNull() & ~F.is_variant_null(v)))


def is_integer(v: Column) -> Column:
    """True when a variant is a JSON integer (not a quoted one)."""
    return F.coalesce(F.schema_of_variant(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(False))


def integer_value(v: Column, *, quoted: bool = False) -> Column:
    """BIGINT of a JSON integer, or with ``quoted`` also of a string holding one."""
    direct = F.when(is_integer(v), F.try_variant_get(v, "$", "bigint"))
    if not quoted:
        return direct
    s = F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
    return F.coalesce(direct, F.when(s.rlike(r"^-?\d+$"), s.try_cast("bigint")))
