"""Search for windows of a fixed length that occur in several places of a corpus.

A window is routed by its anchor, a spot inside it that depends on nothing but the window's content, so equal windows
have equal anchors.  Successive windows with one anchor form a segment.  The search has three steps:

1. Segments are compared by anchor name.  Where all segments of a name are equal, every one but the first repeats.
2. Where a name occurs in different surroundings, the segments are ``disputed`` and compared window by window.
3. The repeated spans of each document are put together.

Every task settles what it can by itself and sends at most one witness of a name on, so a passage that fills a third of
the corpus costs a row for each task and not for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm import textbytes as tb

#: Segments that a task compares at once before it sends the rest on.
SEGMENTS_AT_ONCE = 1_000_000
OPEN, WITNESS, REPEATED, DISPUTED = range(4)
NO_ID = (1 << 63) - 1

FIELDS = ("kind", "name", "content", "doc", "text_key", "start", "windows")
SCHEMA = "kind byte, name long, content long, doc long, text_key long, start int, windows int, route long"


@dataclass(frozen=True)
class Units:
    """The words or bytes of a block of texts.

    ``first`` counts the units before each text.  ``names`` and ``order`` describe a possible anchor at each unit; it
    depends on ``before`` units before it and ``after`` units from it on.  The anchor of a window has the least order.
    ``sums`` are prefix sums for hashing spans.
    """

    first: np.ndarray
    names: np.ndarray
    order: np.ndarray
    before: int
    after: int
    sums: np.ndarray


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` successive values, from each position with that many left."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def segments(units: Units, length: int) -> tuple[np.ndarray, ...]:
    """Text index, start, number of windows, anchor name and content hash of each segment of a block."""
    n = len(units.names)
    if n < length:
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + tuple(np.zeros(0, np.uint64) for _ in range(2))
    bits = np.uint64(int(n).bit_length())
    order = (units.order >> bits << bits) | np.arange(n, dtype=np.uint64)
    least = sliding_least(order, length - units.before - units.after + 1)[units.before:units.before + n - length + 1]
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    whole = np.ones(n - length + 1, bool)
    for edge in units.first[1:-1][np.diff(units.first[:-1]) > 0]:
        whole[max(0, edge - length + 1):edge] = False
    begins = whole.copy()
    begins[1:] &= ~whole[:-1] | (anchor[1:] != anchor[:-1])
    start = np.flatnonzero(begins)
    windows = np.add.reduceat(whole, start, dtype=np.int64) if len(start) else start
    spot = anchor[start]
    content = tb.span_hashes(units.sums, start, start + windows - 1 + length)
    content = tb.mix(content + (spot - start).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    text = np.searchsorted(units.first, start, "right") - 1
    return text, start - units.first[text], windows, units.names[spot], content


def _new_group(*columns: np.ndarray) -> np.ndarray:
    change = np.ones(len(columns[0]), bool)
    if len(change):
        change[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return change


def settle(rows: dict[str, np.ndarray], within: bool) -> dict[str, np.ndarray]:
    """Compares rows by name and sets their kind; names with different contents are disputed.

    A row repeats if the same content starts earlier: in a smaller document, or with ``within`` also in the same one.
    """
    by = np.lexsort((rows["start"], rows["text_key"], rows["doc"], rows["content"], rows["name"]))
    rows = {k: v[by] for k, v in rows.items()}
    name_starts, content_starts = _new_group(rows["name"]), _new_group(rows["name"], rows["content"])
    lead = np.flatnonzero(content_starts)[np.cumsum(content_starts) - 1]
    later = rows["doc"] > rows["doc"][lead]
    if within:
        later |= (rows["text_key"] != rows["text_key"][lead]) | (rows["start"] != rows["start"][lead])
    group = np.cumsum(name_starts) - 1
    contents = np.bincount(group, content_starts)
    at = np.flatnonzero(name_starts)
    if len(at) and not within:
        several = np.minimum.reduceat(rows["doc"], at) != np.maximum.reduceat(rows["doc"], at)
        contents = np.where(several, contents, 1)
    told = np.bincount(group, rows["kind"] == WITNESS)
    disputed = ((contents > 1) | (told > 0))[group]
    witness = rows["kind"] == WITNESS
    rows["kind"] = np.where(later & ~witness, REPEATED, np.where(disputed & ~witness, DISPUTED, rows["kind"])).astype(np.int8)
    rows["new_name"] = name_starts & disputed
    return rows


def _batch(rows: dict[str, np.ndarray], names: tuple[str, ...]) -> pa.RecordBatch:
    def column(name: str) -> pa.Array:
        values = rows[name]
        return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)

    return pa.RecordBatch.from_arrays([column(n) for n in names], list(names))


def _merge(rows: dict[str, np.ndarray], length: int) -> dict[str, np.ndarray]:
    """Joins repeated segments that touch into longer ones."""
    by = np.lexsort((rows["start"], rows["text_key"], rows["doc"]))
    rows = {k: v[by] for k, v in rows.items()}
    end = rows["start"] + rows["windows"]
    apart = _new_group(rows["doc"], rows["text_key"])
    apart[1:] |= rows["start"][1:] > end[:-1]
    first = np.flatnonzero(apart)
    last = np.append(first[1:], len(apart)) - 1
    merged = {k: v[first] for k, v in rows.items()}
    merged["windows"] = (end[last] - rows["start"][first]).astype(rows["windows"].dtype) if len(first) else rows["windows"]
    return merged


def keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``doc`` (a null id comes last), ``text_key``, ``doc_id`` and ``text`` (never null)."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    doc_id = F.col(id_column).cast("long")
    return docs.select(F.coalesce(doc_id, F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("text_key"),
                       doc_id.alias("doc_id"), text.alias("text"))


def compare_segments(texts: DataFrame, units: Callable[[np.ndarray, np.ndarray], Units], length: int,
                     within: bool) -> DataFrame:
    """The repeated and the disputed segments of all texts, as rows of ``FIELDS``."""
    def send(parts: list[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        rows = settle({k: np.concatenate([p[k] for p in parts]) for k in parts[0]}, within)
        told = {k: v[rows["new_name"]] for k, v in rows.items()}
        told["kind"] = np.full(len(told["name"]), WITNESS, np.int8)
        repeated = _merge({k: v[rows["kind"] == REPEATED] for k, v in rows.items()}, length)
        others = {k: v[rows["kind"] != REPEATED] for k, v in rows.items()}
        for out in (told, repeated, others):
            by_name = out["kind"] <= WITNESS
            out["route"] = np.where(by_name, out["name"].view(np.int64), out["text_key"])
            yield _batch(out, (*FIELDS, "route"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for rows, data, offsets in tb.text_blocks(batch, "text"):
                text, start, windows, name, content = segments(units(data, offsets), length)
                parts.append({
                    "kind": np.full(len(text), OPEN, np.int8), "name": name, "content": content,
                    "doc": rows.column("doc").to_numpy()[text], "text_key": rows.column("text_key").to_numpy()[text],
                    "start": start.astype(np.int32), "windows": windows.astype(np.int32)})
                held += len(text)
                if held > SEGMENTS_AT_ONCE:
                    yield from send(parts)
                    parts, held = [], 0
        if parts:
            yield from send(parts)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            rows = {k: batch.column(k).to_numpy() for k in FIELDS}
            done = rows["kind"] > WITNESS
            if done.any():
                yield _batch({k: v[done] for k, v in rows.items()}, FIELDS)
            parts.append({k: v[~done] for k, v in rows.items()})
        if parts:
            rows = settle({k: np.concatenate([p[k] for p in parts]) for k in FIELDS}, within)
            yield _batch({k: v[rows["kind"] > WITNESS] for k, v in rows.items()}, FIELDS)

    return (texts.select("doc", "text_key", "text").mapInArrow(find, SCHEMA).repartition("route")
            .mapInArrow(compare, SCHEMA.rsplit(",", 1)[0]))


def disputed_spans(disputed: DataFrame, texts: DataFrame) -> DataFrame:
    """Texts with disputed segments, which are listed in the column ``wanted``."""
    wanted = disputed.groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "windows", "name")).alias("wanted"))
    return texts.join(wanted, ["doc", "text_key"]).select("doc", "text_key", "text", "wanted")


def compare_windows(disputed: DataFrame, texts: DataFrame, sums: Callable[[np.ndarray, np.ndarray], tuple], length: int,
                    within: bool) -> DataFrame:
    """``doc``, ``text_key``, ``start`` and ``windows`` of the windows in disputed segments that repeat an earlier one.

    ``sums`` gives the units before each text of a block and the prefix sums over them.  Equal windows meet by their
    content, so segments of a very frequent name spread over all tasks.
    """
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in tb.text_blocks(batch, "text"):
                first, prefix = sums(data, offsets)
                lists = rows.column("wanted")
                text = np.repeat(np.arange(len(rows)), np.diff(lists.offsets.to_numpy()))
                start, windows, name = (x.to_numpy() for x in lists.flatten().flatten())
                text, name = np.repeat(text, windows), np.repeat(name, windows)
                start = tb.ranges(start, windows)
                at = start + first[text]
                yield _batch({"name": name, "content": tb.span_hashes(prefix, at, at + length),
                              "doc": rows.column("doc").to_numpy()[text], "start": start.astype(np.int32),
                              "text_key": rows.column("text_key").to_numpy()[text]},
                             ("name", "content", "doc", "text_key", "start"))

    windows = disputed_spans(disputed, texts).mapInArrow(spell, "name long, content long, doc long, text_key long, start int")
    place = F.struct("doc", "text_key", "start") if within else F.struct("doc")
    first = windows.groupBy("name", "content").agg(F.min(place).alias("first"))
    return (windows.join(first, ["name", "content"]).where(place > F.col("first"))
            .select("doc", "text_key", "start", F.lit(1).alias("windows")))
