"""Removal of repeated byte strings by merging Burrows-Wheeler transforms.

Text that may repeat is brought together by its anchors and dealt into shards.  Each shard gets its own Burrows-Wheeler
transform.  The transforms are merged by refining their interleave: ordered by their first h bytes, the suffixes of all
shards are put into the order of their first h+1 bytes by one stable pass over the bytes before them.  Suffixes of
different shards are never compared.  The pass in which two neighbours part gives their common prefix, and those that are
still together after as many passes as a string has bytes form the intervals of repeated strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm import repeats
from adfunnel.llm import textbytes as tb
from adfunnel.llm.shared import SharedTables

#: Bytes on which an anchor depends.
ANCHOR_BYTES = 40
#: Bytes of text merged at once and bytes of a shard, sized for a core's cache.
MERGE_BYTES, SHARD_BYTES = 256 << 10, 64 << 10
#: An anchor with more different surroundings is spread over all tasks instead.
COMMON_ANCHOR = 20_000


def byte_units(data: np.ndarray, offsets: np.ndarray) -> repeats.Units:
    """The bytes of a block; a possible anchor is named by the bytes from it on."""
    sums, n = tb.byte_sums(data), len(data)
    names, order = np.zeros(n, np.uint64), np.full(n, (1 << 64) - 1, np.uint64)
    if n >= ANCHOR_BYTES:
        at = np.arange(n - ANCHOR_BYTES + 1)
        names[:len(at)] = tb.span_hashes(sums, at, at + ANCHOR_BYTES)
        order[:len(at)] = tb.mix(names[:len(at)])
    return repeats.Units(offsets, names, order, 0, ANCHOR_BYTES, sums)


def suffix_order(text: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Suffixes of a shard in order, by doubling the compared length; ``left`` is the number of bytes to each string's end.

    Strings that end are smaller than those that go on, and equal strings keep their order.
    """
    n = len(text)
    padded = np.append(text.astype(np.uint64) + np.uint64(1), np.zeros(8, np.uint64))
    key = np.zeros(n, np.uint64)
    for i in range(7):
        key = key * np.uint64(257) + np.where(left > i, padded[i:i + n], np.uint64(0))
    known = 7
    while True:
        order = np.argsort(key, kind="stable")
        change = np.append(False, key[order][1:] != key[order][:-1])
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(change).astype(np.uint64) + np.uint64(1)
        if known >= left.max(initial=0) or change.sum() == n - 1:
            return order
        follow = np.append(rank, np.zeros(known, np.uint64))[known:]
        key = rank << np.uint64(32) | np.where(left > known, follow, np.uint64(0))
        known *= 2


def repeated_strings(text: np.ndarray, lengths: np.ndarray, length: int,
                     shard_bytes: int = SHARD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``text`` at which a string of ``length`` bytes starts that occurs more than once, and its interval.

    ``text`` holds strings of the given ``lengths`` one after another; no match reaches over an end.
    """
    ends = np.cumsum(lengths)
    left = np.repeat(ends, lengths) - np.arange(len(text))
    before = np.zeros(len(text), np.int16)
    before[1:] = text[:-1].astype(np.int16) + 1
    before[(ends - lengths)[lengths > 0]] = 0

    # Each shard's transform (the byte before each suffix) and where that longer suffix stands in the shard.
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, len(text), shard_bytes), "right"), len(ends)))
    place, transform, longer = (np.zeros(len(text), t) for t in (np.int64, np.int16, np.int64))
    bounds = np.append(0, ends)[cuts] if cuts[0] == 0 else np.append(0, ends[cuts - 1])
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        order = suffix_order(text[a:b], left[a:b]) + a
        rank = np.empty(b - a, np.int64)
        rank[order - a] = np.arange(a, b)
        place[a:b], transform[a:b] = order, before[order]
        longer[a:b] = np.where(transform[a:b] > 0, rank[order - a - 1], -1)

    # After the first pass, suffixes are together if they share their first byte; every suffix stands for itself here.
    first = text[place]
    slots = np.argsort(first, kind="stable")
    block = np.cumsum(np.append(False, first[slots][1:] != first[slots][:-1]))
    for depth in range(2, length + 1):
        symbol = transform[slots]
        alive = symbol > 0
        slots, block, symbol = slots[alive], block[alive], symbol[alive]
        order = np.argsort(symbol, kind="stable")
        symbol, block, slots = symbol[order], block[order], longer[slots[order]]
        starts = np.ones(len(slots) + 1, bool)
        starts[1:-1] = (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1])
        together = ~(starts[:-1] & starts[1:])
        block = np.cumsum(starts[:-1])[together]
        slots = slots[together]
    return place[slots], block


def _merge_shards(disputed: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Strings in disputed segments that start earlier too: ``doc``, ``text_key``, ``start`` and ``windows``."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in tb.text_blocks(batch, "text"):
                lists = rows.column("wanted")
                text = np.repeat(np.arange(len(rows)), np.diff(lists.offsets.to_numpy()))
                start, windows, name = lists.flatten().flatten()
                sizes = windows.to_numpy().astype(np.int64) + length - 1
                found = data[tb.ranges(start.to_numpy() + offsets[text], sizes)]
                strings = pa.Array.from_buffers(pa.binary(), len(text), [
                    None, pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.py_buffer(found)])
                yield pa.RecordBatch.from_arrays(
                    [name, rows.column("doc").take(pa.array(text)), rows.column("text_key").take(pa.array(text)), start, strings],
                    ["name", "doc", "text_key", "start", "string"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches).sort_by("name").combine_chunks()
        name, doc, text_key, start = (rows[c].to_numpy() for c in ("name", "doc", "text_key", "start"))
        strings = rows["string"].combine_chunks()
        strings = strings.chunk(0) if isinstance(strings, pa.ChunkedArray) else strings
        offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset:strings.offset + len(strings) + 1].astype(np.int64)
        data = np.frombuffer(strings.buffers()[2], np.uint8)
        new_name = np.append(np.flatnonzero(np.append(True, name[1:] != name[:-1])), len(name))
        a = 0
        while a < len(name):
            b = int(new_name[max(np.searchsorted(new_name, a, "right"),
                                 np.searchsorted(offsets[new_name], offsets[a] + MERGE_BYTES, "right") - 1)])
            at, block = repeated_strings(data[offsets[a]:offsets[b]], np.diff(offsets[a:b + 1]), length)
            row = np.searchsorted(offsets, at + offsets[a], "right") - 1
            spot = start[row] + at + offsets[a] - offsets[row]
            by = np.lexsort((spot, text_key[row], doc[row], block))
            row, spot, block = row[by], spot[by], block[by]
            head = np.append(True, block[1:] != block[:-1])[:len(block)]
            lead = np.flatnonzero(head)[np.cumsum(head) - 1]
            later = (doc[row] != doc[row[lead]]) | (text_key[row] != text_key[row[lead]]) | (spot != spot[lead])
            row, spot = row[later], spot[later]
            found = {"doc": doc[row], "text_key": text_key[row], "start": spot.astype(np.int32),
                     "windows": np.ones(len(row), np.int32)}
            yield repeats._batch(repeats._merge(found, length), ("doc", "text_key", "start", "windows"))
            a = b

    return (repeats.disputed_spans(disputed, texts)
            .mapInArrow(fetch, "name long, doc long, text_key long, start int, string binary").repartition("name")
            .mapInArrow(merge, "doc long, text_key long, start int, windows int"))


def _byte_sums(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return offsets, tb.byte_sums(data)


def remove_repeated_strings(docs: DataFrame, *, length: int = 100, id_column: str = "doc_id",
                            text_column: str = "text", common_anchor: int = COMMON_ANCHOR) -> DataFrame:
    """Texts without the bytes that lie in a string of ``length`` bytes which also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the same one.  Columns: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs), ``kept`` (the other bytes) and ``kept_sha256``.

    A null text is empty.  Of rows with one id, the hash of the text decides which is earlier; rows that repeat id and
    text are treated as one and get the same answer.  Null ids come last.  Other columns of ``docs`` are ignored.
    """
    tables = SharedTables(docs.sparkSession, "strings")
    texts = repeats.keyed_texts(docs, id_column, text_column)
    found = tables.save(repeats.compare_segments(texts, byte_units, length, within=True))
    place = F.struct("doc", "text_key", "start")
    disputed = found.where(F.col("kind") == repeats.DISPUTED)
    first = disputed.groupBy("name", "content").agg(F.min(place).alias("first"))
    common = first.groupBy("name").count().where(F.col("count") > common_anchor).select("name", F.lit(True).alias("common"))
    disputed = tables.save(disputed.join(first, ["name", "content"]).join(common, "name", "left")
                           .select("doc", "text_key", "start", "windows", "name", (place > F.col("first")).alias("later"),
                                   F.coalesce("common", F.lit(False)).alias("common")))
    columns = ("doc", "text_key", "start", "windows")
    repeated = (found.where(F.col("kind") == repeats.REPEATED).select(*columns)
                .union(disputed.where("later").select(*columns))
                .union(_merge_shards(disputed.where("NOT later AND NOT common"), texts, length)))
    if not disputed.where("NOT later AND common").isEmpty():
        repeated = repeated.union(repeats.compare_windows(disputed.where("NOT later AND common"), texts, _byte_sums, length,
                                                          within=True))
    spans = repeated.groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "spans"))):
                data, runs, removed = text.as_py().encode(), 0, 0
                size = len(data)
                if spans.is_valid:
                    start, windows = (x.to_numpy() for x in spans.values.flatten())
                    gone = tb.fill_runs(start, start + windows + length - 1, size)
                    runs, removed = int(np.count_nonzero(gone[1:] > gone[:-1])) + int(gone[0]), int(gone.sum())
                    data = np.frombuffer(data, np.uint8)[~gone].tobytes()
                out.append((doc_id.as_py(), size, removed, runs, data, hashlib.sha256(data).hexdigest()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return texts.join(spans, ["doc", "text_key"], "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
