"""Benchmark decontamination: finds short test items inside long documents.

A document contains an item when it has at least a given share of the item's word shingles.  Items are partitioned by
size.  The MinHash sketch of an item is its smallest shingle hashes, as many as its size class needs so that a document
with that share of the shingles must have one of them.  Documents are searched for these hashes, and every item found
this way is verified by exact containment over all its shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, floor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm import textbytes as tb

#: Characters of items whose sketches are searched for in one pass over the documents.
BLOCK_CHARS = 16_000_000

#: Characters that part words here: all but letters, with their combining marks, and digits.
BREAKS = r"[^\p{L}\p{M}\p{N}]+"


def _shingles(texts: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts as (first row, rows, hashes of their shingles of ``words`` words, shingles before each text)."""
    row = 0
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), BREAKS, " ")
    for rows, data, offsets in tb.text_blocks(pa.RecordBatch.from_arrays([plain], ["text"]), "text"):
        starts, ends, first = tb.word_spans(data, offsets)
        hashes = tb.word_hashes(data, starts, ends)
        count = np.maximum(np.diff(first) - words + 1, 0)
        at = tb.ranges(first[:-1], count)
        sums = tb.prefix_sums(hashes)
        yield row, len(rows), tb.span_hashes(sums, at, at + words), np.concatenate([[0], np.cumsum(count)])
        row += len(rows)


@dataclass(frozen=True)
class ItemIndex:
    """Sketches of a block of items that have shingles of one length."""

    words: int
    ids: list
    shingles: list[np.ndarray]
    sketch: np.ndarray
    item: np.ndarray
    least: float

    @staticmethod
    def build(ids: list, shingles: list[np.ndarray], words: int, least: float) -> "ItemIndex":
        parts = []
        for own in shingles:
            largest_of_class = 2 ** len(own).bit_length() - 1
            parts.append(own[:floor((1 - least) * largest_of_class + 1e-9) + 1])
        sketch = np.concatenate(parts)
        item = np.repeat(np.arange(len(ids)), [len(p) for p in parts])
        order = np.argsort(sketch, kind="stable")
        return ItemIndex(words, ids, shingles, sketch[order], item[order], least)

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Yields (row, item, containment) for the items that the texts contain."""
        common = np.zeros(1 << 16, bool)
        common[self.sketch & np.uint64(0xFFFF)] = True
        for row, rows, hashes, first in _shingles(texts, self.words):
            maybe = np.flatnonzero(common[hashes & np.uint64(0xFFFF)])
            begin, end = (np.searchsorted(self.sketch, hashes[maybe], side) for side in ("left", "right"))
            text = np.searchsorted(first, maybe, "right") - 1
            pairs = np.repeat(text, end - begin) * len(self.ids) + self.item[tb.ranges(begin, end - begin)]
            last, own = -1, hashes[:0]
            for pair in np.unique(pairs).tolist():
                text, item = divmod(pair, len(self.ids))
                if text != last:
                    last, own = text, np.unique(hashes[first[text]:first[text + 1]])
                wanted = self.shingles[item]
                at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                share = float(np.count_nonzero(own[at] == wanted)) / len(wanted)
                if share >= self.least:
                    yield row + text, item, share


def item_indexes(items: DataFrame, *, words: int = 5, least: float = 0.8, id_column: str = "item_id",
                 text_column: str = "text") -> Iterator[list[ItemIndex]]:
    """Indexes for all items, a bounded block of items at a time.

    Items shorter than ``words`` words are searched for as a whole.  Items without words are left out.
    """
    rows = items.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("text IS NOT NULL")
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = ceil(chars / BLOCK_CHARS)
    for block in range(blocks):
        found = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).distinct().collect()
        texts, ids = pa.array([r["text"] for r in found], pa.string()), [r["id"] for r in found]
        by_length: dict[int, dict[int, np.ndarray]] = {}
        for length in range(words, 0, -1):
            for row, rows_here, hashes, first in _shingles(texts, length):
                for i in range(rows_here):
                    own = np.unique(hashes[first[i]:first[i + 1]])
                    if len(own) and not any(row + i in known for known in by_length.values()):
                        by_length.setdefault(length, {})[row + i] = own
        yield [ItemIndex.build([ids[i] for i in known], list(known.values()), length, least)
               for length, known in by_length.items()]


def find_items(docs: DataFrame, items: DataFrame, *, words: int = 5, least: float = 0.8, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """Pairs of a document and an item that it contains: ``doc_id``, ``item_id`` and ``containment``.

    Letters are compared in lower case, and only letters and digits make words.  Null or empty texts contain nothing
    and are contained in nothing.  Repeated documents are reported once each, equal items with one id once.  Other
    columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    item_type = items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, item_id {item_type}, containment double"
    kind = pa.int64() if item_type in ("bigint", "int") else None
    found = docs.sparkSession.createDataFrame([], schema)
    for indexes in item_indexes(items, words=words, least=least):
        def search(batches: Iterator[pa.RecordBatch], indexes=indexes) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in indexes:
                    if hits := list(index.search(batch.column("text"))):
                        row, item, share = zip(*hits)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("doc_id").take(pa.array(row)), pa.array([index.ids[i] for i in item], kind),
                             pa.array(share, pa.float64())], ["doc_id", "item_id", "containment"])

        found = found.union(rows.mapInArrow(search, schema))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, *, words: int = 5, least: float = 0.8,
                      text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that contain no item of at least ``words`` words.

    Shorter items, single names for instance, occur in clean texts too.  Null and empty texts stay, and repeated rows are
    judged alike.
    """
    at = docs.columns.index(text_column)
    for indexes in item_indexes(items, words=words, least=least):
        def clean(batches: Iterator[pa.RecordBatch], indexes=indexes) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                for index in (i for i in indexes if i.words == words):
                    keep[[row for row, _, _ in index.search(batch.column(at))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
