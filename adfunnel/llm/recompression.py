"""Removal of repeated passages by recompression.

A text is a sequence of word names that is shortened round by round.  First each run of one name gets a name of its own,
then neighbouring names of which the left is in one half of all names and the right in the other.  A new name is a hash of
what it stands for, so it is the same wherever in the corpus the words occur, without a table of names.  Inside equal
passages the rounds make equal choices, so long repeats share high-level names.  These names, verified by the words on
which they depend, are the anchors by which passages are brought together.  The windows around them are then compared
through hashes of all their words.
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

ROUNDS = 4
#: An anchor may depend on so many words before its first word and from it on.
BEFORE, AFTER = 10, 16
_FAR = 1 << 40


def _round(name: np.ndarray, low: np.ndarray, high: np.ndarray, start: np.ndarray, text: np.ndarray,
           seed: int) -> tuple[np.ndarray, ...]:
    """One round of naming.  ``low`` and ``high`` bound the words on which a name depends, beyond a text's end if the end
    matters."""
    def left(values: np.ndarray, missing: int) -> np.ndarray:
        return np.where(np.append(True, text[1:] != text[:-1]), missing, np.append(missing, values[:-1]))

    def right(values: np.ndarray, missing: int) -> np.ndarray:
        return np.where(np.append(text[1:] != text[:-1], True), missing, np.append(values[1:], missing))

    low, high = np.minimum(low, left(low, -_FAR)), np.maximum(high, right(high, _FAR))
    begin = np.flatnonzero(np.append(True, (name[1:] != name[:-1]) | (text[1:] != text[:-1])))
    count = np.diff(np.append(begin, len(name)))
    low, high = np.minimum.reduceat(low, begin), np.maximum.reduceat(high, begin)
    name, start, text = name[begin], start[begin], text[begin]
    name = np.where(count > 1, tb.mix(name + count.astype(np.uint64) * np.uint64(0xA24BAED4963EE407)), name)

    second = (tb.mix(name + np.uint64(seed)) & np.uint64(1)).astype(bool)
    joins = np.append(~second[:-1] & second[1:] & (text[1:] == text[:-1]), False)
    joined = np.append(False, joins[:-1])
    next_low, next_high = right(low, -_FAR), right(high, _FAR)
    before_low, before_high = left(low, -_FAR), left(high, _FAR)
    low, high = (np.where(second, np.minimum(low, before_low), np.minimum(low, next_low)),
                 np.where(second, np.maximum(high, before_high), np.maximum(high, next_high)))
    pair = tb.mix(name * np.uint64(0x9FB21C651E98DF25) + np.append(name[1:], np.uint64(0)) + np.uint64(seed))
    name = np.where(joins, pair, name)
    keep = ~joined
    return name[keep], low[keep], high[keep], start[keep], text[keep]


def word_units(data: np.ndarray, offsets: np.ndarray) -> repeats.Units:
    """The words of a block; the anchor at a word is the highest name that starts there and depends on words nearby."""
    starts, ends, first = tb.word_spans(data, offsets)
    words = tb.word_hashes(data, starts, ends)
    at = np.arange(len(words))
    names, level = words.copy(), np.zeros(len(words), np.uint64)
    state = words, at, at + 1, at, np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    for done in range(1, ROUNDS + 1) if len(words) else ():
        state = _round(*state, seed=done * 0x632BE59BD9B4E019 % (1 << 64))
        name, low, high, start, _ = state
        near = (low >= start - BEFORE) & (high <= start + AFTER)
        names[start[near]] = name[near]
        level[start[near]] = done
    order = (np.uint64(ROUNDS) - level) << np.uint64(61) | tb.mix(names) >> np.uint64(3)
    sums = tb.prefix_sums(words)
    inner = at[BEFORE:len(at) - AFTER + 1]  # every window with this anchor has the words around it too
    names[inner] = tb.mix(names[inner] + tb.span_hashes(sums, inner - BEFORE, inner + AFTER))
    return repeats.Units(first, names, order, BEFORE, AFTER, sums)


def word_sums(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words before each text of a block and prefix sums over the words."""
    starts, ends, first = tb.word_spans(data, offsets)
    return first, tb.prefix_sums(tb.word_hashes(data, starts, ends))


def remove_repeated_passages(docs: DataFrame, *, length: int = 50, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Texts without the passages that a document with a smaller id also has.

    A word goes if it lies in a window of ``length`` words whose words also follow each other in a document with a
    smaller id.  Columns: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the other words, joined by one space)
    and ``kept_sha256``.

    Null and empty texts have no words.  Rows with one id don't count as earlier than each other, and null ids come
    last.  Other columns of ``docs`` are ignored.
    """
    tables = SharedTables(docs.sparkSession, "passages")
    texts = repeats.keyed_texts(docs, id_column, text_column)
    found = tables.save(repeats.compare_segments(texts, word_units, length, within=False))
    repeated = found.where(F.col("kind") == repeats.REPEATED).select("doc", "text_key", "start", "windows")
    disputed = found.where(F.col("kind") == repeats.DISPUTED)
    spans = (repeated.union(repeats.compare_windows(disputed, texts, word_sums, length, within=False)).groupBy("doc", "text_key")
             .agg(F.collect_list(F.struct("start", "windows")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "spans"))):
                words = text.as_py().encode().split()
                gone = np.zeros(len(words), bool)
                if spans.is_valid:
                    start, windows = (x.to_numpy() for x in spans.values.flatten())
                    gone = tb.fill_runs(start, start + windows + length - 1, len(words))
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                kept = b" ".join(words)
                out.append((doc_id.as_py(), len(gone), int(gone.sum()), kept.decode(), hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
                pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    return texts.join(spans, ["doc", "text_key"], "left").select("doc_id", "text", "spans") \
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")
