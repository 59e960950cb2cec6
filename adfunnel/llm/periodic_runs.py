"""Periodic runs: stretches of text that say the same few words over and over.

A run repeats its first words at least three more times, so none of its words is rare within it.  This allows recursive
frequency splitting: words that occur too rarely in a segment can't belong to a run there and split it, the parts are
counted again, and so on until nothing changes.  Little of ordinary prose survives.  What does is scanned at every lag.
A run of period q covers a multiple of q from the segment's start with three periods after it, so lag q is tried at steps
of q, and a segment of m words costs about m log m comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm import textbytes as tb

#: A run has its period this many times at least, and this many words.
LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Places compared at once.
PLACES_AT_ONCE = 4_000_000

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def split_by_frequency(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the segments that can hold runs; ``first`` counts the words before each text."""
    at = np.arange(len(words))
    segment = np.repeat(np.arange(len(first) - 1), np.diff(first)).astype(np.uint64)
    done = [np.zeros((2, 0), np.int64)]
    while len(at):
        # Two words with one hash would look more frequent than they are, which only costs a useless scan.
        _, group, count = np.unique(tb.mix(words[at] + tb.mix(segment + np.uint64(1))), return_inverse=True, return_counts=True)
        frequent = count[group] >= LEAST_PERIODS
        kept, own = at[frequent], segment[frequent]
        begin = np.flatnonzero(np.append(True, (kept[1:] != kept[:-1] + 1) | (own[1:] != own[:-1]))[:len(kept)])
        length = np.diff(np.append(begin, len(kept)))
        before = np.bincount(segment.astype(np.int64))
        stable = length == before[own[begin].astype(np.int64)]
        done.append(np.stack([kept[begin[stable]], length[stable]]))
        again = ~stable & (length >= LEAST_WORDS)
        at = kept[tb.ranges(begin[again], length[again])]
        segment = np.repeat(np.arange(np.count_nonzero(again)), length[again]).astype(np.uint64)
    start, length = np.concatenate(done, axis=1)
    return start[length >= LEAST_WORDS], length[length >= LEAST_WORDS]


def _least_factors(n: int) -> np.ndarray:
    """The smallest prime factor of every number up to ``n``."""
    least = np.arange(n + 1)
    for p in range(2, int(n ** 0.5) + 1):
        if least[p] == p:
            multiples = least[p * p::p]
            multiples[multiples == np.arange(p * p, n + 1, p)] = p
    return least


def _agreement(sums: np.ndarray, left: np.ndarray, right: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from ``left`` and ``right`` on, up to ``most``; backwards if ``step`` is -1."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        a, b = (left, right) if step > 0 else (left - middle, right - middle)
        same = tb.span_hashes(sums, a, a + middle) == tb.span_hashes(sums, b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def scan_lags(words: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs within the given segments, in order of start and period."""
    sums = tb.prefix_sums(words)
    lags = length // LEAST_PERIODS
    segment = np.repeat(np.arange(len(start)), lags)
    lag = tb.ranges(np.ones(len(start), np.int64), lags)
    places = length[segment] // lag - 2
    least = _least_factors(int(lags.max(initial=1)))
    bounds = np.searchsorted(np.cumsum(places), np.arange(PLACES_AT_ONCE, places.sum() + PLACES_AT_ONCE, PLACES_AT_ONCE), "right")
    found, a = [np.zeros((3, 0), np.int64)], 0
    for b in [*bounds.tolist(), len(lag)]:
        b = min(max(b, a + 1), len(lag))
        if a == b:
            continue
        own = np.repeat(np.arange(a, b), places[a:b])
        q = lag[own]
        at = start[segment[own]] + tb.ranges(np.zeros(b - a, np.int64), places[a:b]) * q
        near = np.flatnonzero(words[at] == words[at + q])
        near = near[words[at[near] + q[near]] == words[at[near] + 2 * q[near]]]
        own, at, q = own[near], at[near], q[near]
        same = tb.span_hashes(sums, at, at + 2 * q) == tb.span_hashes(sums, at + q, at + 3 * q)
        own, at, q = own[same], at[same], q[same]
        # Successive places of one lag belong to one run.
        head = np.append(True, (own[1:] != own[:-1]) | (at[1:] != at[:-1] + q[1:]))[:len(at)]
        own, at, q = own[head], at[head], q[head]
        # A smaller period divides this one, so it is enough to try the lag divided by each of its prime factors.
        smallest, rest = np.ones(len(q), bool), q.copy()
        while (rest > 1).any():
            part = q // least[rest]
            smallest &= (rest == 1) | (tb.span_hashes(sums, at, at + 3 * q - part) != tb.span_hashes(sums, at + part, at + 3 * q))
            rest //= least[rest]
        own, at, q = own[smallest], at[smallest], q[smallest]
        begin, end = start[segment[own]], start[segment[own]] + length[segment[own]]
        back = _agreement(sums, at, at + q, at - begin, -1)
        ahead = _agreement(sums, at + 2 * q, at + 3 * q, end - at - 3 * q, 1)
        found.append(np.stack([at - back, back + 3 * q + ahead, q]))
        a = b
    begin, size, period = np.unique(np.concatenate(found, axis=1), axis=1)
    enough = size >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    begin, size, period = begin[enough], size[enough], period[enough]
    order = np.lexsort((period, begin))
    return begin[order], size[order], period[order]


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    before = np.concatenate([[0], np.cumsum(kept)])[first]
    sizes = (ends - starts)[kept] + 1
    joined = np.append(data, np.uint8(32))[tb.ranges(starts[kept], sizes)]
    after = np.concatenate([[0], np.cumsum(sizes)])
    joined[after[1:] - 1] = 32
    raw = joined.tobytes()
    return pa.array([raw[a:max(a, b - 1)].decode() for a, b in zip(after[before[:-1]].tolist(), after[before[1:]].tolist())], pa.string())


def find_periodic_runs(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The periodic runs of every text: ``doc_id``, ``n_words``, ``runs`` and ``collapsed``.

    A run is a stretch of words with a smallest period q (words q apart are equal) that has at least six words and four
    periods and can't be made longer.  ``runs`` lists their first word's number, length and period by start and period.
    ``collapsed`` has the text's words joined by single spaces, and of each run only the first q words, unless another run
    takes these too.

    Words are parted by white space and compared exactly.  A text that is null, empty or blank has no words and no runs.
    Repeated rows and null ids are treated like any other row, and other columns of ``docs`` are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in tb.text_blocks(batch, "text"):
                starts, ends, first = tb.word_spans(data, offsets)
                words = tb.word_hashes(data, starts, ends)
                begin, length, period = scan_lags(words, *split_by_frequency(words, first))
                kept = ~tb.fill_runs(begin + period, begin + length, len(words))
                text = np.searchsorted(first, begin, "right") - 1
                runs = pa.StructArray.from_arrays([pa.array(begin - first[text]), pa.array(length), pa.array(period)],
                                                  ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(np.searchsorted(begin, first).astype(np.int32), runs),
                     _collapsed(data, starts, ends, first, kept)], ["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(find, f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def summarise_runs(found: DataFrame) -> DataFrame:
    """Each text's number of runs, its strongest run and checksums of all runs and of the collapsed text.

    The strongest run has the most periods; the first wins a tie, then the one with the smaller period.  Texts without a
    run have nulls there.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"],
                                                                F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
