"""Words, hashes and rolling windows of many texts at once, worked out on the bytes of an Arrow column.

The functions here run inside Spark tasks.  They treat a block of texts as one byte array with offsets, so that numpy
handles millions of words without a Python object for each.  Hashes are 64-bit and the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20
#: A word is a run of bytes other than space and the control characters 9 to 13.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int, base: int = _BASE) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd ``base`` modulo 2**64, and those of its inverse."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, BLOCK_BYTES + 4096)
        up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        have = np.cumprod(up), np.cumprod(down)
        if n <= BLOCK_BYTES + 4096:
            _powers[base] = have
    return have[0][:n], have[1][:n]


def text_blocks(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Splits a batch into blocks of rows with their text bytes and offsets; a null text is empty."""
    texts = pc.fill_null(batch.column(column), "")
    wide = pa.types.is_large_string(texts.type)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the number of words before each text (one more entry than texts)."""
    blank = np.ones(len(data) + 1, bool)
    blank[:-1] = IS_SPACE[data]
    inner = offsets[1:-1]
    begins, finishes = ~blank[:-1], ~blank[:-1]
    begins[1:] &= blank[:-2]
    finishes &= blank[1:]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] = ~blank[inner]
    finishes[inner - 1] = ~blank[inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


def prefix_sums(values: np.ndarray, base: int = _BASE) -> np.ndarray:
    """Prefix sums of ``values[i] * base**i``, for hashing any span with ``span_hashes``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values), base)[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """A hash of the values from ``starts`` to ``ends`` that depends on nothing else."""
    found = sums[ends]
    found -= sums[starts]
    found *= powers(len(sums), base)[1][starts]
    found += (ends - starts).astype(np.uint64) * np.uint64(_STEP)
    return mix(found)


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums over the bytes of a block."""
    return prefix_sums(_BYTE_VALUE[data])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    return span_hashes(byte_sums(data), starts, ends)


def fill_runs(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """A mask of ``size`` that is true inside the given spans, which may overlap."""
    change = np.bincount(starts, minlength=size + 1)[:size + 1] - np.bincount(ends, minlength=size + 1)[:size + 1]
    return np.cumsum(change)[:size] > 0


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers of the spans ``starts[i] .. starts[i] + lengths[i] - 1``, in order."""
    lengths = np.asarray(lengths, np.int64)
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(np.asarray(starts, np.int64) - before, lengths)
