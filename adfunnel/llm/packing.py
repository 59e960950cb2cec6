"""Packing of tokenised texts into training sequences by power-of-two decomposition.

A text of L tokens is cut into pieces whose lengths are the binary digits of L (long texts first give pieces of the
largest length).  Each piece is a sequence of its own, so no sequence holds two texts and none needs padding; sequences
of one length form a bucket, from which a trainer draws batches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm import textbytes as tb
from adfunnel.llm.tokens import TextEncoder

SCHEMA = "doc_id long, start long, length long, token_ids array<int>, ids_crc32 long, doc_tokens long"


def pieces(n: int, longest: int) -> Iterator[tuple[int, int]]:
    """Start and length of the power-of-two pieces of ``n`` tokens, longest first."""
    start, length = 0, longest
    while start < n:
        while length > n - start:
            length //= 2
        yield start, length
        start += length


def pack_power_of_two(docs: DataFrame, tokenizer_path: str, *, end_id: int = 1, longest: int = 2048,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of each text, ready to train on without padding.

    Columns: ``doc_id``, ``start`` (the text's ids before the piece), ``length`` (a power of two up to ``longest``, also
    the piece's bucket), ``token_ids``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens`` (the text's ids with ``end_id``), ``sequence_id`` (unique) and ``offset`` (always 0).

    The tokenizer file must be one that drops white space and encodes the words between it on their own.  A null or
    empty text is the single token ``end_id``.  Rows with a null or repeated id are packed like others.  Other columns
    of ``docs`` are ignored.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_path)
        for batch in batches:
            for rows, data, offsets in tb.text_blocks(batch, "text"):
                ids, before = encoder(data, offsets)
                out: list[list] = [[], [], [], [], [], []]
                for doc_id, a, b in zip(rows.column("id").to_pylist(), before[:-1].tolist(), before[1:].tolist()):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    for start, length in pieces(len(own), longest):
                        piece = own[start:start + length]
                        for column, value in zip(out, (doc_id, start, length, piece, zlib.crc32(piece), len(own))):
                            column.append(value)
                lengths = np.array(out[2], np.int64)
                flat = pa.array(np.concatenate(out[3]).astype(np.int32))
                token_ids = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), flat)
                longs = [pa.array(x, pa.int64()) for x in (*out[:3], *out[4:])]
                yield pa.RecordBatch.from_arrays([*longs[:3], token_ids, *longs[3:]],
                                                 ["doc_id", "start", "length", "token_ids", "ids_crc32", "doc_tokens"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return (rows.mapInArrow(pack, SCHEMA)
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))
