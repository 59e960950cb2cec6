"""Token ids of a corpus in Parquet files, in the order of document ids.

A document is a row whose ids are a list column.  The files are laid out for partial reads:

- Token ids are dictionary-encoded, about two bytes each; document ids and counts are delta-encoded.
- Row groups and pages have a set size, and page indexes let a search for a few documents read a few pages.
- A reader that needs only counts or positions never touches the column of ids.

Every task writes one range of ids and counts its own tokens.  A small table beside the files has the tokens before each
range, so a document's position in the whole corpus is known without a second pass.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel.llm import textbytes as tb
from adfunnel.llm.tokens import TextEncoder

COLUMNS = ("doc_id", "part", "before", "n_tokens", "token_ids")


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, *, end_id: int = 2, id_column: str = "doc_id",
                      text_column: str = "text", metadata: Sequence[str] = (), row_group_bytes: int = 32 << 20,
                      page_bytes: int = 256 << 10) -> None:
    """Writes the ids of every text, followed by ``end_id``, to the new folder ``path``.

    The tokenizer file must be one that drops white space and encodes the words between it on their own.  A null or empty
    text is the single id ``end_id``.  Rows with a null id come first, and rows with one id keep the order of the table.
    Columns named in ``metadata`` are stored beside the ids; they may not be called like the columns of the files.
    """
    if clash := set(metadata) & set(COLUMNS):
        raise ValueError(f"metadata columns need other names: {', '.join(sorted(clash))}")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = TextEncoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows, data, offsets in tb.text_blocks(batch, "__text"):
                ids, first = encoder(data, offsets)
                # Every text gets its end id, so positions after it move on by one.
                ids = np.insert(ids.view(np.int32), first[1:], end_id)
                first = first + np.arange(len(first))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(rows), part, np.int32)), pa.array(before + first[:-1]),
                     pa.array(np.diff(first)), pa.ListArray.from_arrays(first.astype(np.int32), pa.array(ids)),
                     *(rows.column(c) for c in metadata)], [*COLUMNS, *metadata])
                before += int(first[-1])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("__text"),
                       F.monotonically_increasing_id().alias("__row"), *metadata)
    kept = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in rows.select(*metadata).schema)
    (rows.repartitionByRange("doc_id", "__row").sortWithinPartitions("doc_id", "__row")
     .mapInArrow(encode, f"doc_id long, part int, before long, n_tokens long, token_ids array<int>{kept}")
     .write.option("parquet.writer.version", "v2").option("parquet.block.size", row_group_bytes)
     .option("parquet.page.size", page_bytes).option("parquet.enable.dictionary#doc_id", "false")
     .option("parquet.enable.dictionary#before", "false").option("parquet.enable.dictionary#n_tokens", "false")
     .parquet(f"{path}/documents"))
    spark = docs.sparkSession
    totals = spark.read.parquet(f"{path}/documents").groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    # One row for each written range, however many documents it has.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (totals.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("part_start")).coalesce(1)
     .write.parquet(f"{path}/parts"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``token_ids`` and the stored metadata.

    Only the columns that are used are read, and conditions on ``doc_id`` reach the page indexes.
    """
    documents, parts = spark.read.parquet(f"{path}/documents"), spark.read.parquet(f"{path}/parts")
    metadata = [c for c in documents.columns if c not in COLUMNS]
    return documents.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "token_ids", *metadata)


def with_checksums(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit numbers."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            bounds, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return documents.select("doc_id", "start", "n_tokens", "token_ids").mapInArrow(
        check, "doc_id long, start long, n_tokens long, ids_crc32 long")
