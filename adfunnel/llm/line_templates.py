"""Removal of boilerplate lines by log templates.

Lines are parsed like log messages in a tree of fixed depth: by their number of words, then by their leading words, then
by the constant words of a template.  Words with a digit are variable fields everywhere.  Beyond the leading words a
template may also generalise every second word, so lines that differ in a name or a date still share a template.
Templates that recur in many documents are boilerplate, and their lines are dropped.

Copies of one text share all their lines, which doesn't make these boilerplate.  So a document counts for a template only
as the share that it has of its copies.  How many copies it has among the documents with that template is told by MinHash:
the median, over a few sketch values, of the documents that have the same value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm import textbytes as tb
from adfunnel.llm.shared import SharedTables

#: Leading words that are always constant, the depth of the tree below the word count.
LEADING_WORDS = 3
#: Constant words that a generalised template has at least.
LEAST_CONSTANTS = 8
#: Documents in which a template occurs at least, to count as recurring; copies of one text count as one.
LEAST_DOCUMENTS = 5
#: MinHash values of a text, an odd number so that the median is one of them, and the words of a shingle.
SKETCH_VALUES = 9
SHINGLE_WORDS = 3

_VARIABLE = np.uint64(0x5851F42D4C957F2D)


def line_templates(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Templates of all lines with a word in a block: text index, line index in that text, template hash."""
    starts, ends, first = tb.word_spans(data, offsets)
    hashes = tb.word_hashes(data, starts, ends)
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    variable = digits[ends] > digits[starts]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    line = breaks[starts] - breaks[offsets[text]]
    begin = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (line[1:] != line[:-1]))[:len(text)])
    count = np.diff(np.append(begin, len(text)))
    place = np.arange(len(text)) - np.repeat(begin, count)
    out = []
    for masked in (variable, *(variable | (place >= LEADING_WORDS) & (place % 2 == odd) for odd in (0, 1))):
        constants = np.add.reduceat(~masked, begin) if len(begin) else begin
        sums = tb.prefix_sums(np.where(masked, _VARIABLE, hashes))
        template = tb.span_hashes(sums, begin, begin + count)
        use = constants >= (LEAST_CONSTANTS if masked is not variable else 0)
        out.append((text[begin[use]], line[begin[use]], template[use]))
    return tuple(np.concatenate(x) for x in zip(*out))


def text_sketches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash values of each text of a block, one row a text; zeros without words."""
    starts, ends, first = tb.word_spans(data, offsets)
    sums = tb.prefix_sums(tb.word_hashes(data, starts, ends))
    at = np.arange(len(starts))
    shingles = tb.span_hashes(sums, at, np.minimum(at + SHINGLE_WORDS, np.repeat(first[1:], np.diff(first))))
    out = np.zeros((len(offsets) - 1, SKETCH_VALUES), np.int32)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        factors = tb.mix(np.arange(1, SKETCH_VALUES + 1, dtype=np.uint64)) | np.uint64(1)
        for i, factor in enumerate(factors):
            out[full, i] = tb.mix(np.minimum.reduceat(shingles * factor, first[full])).astype(np.uint32).view(np.int32)
    return out


def _recurring_templates(lines: DataFrame, least_documents: int) -> DataFrame:
    """The ``template`` values that occur in enough documents that aren't copies of each other."""
    texts = lines.where("first_in_text").groupBy("template", "sketch").agg(F.count("*").alias("texts"))
    values = texts.select("template", "sketch", "texts", F.posexplode("sketch").alias("place", "value"))
    met = values.groupBy("template", "place", "value").agg(F.sum("texts").alias("met"))
    copies = F.sort_array(F.collect_list("met"))[SKETCH_VALUES // 2]
    shares = (values.join(met, ["template", "place", "value"]).groupBy("template", "sketch")
              .agg((F.first("texts") / copies).alias("share")))
    return (shares.groupBy("template").agg(F.round(F.sum("share"), 3).alias("documents"))
            .where(F.col("documents") >= least_documents).select("template"))


def recurring_lines(docs: DataFrame, id_column: str, text_column: str, least_documents: int) -> DataFrame:
    """``doc_id``, ``text_key`` and ``dropped``, the indices of the document's lines whose template recurs."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in tb.text_blocks(batch, "text"):
                text, line, template = line_templates(data, offsets)
                order = np.lexsort((line, template, text))
                text, line, template = text[order], line[order], template[order]
                sketch = text_sketches(data, offsets)[text]
                places = pa.array(np.arange(len(text) + 1, dtype=np.int32) * SKETCH_VALUES)
                again = np.append(False, (text[1:] == text[:-1]) & (template[1:] == template[:-1]))[:len(text)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(text)), rows.column("text_key").take(pa.array(text)),
                     pa.array(line.astype(np.int32)), pa.array(template.view(np.int64)), pa.array(~again),
                     pa.ListArray.from_arrays(places, pa.array(sketch.ravel()))],
                    ["doc_id", "text_key", "line", "template", "first_in_text", "sketch"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text_column).alias("text_key"),
                       F.col(text_column).cast("string").alias("text"))
    lines = rows.mapInArrow(parse, "doc_id long, text_key long, line int, template long, first_in_text boolean, sketch array<int>")
    common = lines.where("first_in_text").groupBy("template").count().where(F.col("count") >= least_documents)
    # Joins against saved tables can be split where one template has very many lines.
    tables = SharedTables(docs.sparkSession, "lines")
    shared = tables.save(lines.join(tables.save(common.select("template")), "template"))
    return (shared.join(tables.save(_recurring_templates(shared, least_documents)), "template").groupBy("doc_id", "text_key")
            .agg(F.collect_set("line").alias("dropped")))


def drop_recurring_lines(docs: DataFrame, *, least_documents: int = LEAST_DOCUMENTS, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """``docs`` without recurring lines, with the columns ``lines_seen`` and ``lines_dropped`` added.

    Lines are parted by line feeds, and lines without a word are never dropped.  Every document stays, if need be with
    an empty text.  A null text stays null.  Texts that share most of their words count as one document, so lines that
    only copies of one text have stay in all of them.  Other columns are passed through.
    """
    found = recurring_lines(docs, id_column, text_column, least_documents) \
        .toDF("__doc_id", "__text_key", "__dropped")
    joined = docs.join(found, docs[id_column].cast("long").eqNullSafe(F.col("__doc_id"))
                       & (F.xxhash64(docs[text_column]) == F.col("__text_key")), "left")
    lines = F.split(F.col(text_column), "\n")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("__dropped", i)), "\n")
    found_any = F.col("__dropped").isNotNull()
    return joined.select(
        *(F.when(found_any, kept).otherwise(F.col(text_column)).alias(text_column) if c == text_column else F.col(c)
          for c in docs.columns),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("lines_seen"),
        F.when(found_any, F.size("__dropped")).otherwise(0).cast("long").alias("lines_dropped"))
