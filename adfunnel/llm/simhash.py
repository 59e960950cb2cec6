"""Near-duplicate texts by SimHash fingerprints and Golay-code fuzzy hashing.

Two fingerprints of 64 bits that differ in at most three bits agree fully in one of four 16-bit segments and have at most
one error in the next segment.  The binary Golay code turns the second condition into equal keys: every 23-bit word lies
within three bits of exactly one codeword, so two words one bit apart either decode to the same codeword, or each lies
three bits from its own and four from the other's.  A fingerprint gets the keys of its codeword and of those neighbours,
fingerprints that share a key are compared, and the links found are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm import textbytes as tb
from adfunnel.llm.components import connected_components
from adfunnel.llm.shared import SharedTables

#: Generator polynomial of the binary Golay code of length 23.
GOLAY_GENERATOR = 0b101011100011
#: A bucket with more fingerprints is split by exact parts of the bits that are still free.
LARGE_BUCKET = 20_000
PAIRS_AT_ONCE = 2_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def golay_keys() -> np.ndarray:
    """For each 16-bit word, padded with zeros to 23 bits, the indices of its up to six codewords; -1 fills the rest."""
    data = np.arange(4096, dtype=np.uint32)
    code = np.zeros(4096, np.uint32)
    for bit in range(12):
        code ^= np.where(data >> bit & 1, np.uint32(GOLAY_GENERATOR << bit), np.uint32(0))
    keys = np.full((1 << 16, 6), -1, np.int16)
    for first in range(0, 1 << 16, 4096):
        words = np.arange(first, first + 4096, dtype=np.uint32)
        far = np.bitwise_count(words[:, None] ^ code)
        edge = (far == 3).any(axis=1)
        word, index = np.nonzero((far <= 3) | (far == 4) & edge[:, None])
        place = np.arange(len(word)) - np.searchsorted(word, word)
        keys[first + word, place] = index
    return keys


def _shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[list[bytes], np.ndarray]:
    """Word shingles of each text, words joined by one space, and the number of shingles before each text."""
    starts, ends, first = tb.word_spans(data, offsets)
    blank = tb.IS_SPACE[data]
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    place = np.cumsum(keep) - keep
    plain = np.where(blank, np.uint8(32), _LOWER[data])[keep].tobytes()
    count = np.diff(first)
    shingles = np.where(count > 0, np.maximum(count - words + 1, 1), 0)
    from_word = tb.ranges(first[:-1], shingles)
    to_word = from_word + np.repeat(np.minimum(count, words), shingles) - 1
    begin, end = place[starts[from_word]].tolist(), (place[ends[to_word] - 1] + 1).tolist()
    return [plain[a:b] for a, b in zip(begin, end)], np.concatenate([[0], np.cumsum(shingles)])


def fingerprints(data: np.ndarray, offsets: np.ndarray, words: int, seed: int = 42) -> np.ndarray:
    """SimHash of each text of a block: bit by bit the majority over its shingles' hashes; 0 without words."""
    shingles, first = _shingles(data, offsets, words)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, seed) for s in shingles), np.uint64, len(shingles))
    out = np.zeros(len(offsets) - 1, np.uint64)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, first[full], axis=0, dtype=np.int32)
        majority = 2 * ones > np.diff(first)[full, None]
        out[full] = np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def add_fingerprints(docs: DataFrame, id_column: str, text_column: str, words: int) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``fingerprint`` (64 bits as a signed number) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in tb.text_blocks(batch, "text"):
                found = fingerprints(data, offsets, words).view(np.int64)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text_key"), pa.array(found)],
                                                 ["doc_id", "text_key", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text_column).alias("text_key"),
                       F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, text_key long, fingerprint long")


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The least index that each of ``n`` nodes can reach over the links ``a[i]``, ``b[i]``."""
    root = np.arange(n)
    while True:
        x, y = root[a], root[b]
        differ = x != y
        if not differ.any():
            return root
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != (jump := root[root])).any():
            root = jump


def _close_pairs(group: np.ndarray, prints: np.ndarray, distance: int,
                 free: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs within a group whose fingerprints are close; rows are sorted by ``group``.

    ``free`` are the bits that may still differ within a group.  A group that is too large is compared in parts that
    agree in one of ``distance + 1`` slices of these bits, of which at least one has no error.
    """
    size = np.diff(np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group)))
    large = np.repeat(size > LARGE_BUCKET, size)
    if large.any() and len(free) > 4 * (distance + 1):
        rows = np.flatnonzero(large)
        for part in range(distance + 1):
            bits = free[part::distance + 1]
            mask = np.uint64(sum(1 << b for b in bits))
            kept, own = group[rows], prints[rows] & mask
            order = np.lexsort((own, kept))
            change = np.append(True, (kept[order][1:] != kept[order][:-1]) | (own[order][1:] != own[order][:-1]))
            rest = tuple(b for b in free if b not in bits)
            for a, b in _close_pairs(np.cumsum(change), prints[rows[order]], distance, rest):
                yield rows[order[a]], rows[order[b]]
        large_left = ~large
    else:
        large_left = np.ones(len(group), bool)
    at, apart = np.flatnonzero(large_left), 1
    while len(at):
        at = at[at + apart < len(group)]
        at = at[group[at + apart] == group[at]]
        close = at[np.bitwise_count(prints[at] ^ prints[at + apart]) <= distance]
        if len(close):
            yield close, close + apart
        apart += 1


def _links(prints: DataFrame, distance: int) -> DataFrame:
    """Links between distinct fingerprints, reduced in each task to one per fingerprint and bucket partition."""
    table = golay_keys()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for part in range(4):
                exact = (own >> np.uint64(16 * part)) & np.uint64(0xFFFF)
                near = table[(own >> np.uint64(16 * ((part + 1) % 4))) & np.uint64(0xFFFF)]
                row, column = np.nonzero(near >= 0)
                key = np.int64(part << 28) | exact[row].astype(np.int64) << 12 | near[row, column].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(own[row].view(np.int64))], ["key", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema=pa.schema([("key", pa.int64()), ("fingerprint", pa.int64())]))
        key, own = table["key"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
        order = np.argsort(key, kind="stable")
        key, own = key[order], own[order]
        nodes, place = np.unique(own, return_inverse=True)
        kept: list[tuple[np.ndarray, np.ndarray]] = []
        for a, b in _close_pairs(key, own, distance, tuple(range(64))) if len(key) else ():
            kept.append((place[a], place[b]))
            if sum(len(x) for x, _ in kept) > PAIRS_AT_ONCE:
                root = _roots(*(np.concatenate(x) for x in zip(*kept)), len(nodes))
                kept = [(np.flatnonzero(root != np.arange(len(nodes))), root[root != np.arange(len(nodes))])]
        if kept:
            root = _roots(*(np.concatenate(x) for x in zip(*kept)), len(nodes))
            linked = root != np.arange(len(nodes))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[linked].view(np.int64)), pa.array(nodes[root[linked]].view(np.int64))],
                                             ["a", "b"])

    return (prints.mapInArrow(keys, "key long, fingerprint long").repartition("key")
            .mapInArrow(compare, "a long, b long"))


def _grouped(docs: DataFrame, words: int, distance: int, id_column: str, text_column: str,
             tables: SharedTables) -> tuple[DataFrame, DataFrame]:
    """The fingerprinted rows, and the links of fingerprints (``node``) to the least one they reach (``component``)."""
    if not 0 <= distance <= 3:
        raise ValueError("the keys find fingerprints that differ in at most 3 bits")
    rows = tables.save(add_fingerprints(docs, id_column, text_column, words))
    return rows, connected_components(_links(rows.select("fingerprint").distinct(), distance), tables)


def _least_of_group(rows: DataFrame, roots: DataFrame, least: Column) -> DataFrame:
    """``root`` and ``least``, worked out for each fingerprint first, so copies of one text don't meet in one task."""
    by_print = rows.groupBy("fingerprint").agg(F.min(least).alias("least"))
    return (by_print.join(roots, by_print["fingerprint"] == roots["node"], "left")
            .groupBy(F.coalesce("component", "fingerprint").alias("root")).agg(F.min("least").alias("least")))


def simhash_components(docs: DataFrame, *, words: int = 3, distance: int = 3, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Groups of texts whose fingerprints link up: ``doc_id``, ``fingerprint`` and ``component_id``.

    Texts are lower-cased (A-Z), split at white space and hashed in shingles of ``words`` words, repeats included; a
    shorter text is one shingle.  Fingerprints link at ``distance`` (at most 3) or fewer differing bits, and
    ``component_id`` is the smallest ``doc_id`` that can be reached.

    Texts that are null, empty or blank have fingerprint 0 and link like any other.  Every row is returned, also
    repeated ones and those with a null id; a component of null ids alone has a null ``component_id``.  Other columns
    of ``docs`` are ignored.
    """
    tables = SharedTables(docs.sparkSession, "simhash")
    rows, roots = _grouped(docs, words, distance, id_column, text_column, tables)
    # Joins against saved tables can be split where one group has very many rows.
    least = tables.save(_least_of_group(rows, roots, F.col("doc_id")))
    prints = rows.select("fingerprint").distinct()
    rooted = prints.join(roots, prints["fingerprint"] == roots["node"], "left") \
        .select("fingerprint", F.coalesce("component", "fingerprint").alias("root"))
    named = tables.save(rooted.join(least, "root").select("fingerprint", F.col("least").alias("component_id")))
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_group(docs: DataFrame, *, words: int = 3, distance: int = 3, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """One row of each group, with all columns of ``docs``: the one with the smallest id.

    Rows with a null id come last, and among equal ids the hash of the text decides.  Of rows that repeat both id and
    text one stays.
    """
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    rows, roots = _grouped(docs, words, distance, id_column, text_column, SharedTables(docs.sparkSession, "simhash"))
    first = (_least_of_group(rows, roots, order)
             .select(F.col("least.doc_id").alias("__first_id"), F.col("least.text_key").alias("__first_key")))
    keyed = docs.withColumn("__text_key", F.xxhash64(text_column))
    found = keyed.join(first, keyed[id_column].cast("long").eqNullSafe(F.col("__first_id"))
                       & (F.col("__text_key") == F.col("__first_key")), "left_semi")
    return found.dropDuplicates([id_column, "__text_key"]).drop("__text_key")
