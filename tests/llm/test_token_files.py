"""Token files against the tokenizer itself.  All texts are made up for the tests."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adfunnel.llm import textbytes as tb
from adfunnel.llm import token_files
from adfunnel.llm.tokens import TextEncoder

TEXTS = [None, "", " \n\t", "A", "Plain words, here: (1024) x2!", "it's <|endoftext|> O'Neil's ''s 'S don''t", "a b 　 \x85",
         "İstanbul ΟΔΟΣ été x​y 中文字 12½ª Àÿ×÷ß", "_a_ \x1c\x1d q", "word " * 40_000, "été ÉTÉ..."]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def test_words_are_encoded_like_whole_texts(path, tokenizer):
    batch = pa.RecordBatch.from_arrays([pa.array(TEXTS, pa.string())], ["text"])
    encoder = TextEncoder(path)
    for _ in range(2):  # learned, then remembered
        got = []
        for _, data, offsets in tb.text_blocks(batch, "text"):
            ids, before = encoder(data, offsets)
            got += [ids[a:b].tolist() for a, b in zip(before[:-1], before[1:])]
        assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_files_hold_the_corpus_in_order(spark, path, tokenizer, tmp_path):
    rows = [(i * 7 % 11 + 100, t, f"s{i}", i) for i, t in enumerate(TEXTS)]
    rows += [(None, "no id", "n", 1), (103, "same id", "t", 2), (103, "same id", "t", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part_of long").repartition(5)
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, folder, metadata=["source"], row_group_bytes=64 << 10, page_bytes=8 << 10)
    found = token_files.read_token_files(spark, folder)
    got = found.orderBy("start").collect()
    ids = [r.doc_id for r in got]
    assert ids[0] is None and ids[1:] == sorted(r[0] for r in rows if r[0] is not None)
    texts = {source: text for _, text, source, _ in rows}
    start = 0
    for r in got:
        assert r.token_ids == tokenizer.encode(texts[r.source] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens) == (start, len(r.token_ids))
        start += r.n_tokens
    sums = {(r.doc_id, r.start): r.ids_crc32 for r in token_files.with_checksums(found).collect()}
    assert sums == {(r.doc_id, r.start): zlib.crc32(np.array(r.token_ids, "<u4").tobytes()) for r in got}

    encodings, indexed = {}, True
    for name in os.listdir(f"{folder}/documents"):
        if name.endswith(".parquet"):
            meta = pq.ParquetFile(f"{folder}/documents/{name}").metadata
            for group in range(meta.num_row_groups):
                for column in map(meta.row_group(group).column, range(meta.num_columns)):
                    encodings.setdefault(column.path_in_schema, set()).update(column.encodings)
                    indexed &= column.has_offset_index
    assert indexed and "DELTA_BINARY_PACKED" in encodings["doc_id"] and "RLE_DICTIONARY" in encodings["token_ids.list.element"]
    # Positions alone leave the ids unread, and a search by id is pushed down to the scan.
    plan = found.where("doc_id = 103").select("start")._jdf.queryExecution().executedPlan().toString()
    assert "token_ids" not in plan and "EqualTo(doc_id,103)" in plan


def test_no_documents_and_clashing_names(spark, path, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string, part int")
    token_files.write_token_files(none, path, str(tmp_path / "none"))
    assert token_files.with_checksums(token_files.read_token_files(spark, str(tmp_path / "none"))).count() == 0
    with pytest.raises(ValueError, match="part"):
        token_files.write_token_files(none.withColumn("part", F.lit(1)), path, str(tmp_path / "clash"), metadata=["part"])
