"""The operators of this subpackage applied to the tables of a folder, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm import (containment, language, line_templates, main_text, packing, quality, recompression, simhash,
                          suffix_merge, token_files)
from adfunnel.sources.tables import load
from adfunnel.workspace import new_run_dir


def word_tokenizer_path() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share of its shingles found."""
    return containment.find_items(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near-duplicates."""
    return simhash.simhash_components(load(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its token ids."""
    return packing.pack_power_of_two(load(spark, tables_dir, "documents"), word_tokenizer_path()) \
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def tokenised_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in the token files of the corpus, with a checksum of the ids read back from them."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(load(spark, tables_dir, "documents"), word_tokenizer_path(), path)
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the rows outside the held-out fold."""
    docs = load(spark, tables_dir, "documents")
    held_out = language.in_fold(F.col("doc_id"))
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = load(spark, tables_dir, "pages")
    return main_text.extract_main_text(pages, main_text.fit_weights(pages))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and the verdict of the quality rules."""
    return quality.quality_rules(load(spark, tables_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of every document without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(load(spark, tables_dir, "documents").select("doc_id", "text"))


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier strings of 100 bytes, and a checksum of the rest."""
    return suffix_merge.remove_repeated_strings(load(spark, tables_dir, "documents")).drop("kept")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of 50 words from earlier documents, and a checksum of the rest."""
    return recompression.remove_repeated_passages(load(spark, tables_dir, "documents")).drop("kept_text")
