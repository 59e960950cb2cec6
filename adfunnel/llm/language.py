"""Language identification by compression.

Each language has a raw-content dictionary of sample text.  A text is encoded with every dictionary, and the language
whose dictionary gives the fewest bytes wins.  When the two smallest sizes are close, the text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes encoded together.  Every block starts from the dictionary alone, so a long text can't drown it out.
BLOCK_BYTES = 2048
LEVEL = 5
#: A size advantage, as a share of the runner-up's size, that counts as certain.
SURE_MARGIN = 0.05
#: Texts with a smaller advantage are rejected.
LEAST_MARGIN = 0.002
UNKNOWN = "und"
#: Parts of a language's texts that are ranked on their own when it is sampled.
RANKED_PARTS = 16

#: Lower-case letters and bytes beyond ASCII stay, everything else becomes a space.
_LETTERS_ONLY = bytes(c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def letters(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())


@dataclass(frozen=True)
class LanguageModel:
    """Sample text for each language, the most frequent language first."""

    samples: dict[str, bytes]


def train(labelled: DataFrame, *, text_column: str = "text", language_column: str = "lang", sample_rows: int = 300,
          sample_chars: int = 375) -> LanguageModel:
    """Collects the dictionaries from labelled rows.

    The sample is bounded: ``sample_rows`` different texts a language, the first by a hash, with ``sample_chars``
    characters of each, about 110 KB a language whatever the size of the input.  Copies are sampled once.
    Rows without a language or text are left out.  With no labelled row at all, every text is later given the unknown
    language.
    """
    rows = (labelled.select(F.col(language_column).cast("string").alias("lang"),
                            F.substring(F.col(text_column), 1, sample_chars).alias("text"))
            .where("lang IS NOT NULL AND length(trim(text)) > 0"))
    samples = rows.distinct()
    # Ranked in parts first, so the task that ranks a whole language gets a fixed number of rows.
    for group in (["lang", F.pmod(F.xxhash64("text"), F.lit(RANKED_PARTS))], ["lang"]):
        first = Window.partitionBy(*group).orderBy(F.xxhash64("text"), "text")
        samples = samples.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= sample_rows).drop("rank")
    samples = samples.groupBy("lang").agg(F.array_join(F.array_sort(F.collect_list("text")), "\n").alias("text"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    found = {r["lang"]: letters(r["text"]) for r in samples.collect()}
    return LanguageModel({lang: found[lang] for lang in sorted(found, key=lambda x: (-counts[x], x))})


class Classifier:
    """Compressors for the languages of a model; made once in each task."""

    def __init__(self, model: LanguageModel):
        self.languages = list(model.samples)
        self.compressors = []
        for sample in model.samples.values():
            dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False))

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The language and its relative size advantage; ties go to the more frequent language."""
        clean = letters(text or "")
        if not any(map(str.isalpha, text or "")) or not self.languages:
            return UNKNOWN, 0.0
        blocks = [clean[i:i + BLOCK_BYTES] for i in range(0, max(1, len(clean)), BLOCK_BYTES)]
        sizes = [sum(len(c.compress(b)) for b in blocks) for c in self.compressors]
        best = int(np.argmin(sizes))
        others = sizes[:best] + sizes[best + 1:]
        return self.languages[best], 1 - sizes[best] / min(others) if others else 1.0


def identify(docs: DataFrame, model: LanguageModel, *, id_column: str = "doc_id", text_column: str = "text",
             least_margin: float = LEAST_MARGIN) -> DataFrame:
    """The language of every text: ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    Only the text is looked at, all of it.  A null text or one without any letter is ``und`` with score 0 and not
    accepted.  Repeated rows each get their answer; other columns of ``docs`` are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = Classifier(model)
        for batch in batches:
            found = [classify(text.as_py()) for text in batch.column("text")]
            margins = np.array([m for _, m in found], float)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "lang_pred": pa.array([x for x, _ in found], pa.string()),
                "score": np.clip(margins / SURE_MARGIN, 0, 1),
                "accepted": np.array([x != UNKNOWN for x, _ in found], bool) & (margins >= least_margin)})

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, accepted boolean")


def keep_identified(docs: DataFrame, model: LanguageModel, *, text_column: str = "text",
                    least_margin: float = LEAST_MARGIN) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language is accepted."""
    at = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = Classifier(model)
        for batch in batches:
            found = [classify(text.as_py()) for text in batch.column(at)]
            yield batch.filter(pa.array([x != UNKNOWN and m >= least_margin for x, m in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def in_fold(id_column: Column, fold: int = 2, folds: int = 4) -> Column:
    """Whether a row belongs to the held-out fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % folds == fold, F.lit(False))
