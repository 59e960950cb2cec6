"""Quality rules: a table of thresholds compiled into one Spark projection, without user functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
#: Characters that stand for markup or code rather than prose.
SYMBOLS = "#*$%&|<>"
#: Words of each window looked up for repetition.
WINDOW = 8
#: The commonest function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "with", "be",
    "le", "la", "les", "de", "des", "et", "un", "une", "que", "qui", "en", "du",
    "der", "die", "das", "und", "zu", "den", "von", "mit", "nicht", "ist", "für", "ein",
    "el", "los", "las", "y", "por", "con", "se", "no", "para", "es", "al", "como",
)


@dataclass(frozen=True)
class Rule:
    """Keeps a text whose ``measure`` lies between ``least`` and ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Every text must pass the base rules; ``base_failed`` reports them.
BASE_RULES = (Rule("n_words", least=20), Rule("repeat_percent", most=30))
RULES = (
    Rule("mean_word_chars", least=2, most=15),
    Rule("symbols_per_word", most=0.3),
    Rule("stop_word_ratio", least=0.02),
    Rule("dup_line_ratio", most=0.5),
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found twice or more in the array."""
    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        found = bind(ordered, lambda s: F.filter(s, lambda e, k: F.coalesce(F.get(s, k - 1)["h"] == e["h"], F.lit(False))
                                                 | F.coalesce(F.get(s, k + 1)["h"] == e["h"], F.lit(False))))
        places = F.sort_array(F.transform(found, lambda e: e["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        step = lambda acc, p: F.struct((acc["n"] + F.least(F.lit(WINDOW), p - acc["last"])).alias("n"), p.alias("last"))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)) \
            .otherwise(F.aggregate(places, start, step, lambda acc: acc["n"]))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                           lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))

    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(
        bind(F.transform(words, lambda w: F.xxhash64(w)), lambda h: bind(windows(h), covered)))


def passes(rules: Sequence[Rule]) -> Column:
    """The rules as one boolean expression over the measures."""
    tests = []
    for rule in rules:
        if rule.least is not None:
            tests.append(F.col(rule.measure) >= rule.least)
        if rule.most is not None:
            tests.append(F.col(rule.measure) <= rule.most)
    return F.coalesce(reduce(and_, tests, F.lit(True)), F.lit(False))


def quality_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, *, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Measures of every text and whether it passes the rules.

    Columns: ``doc_id``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line), ``n_repeat_words`` (words in eight-word windows that occur again), the ratios that
    the rules name, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails the base rules.  Repeated rows and ids are judged one by one, and other
    columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    bare = F.translate("text", SPACES, "")
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    n = F.greatest(F.col("n_words"), F.lit(1))
    measured = (
        docs.select(F.col(id_column).alias("doc_id"), text.alias("text"))
        .select("doc_id", F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
                F.length(bare).cast("long").alias("word_chars"),
                (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
                bind(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")))
                .alias("lines"))
        .select("doc_id", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
                (F.col("lines.all") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
                repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
                F.col("lines.all").alias("n_lines"),
                F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"))
        .select("*", (100 * F.col("n_repeat_words") / n).alias("repeat_percent"),
                (F.col("word_chars") / n).alias("mean_word_chars"), (F.col("n_symbols") / n).alias("symbols_per_word"),
                (F.col("n_stop_words") / n).alias("stop_word_ratio"),
                (F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))).alias("dup_line_ratio")))
    return (measured.withColumn("base_failed", ~passes(BASE_RULES))
            .withColumn("kept", ~F.col("base_failed") & passes(rules)).drop("n_lines", "n_stop_words"))
