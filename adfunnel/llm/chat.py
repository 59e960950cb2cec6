"""Chat formatting with Spark expressions only.

The turns of a conversation become one training text.  Adjacent turns of one role share a block::

    <|turn|>user<|text|>first question<|next|>second question<|end|><|turn|>assistant<|text|>answer<|end|>

Control strings inside a role or text are escaped, so the text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    """Doubles backslashes and breaks up ``<|``, with which every control string begins."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame, *, learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` and ``formatted``.

    ``segments`` are the parts of ``formatted`` in order, each with ``loss``: whether a model is trained on it.  Loss
    covers the texts of the roles in ``learn_from`` and no control string.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are sorted by ``turn``, then role, then text; a
    null turn number comes first.  A null role or text is empty, repeated rows are repeated turns, and turns with a null
    ``conv_id`` form one conversation.  Other columns are ignored.
    """
    row = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def segment(text: Column, loss: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"))

    def parts(turn: Column, at: Column) -> Column:
        same = lambda other: F.coalesce(F.get("turns", other)["role"] == turn["role"], F.lit(False))
        opening = F.when(same(at - 1), F.lit(NEXT)).otherwise(F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT)))
        closing = F.when(same(at + 1), F.lit("")).otherwise(F.lit(END))
        return F.array(segment(opening), segment(escape(turn["text"]), turn["role"].isin(*learn_from)), segment(closing))

    return (turns.select("conv_id", row.alias("row")).groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("row")).alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", parts)).alias("segments"))
            .select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    def turns(block: Column) -> Column:
        role = unescape(F.substring_index(block, TEXT, 1))
        texts = F.split(F.substring(block, F.instr(block, TEXT) + len(TEXT), F.length(block)), r"<\|next\|>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda block: block != "")
    return F.flatten(F.transform(blocks, lambda block: turns(F.substring(block, len(TURN) + 1, F.length(block)))))


def read_loss_text(segments: Column) -> Column:
    """All text that a model is trained on, in order and unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digest(formatted: DataFrame) -> DataFrame:
    """Sizes and checksums of formatted conversations, read back from their text and loss mask.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line end, text, line end for each turn),
    ``loss_chars``, ``loss_sha256`` and ``formatted_chars``.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                             read_loss_text(F.col("segments")).alias("loss"),
                             F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    "formatted_chars"))
