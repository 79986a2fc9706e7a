"""Conversations as single training texts, with the text that counts for the loss marked.

A block holds adjacent turns of one role: ``<s>role<s/>text<s/>text</s>``.
Roles and texts never contain those three control strings: where a text has
one, a backslash is put after its ``<`` (and one more where some stand there
already), which reading back takes out again.

Turns are taken in the order of ``turn``, then role and text where turns tie;
repeated rows are turns of their own. A null text or role counts as empty.
Only Spark expressions are used. One conversation becomes one row, so it has
to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<s>", "<s/>", "</s>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?s>|s/>)", r"<\\$1$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?s>|s/>)", r"<$1$2")


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One row per conv_id with ``segments`` and their concatenation ``formatted``.

    ``turns`` has conv_id, turn, role and text; other columns are left out.
    Each segment is a struct of ``text`` and ``loss``: whether the model learns
    to write it. Texts of ``learned_role`` do, marks and other roles don't.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("row"))
    sorted_turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def turn_segments(turn: Column, i: Column) -> Column:
        """A turn's mark and text; the mark joins it to the turn before it if both have one role."""
        joins = (i > 0) & (F.get("turns", i - 1)["role"] == turn["role"])
        opening = F.concat(F.when(i > 0, F.lit(END)).otherwise(""), F.lit(START), escaped(turn["role"]), F.lit(NEXT))
        return F.array(segment(F.when(joins, F.lit(NEXT)).otherwise(opening), F.lit(False)),
                       segment(escaped(turn["text"]), turn["role"] == learned_role))

    segments = F.concat(F.flatten(F.transform("turns", turn_segments)), F.array(segment(F.lit(END), F.lit(False))))
    return sorted_turns.select("conv_id", segments.alias("segments")).withColumn(
        "formatted", F.array_join(F.col("segments")["text"], ""))


def read_turns(formatted: str | Column) -> Column:
    """The turns (structs of role and text) that a formatted conversation holds."""
    text = F.col(formatted) if isinstance(formatted, str) else formatted
    blocks = F.filter(F.split(text, END), lambda b: b != "")

    def block_turns(block: Column) -> Column:
        fields = F.split(F.substr(block, F.lit(len(START) + 1)), NEXT)
        return F.transform(F.slice(fields, F.lit(2), F.size(fields) - 1), lambda t: F.struct(
            unescaped(fields[0]).alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, block_turns))


def learned_text(segments: str | Column) -> Column:
    """All text under the loss mask, as the turns had it, with nothing between two turns."""
    marked = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(marked, lambda s: unescaped(s["text"])), "")
