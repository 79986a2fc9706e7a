"""Token counts of whole texts under a SentencePiece model, without moving text between tasks.

No piece of the model reaches past a blank or across a line break, so a text's
count is the sum over its pre-tokens: a run of blanks with the word after it,
or a line break with the word after it. Lengths come from two tiers. A table of
the corpus's most frequent pre-tokens is broadcast; it has a fixed number of
entries, found by mergeable frequency sketches over all texts, so that only
sketches are shuffled. Pre-tokens outside it are encoded once and kept in a
cache of the Python worker. The tiers only save time: every count is exact.

Null and empty texts have 0 tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchmind.llm.remembered import LONGEST, Remembered
from batchmind.session import ship_package

PRE_TOKEN = re.compile(r" +[^ \n]*|\n[^ \n]*")
#: Entries of the broadcast table, and items that each frequency sketch tracks.
FREQUENT, TRACKED = 8_192, 16_384
#: Sketches merged by one task before the last merge.
SKETCHES_PER_MERGE = 256
BLANK = "▁"


class PieceCounter:
    """Counts tokens, from the table of frequent pre-tokens or else from those it remembers."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.vocab_size()))
        if any("\n" in p or re.search(f"[^{BLANK}]{BLANK}|{BLANK}{BLANK}+[^{BLANK}]", p) for p in pieces):
            raise ValueError("this model has pieces that reach past a blank or line break")
        self.frequent: dict[str, int] = {}
        self.known = Remembered(self.length)

    def length(self, unit: str) -> int:
        """The number of tokens of one pre-token."""
        n = self.frequent.get(unit)
        if n is None:
            # The model itself puts one blank before whatever it encodes.
            n = 1 if unit == " " else len(self.model.encode(unit.removeprefix(" "))) - (unit[0] == "\n")
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if BLANK in text or "\0" in text:  # the model reads these as blanks or ends, so units are not separate
            return len(self.model.encode(text))
        return sum(map(self.known.__getitem__, PRE_TOKEN.findall(" " + text)))


@lru_cache(maxsize=2)
def counter_for(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def frequent_pre_tokens(docs: DataFrame, text: str = "text") -> list[str]:
    """The most frequent pre-tokens of all texts, at most FREQUENT, merged from one sketch per task.

    Pieces of more than LONGEST characters, such as whole lines of languages
    without blanks, stay out of the sketches, whose size is bounded therefore.
    """
    words = docs.select(F.explode(F.split(text, " ")).alias("word")).filter(F.length("word") <= LONGEST)
    sketches = words.groupBy((F.spark_partition_id() / SKETCHES_PER_MERGE).cast("long").alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(word, {TRACKED})").alias("sketch"))
    # One group, named by a column: without a group, Spark can't merge sketches where a task has none.
    top = sketches.groupBy((F.col("part") >= 0).alias("all")).agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch")).select(
        F.expr(f"approx_top_k_estimate(sketch, {FREQUENT})").alias("top"))
    words_found = [x["item"] for row in top.collect() for x in row["top"] or []]
    return [unit for w in words_found if w for unit in PRE_TOKEN.findall(" " + w)]


def count_tokens(docs: DataFrame, model_path: str, text: str = "text") -> Column:
    """A column with the exact number of tokens of each of ``docs``' texts."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_path, "rb") as f:
        model = f.read()
    counter = PieceCounter(model)
    table = {unit: counter.length(unit) for unit in frequent_pre_tokens(docs, text)}
    shared = spark.sparkContext.broadcast((model, table))

    @F.pandas_udf("long")
    def piece_count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, table = shared.value
        counter = counter_for(model)
        counter.frequent = table
        for texts in batches:
            yield texts.map(counter.count).astype("int64")

    return piece_count(F.col(text))
