"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir), where ``docs`` is what the stage
before it kept, and is written before the next one reads it. Tables that a stage writes on the way
are removed before it reads all texts again, so disk is needed for one step at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmind.llm.bpe import tokenizer_path
from batchmind.llm.exact_dedup import equal_text_groups
from batchmind.llm.language import HAS_LETTER, UNKNOWN, identify_language, train_language_model
from batchmind.llm.near_dedup import near_duplicates
from batchmind.llm.packing import pack_sequences, token_pieces
from batchmind.llm.queries import WORD_VOCABULARY, documents
from batchmind.llm.repeats import remove_repeats
from batchmind.llm.rows import ROW, keyed, only_rows, row_key, stored, stored_alone

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Characters from which on a text's language score says something, the share of labelled texts that score unusually
#: low, and the part of their score below which a text is in no language.
LEAST_JUDGED, UNUSUAL, MARGIN = 100, 0.001, 0.85


def readable(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language, and fill in the language of those without a label.

    Null texts and those without a letter go. Of the others, those go that are
    less like any language than labelled texts ever are: a quarter of these is
    held out, and the limit lies well below the scores of nearly all of them.
    Texts too short to tell stay, and so do all with letters where no text has a label.
    """
    held_out = F.pmod(F.xxhash64("doc_id", "text"), F.lit(4)) == 0
    model = train_language_model(docs, ~held_out)
    if model is None:
        return docs.filter(F.col("text").rlike(HAS_LETTER)).select(COLUMNS)
    # Only what was found is written, not the texts; rows with one key have one text.
    found = stored(keyed(docs, held_out.alias("held_out"), "lang").select(
        *ROW, "lang", "held_out", (F.length("text") >= LEAST_JUDGED).alias("long"), identify_language(docs, model).alias("found")),
        "corpus_language")
    usual = found.filter("held_out and long and lang is not null").agg(
        F.percentile_approx("found.score", F.lit(UNUSUAL), F.lit(10_000))).first()[0] or 0.0
    gone = (F.col("found.lang_pred") == UNKNOWN) | F.col("long") & (F.col("found.score") < MARGIN * usual)
    changed = found.withColumn("gone", gone).filter("gone or lang is null").groupBy(*ROW).agg(
        F.any_value("gone").alias("gone"), F.any_value("found.lang_pred").alias("lang_pred"))
    return docs.select(*COLUMNS, *row_key()).join(changed, ROW, "left").filter(
        ~F.coalesce("gone", F.lit(False))).withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts; null texts equal empty ones."""
    kept = stored_alone("corpus_copies", lambda: equal_text_groups(docs).filter("kept").select(ROW))
    return only_rows(docs, kept).select(COLUMNS)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates; texts without words are in none."""
    kept = stored_alone("corpus_near_copies", lambda: near_duplicates(docs).filter("kept").select(ROW))
    return only_rows(docs, kept).select(COLUMNS)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of all texts; null texts become empty."""
    cut = remove_repeats(docs, "lang", "source", text=True)
    return cut.withColumnRenamed("kept", "text").withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all texts in sequences of equal size; a null or empty text is its end mark alone."""
    return pack_sequences(token_pieces(docs, tokenizer_path(WORD_VOCABULARY)))


STAGES = [
    ("language", readable),
    ("exact_duplicates", without_copies),
    ("near_duplicates", without_near_copies),
    ("repeated_passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; the result is where every piece of text went."""

    def after(n: int) -> DataFrame:
        """What the first ``n`` stages make; the tables of earlier ones are removed once it is written."""
        if not n:
            return documents(spark, tables_dir)
        name, stage = STAGES[n - 1]
        return stored_alone(f"corpus_{name}", lambda: stage(spark, after(n - 1), tables_dir))

    return after(len(STAGES))
