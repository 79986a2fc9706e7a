"""The operators applied to whole tables, with digests of what they make.

Each query takes (spark, tables_dir) and returns one row per document,
conversation or piece. Rows with equal ids keep a result each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmind.llm import bpe, chat_format, quality, token_counts
from batchmind.llm.balanced_packing import pack_balanced
from batchmind.llm.exact_dedup import equal_text_groups
from batchmind.llm.language import identify_language, train_language_model
from batchmind.llm.line_dedup import drop_common_lines
from batchmind.llm.near_dedup import near_duplicates
from batchmind.llm.packing import pack_sequences, token_pieces
from batchmind.llm.phrases import collocations
from batchmind.llm.repeats import remove_repeats
from batchmind.llm.rows import stored
from batchmind.sources.tables import read_table

WORD_VOCABULARY, BYTE_VOCABULARY, PIECE_MODEL = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def sha256(text: str | Column) -> Column:
    """Lower-case hex digest of a binary value or of a string in UTF-8."""
    return F.sha2(text, 256)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text's token ids and what they decode to, as digests, with the number of tokens."""
    codec = bpe.BpeColumns(spark, bpe.tokenizer_path(WORD_VOCABULARY))
    ids = documents(spark, tables_dir).select("doc_id", codec.encode("text").alias("ids"))
    digests = ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         sha256("ids").alias("ids_sha256"), sha256(codec.decode("ids")).alias("decoded_sha256"))
    return stored(digests, "bpe")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text's size in bytes and tokens, and whether it is longer than a model's context."""
    docs = documents(spark, tables_dir)
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_counts.count_tokens(docs, bpe.tokenizer_path(PIECE_MODEL)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Every conversation formatted, then read back: its turns and the text that counts for the loss."""
    formatted = chat_format.format_conversations(turns)
    read = formatted.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                            chat_format.read_turns("formatted").alias("turns"),
                            chat_format.learned_text("segments").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       sha256(F.array_join(lines, "")).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), sha256("learned").alias("loss_sha256"),
                       "formatted_chars")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text's word, symbol and repetition counts, and whether the quality rules keep it."""
    return quality.judge_quality(documents(spark, tables_dir))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near duplicates; a document without any is a class of its own."""
    return near_duplicates(documents(spark, tables_dir)).select("doc_id", "class_id", "class_size", "kept")


def line_deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text without the lines that ten or more documents have."""
    return drop_common_lines(documents(spark, tables_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha256("text").alias("kept_sha256"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text without passages of 200 bytes or more that occur elsewhere too."""
    return remove_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", sha256("kept").alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text's language, learnt from three quarters of the labelled documents; the rest is held out."""
    docs = documents(spark, tables_dir)
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(4)) == 2
    model = train_language_model(docs, ~held_out)
    return docs.select("doc_id", held_out.alias("held_out"), identify_language(docs, model).alias("found")).select(
        "doc_id", "held_out", "found.*")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of texts that are equal but for white space, and which one of them stays."""
    return equal_text_groups(documents(spark, tables_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    pieces = token_pieces(documents(spark, tables_dir), bpe.tokenizer_path(WORD_VOCABULARY))
    return pack_sequences(pieces).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def ranked_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2000 phrases that stand together most beyond chance."""
    return collocations(documents(spark, tables_dir))


def cost_balanced_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in full training sequences that cost about the same."""
    return stored(pack_balanced(documents(spark, tables_dir), bpe.tokenizer_path(BYTE_VOCABULARY)), "balanced_packing")
