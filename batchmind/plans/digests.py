"""Monthly digests of each shop's feedback, written by a language model in as many rounds as the texts need."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmind.backends.text import HashingSummarySpec
from batchmind.functions.text import is_blank, utc_month
from batchmind.operators.dedupe import newest_revisions
from batchmind.operators.llm import llm_query, prompt_build
from batchmind.operators.persist import materialize
from batchmind.session import ship_package
from batchmind.sources.tables import read_table

SUMMARY_INSTRUCTION = "Summarise: "
PART_CHARS = 4000
KEYS = ["shop_code", "month"]


def _numbered(lengths: DataFrame, limit: int) -> DataFrame:
    """The part that each piece of text falls in, from lengths sorted by group and place."""
    ship_package(lengths.sparkSession)

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, part, filled = None, 0, 0
        for batch in batches:
            parts = []
            for shop, month, length in zip(batch["shop_code"], batch["month"], batch["length"]):
                if (shop, month) != group:
                    group, part, filled = (shop, month), 0, length
                elif filled + 1 + length <= limit:
                    filled += 1 + length
                else:
                    part, filled = part + 1, length
                parts.append(part)
            yield batch.drop(columns="length").assign(part=parts)

    return lengths.mapInPandas(number, "shop_code string, month date, text_id long, piece int, part long")


def fill_parts(texts: DataFrame, limit: int = PART_CHARS) -> DataFrame:
    """Texts of each shop and month joined by line feeds, in order, into parts of at most ``limit`` characters.

    ``texts`` has shop_code, month, at, text_id and text, in the order of
    (at, text_id); longer texts are cut. Filling parts in order needs one task
    for a shop's month, so only lengths go there; the texts themselves meet per
    part. Returns the part's number, text and number of texts that start in it.
    """
    cuts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / limit).cast("int"))
    pieces = texts.select(*KEYS, "at", "text_id", "text", F.explode(cuts).alias("piece")).withColumn(
        "text", F.substring("text", F.col("piece") * limit + 1, F.lit(limit)))
    order = ["at", "text_id", "piece"]
    lengths = pieces.select(*KEYS, *order, F.length("text").alias("length")).repartition(*KEYS).sortWithinPartitions(
        *KEYS, *order).drop("at")
    joined = pieces.join(_numbered(lengths, limit), [*KEYS, "text_id", "piece"])
    inside = F.sort_array(F.collect_list(F.struct(*order, "text")))
    return joined.groupBy(*KEYS, "part").agg(
        F.array_join(F.transform(inside, lambda x: x["text"]), "\n").alias("text"),
        F.count_if(F.col("piece") == 0).alias("n_texts"))


def shop_feedback_digests(spark: SparkSession, feedback: DataFrame, spec=HashingSummarySpec(),
                          endpoint: str = "chat-general-v3", limit: int = PART_CHARS) -> DataFrame:
    """One digest per shop and UTC month of submission of its current, non-blank feedback.

    Each part of the texts is one model call. Where a month takes several, their
    replies are the texts of the next round. Replies are written before they are
    used. A model whose replies do not get shorter than the texts is an error.
    """
    current = newest_revisions(feedback, ["feedback_text", "shop_code", "submitted_at"])
    texts = current.filter(~is_blank(F.col("feedback_text"))).select(
        "shop_code", utc_month(F.col("submitted_at")).alias("month"), F.unix_micros("submitted_at").alias("at"),
        F.col("feedback_id").alias("text_id"), F.col("feedback_text").alias("text"))
    rounds, calls = [], None
    while True:
        prompts = prompt_build(fill_parts(texts, limit), "text", SUMMARY_INSTRUCTION).select(*KEYS, "part", "n_texts", "prompt")
        replies = materialize(llm_query(prompts, spec, endpoint).drop("prompt"), spark, "feedback_digests")
        rounds.append(replies.withColumn("round", F.lit(len(rounds))))
        several = replies.filter("part = 1").select(*KEYS)
        left = replies.join(several, KEYS, "left_semi")
        n_left = left.count()
        if not n_left:
            break
        if calls is not None and n_left >= calls:
            raise RuntimeError("the model's summaries are too long to be summarised further")
        calls = n_left
        texts = left.select(*KEYS, F.lit(0).cast("long").alias("at"), F.col("part").alias("text_id"),
                            F.col("reply").alias("text"))
    return reduce(DataFrame.unionByName, rounds).groupBy(*KEYS).agg(
        F.sum(F.when(F.col("round") == 0, F.col("n_texts"))).alias("n_feedback"),
        F.count(F.lit(1)).alias("n_calls"), F.max_by("reply", "round").alias("digest"))


def shop_feedback_digest_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shop's feedback of a month summarised into one digest."""
    return shop_feedback_digests(spark, read_table(spark, tables_dir, "feedback"))
