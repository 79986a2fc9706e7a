"""Groups of documents whose texts are equal without white space, by distributed radix partitioning.

All texts start as one group. Each round splits the groups by the next bytes
of their texts, the most significant first. A document that is alone in its
group is done, and so is a group whose texts have ended; only texts that still
share all bytes so far go on, with what is left of them. The bytes read per
round grow, so that long copies need few rounds. Equality is that of the bytes;
no digest takes part.

Each round counts its groups with partial sums before the shuffle and joins the
repeated ones back, so a group of any size is spread over many tasks. Rounds are
written to the shared folder.

Null texts count as empty, and empty texts equal each other. Of equal texts the
one with the most code points stays, then the one with the smallest doc_id (null
last); where whole rows repeat, each of them counts and one of them stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchmind.llm.rows import ROW, keyed, stored

SPACES = " \t\n\x0b\x0c\r"
FIRST_BYTES, GROWTH = 256, 16
#: Stands for the group of texts that have no equal.
ALONE = -1


def _split(texts: DataFrame, width: int) -> DataFrame:
    """One round: every text with its new ``part`` (ALONE: no other text agrees so far) and what is left of it."""
    heads = texts.withColumn("head", F.substring("rest", 1, width))
    repeated = heads.groupBy("part", "head").count().filter("count > 1").drop("count")
    parts = stored(repeated.withColumn("next_part", F.monotonically_increasing_id()), "exact_dedup")
    shared = heads.join(parts, ["part", "head"], "left").withColumn("part", F.coalesce("next_part", F.lit(ALONE)))
    going = (F.col("part") != ALONE) & (F.octet_length("head") == width)
    rest = F.when(going, F.substring(F.col("rest"), width + 1, 2**31 - 1))
    return stored(shared.select("doc_id", *ROW, "row", "n_chars", "text_sha256", "part", rest.alias("rest")), "exact_dedup")


def equal_text_groups(docs: DataFrame) -> DataFrame:
    """One row per document: keep_id, group_size, kept and the digest of its text without white space."""
    plain = F.translate("text", SPACES, "")
    texts = keyed(docs).select(
        "doc_id", *ROW, F.monotonically_increasing_id().alias("row"), F.length("text").alias("n_chars"), F.sha2(plain, 256).alias("text_sha256"),
        F.lit(0).cast("long").alias("part"), plain.cast("binary").alias("rest"))
    done, width, depth = [], FIRST_BYTES, 0
    while True:
        texts = _split(texts, width)
        # A group's number is only unique within its round.
        done.append(texts.filter("rest is null").drop("rest").withColumn("round", F.lit(depth)))
        texts = texts.filter("rest is not null")
        if texts.isEmpty():
            break
        width, depth = width * GROWTH, depth + 1
    grouped = reduce(DataFrame.unionByName, done)
    first = F.struct("n_chars", F.coalesce(-F.col("doc_id"), F.lit(-(2**63))), -F.col("row"))
    stays = stored(
        grouped.filter(F.col("part") != ALONE).groupBy("round", "part").agg(
            F.count("*").alias("n"), F.max_by(F.struct("doc_id", "row"), first).alias("best")), "exact_dedup")
    best = F.col("best")
    return grouped.join(stays, ["round", "part"], "left").select(
        "doc_id", F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(best["doc_id"]).alias("keep_id"),
        F.coalesce("n", F.lit(1)).alias("group_size"), F.coalesce(F.col("row") == best["row"], F.lit(True)).alias("kept"),
        "text_sha256", *ROW)
