"""The most similar name for each of many texts, by the pairs of letters they share.

Similarity is the number of distinct pairs of neighbouring characters that two
texts share, over the number that either has. Texts as similar as some threshold
share at least one of their rarest pairs, however these are ordered, if enough of
them are taken (a prefix filter). So texts and names are joined on their rarest
pairs, first for a high threshold; only texts that find no name go on to lower
ones, and the last round joins on all pairs. Where two sets meet, what comes after
that pair on either side limits how many they can share, so most that are not
similar enough are dropped before they are compared. Names that differ only in what
comes before it are compared as one.

Characters are compared after NFKC normalisation, in lower case and without white space.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchmind.operators.persist import materialize
from batchmind.session import ship_package

#: Fractions that binary numbers hold exactly, and so their products with sizes.
THRESHOLDS = (0.75, 0.625, 0.5, 0.375, 0.25, 0.125, 0.0)
CODE_POINTS = 1 << 21


def letter_pairs(text: str | None) -> list[int]:
    """The distinct pairs of neighbouring characters, each as one number."""
    letters = [ord(c) for c in "".join(unicodedata.normalize("NFKC", text or "").lower().split())]
    return sorted({a * CODE_POINTS + b for a, b in zip(letters, letters[1:])})


def _pair_column(text: Column) -> Column:
    @F.pandas_udf("array<long>")
    def pairs(texts: pd.Series) -> pd.Series:
        return texts.map(letter_pairs)

    return pairs.asNondeterministic()(text)


def _rarest_first(sets: DataFrame, counts: DataFrame) -> DataFrame:
    """``sets`` of distinct ``pairs`` with these in the order of how many names have them."""
    each = sets.select("pairs", F.explode("pairs").alias("pair")).join(counts, "pair", "left")
    order = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "pair")
    return sets.join(each.groupBy("pairs").agg(F.sort_array(F.collect_list(order))["pair"].alias("ordered")), "pairs")


def _prefix(size: Column, threshold: float) -> Column:
    """How many of their rarest pairs sets of some size need to share one if they are as similar as the threshold."""
    return F.least(size, size - F.ceil(size * threshold).cast("int") + 1)


def rests(names: DataFrame) -> DataFrame:
    """Each name from each of its ``ordered`` pairs on; names of one size with the same rest are one row.

    Two sets have nothing in common before the first pair that they share, so the rest and the size are
    enough to tell their similarity. Names with a frequent pair often differ only in rarer ones.
    """
    size = F.size("ordered")
    each = names.select("ordered", size.alias("size_of_name"), "low", "high", F.posexplode("ordered").alias("at_of_name", "pair"))
    return each.groupBy(
        "pair", "at_of_name", "size_of_name", F.slice("ordered", F.col("at_of_name") + 1, size).alias("rest")).agg(
        F.min("low").alias("low"), F.max("high").alias("high"))


def most_similar_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """id, similarity, first_label and last_label for each of ``texts`` (id, text).

    ``names`` has label and text. ``similarity`` is the highest with any name (0:
    no pair in common), and the labels are the smallest and largest of all names
    with it, so they differ where several are equally similar.
    """
    spark = texts.sparkSession
    ship_package(spark)
    paired = materialize(texts.select("id", _pair_column(F.col("text")).alias("pairs")), spark, "name_matching", "texts")
    labelled = names.groupBy("text").agg(F.min("label").alias("low"), F.max("label").alias("high")).select(
        _pair_column(F.col("text")).alias("pairs"), "low", "high")
    known = materialize(labelled.filter(F.size("pairs") > 0).groupBy("pairs").agg(
        F.min("low").alias("low"), F.max("high").alias("high")), spark, "name_matching", "names")
    counts = known.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    known = materialize(rests(_rarest_first(known, counts)), spark, "name_matching", "rests_of_names")
    waiting = materialize(_rarest_first(paired.filter(F.size("pairs") > 0).select("pairs").distinct(), counts),
                          spark, "name_matching", "ordered_texts")
    done = None
    for threshold in THRESHOLDS:
        asked = waiting.select("pairs", F.size("pairs").alias("size"), F.posexplode(
            F.slice("ordered", F.lit(1), _prefix(F.size("ordered"), threshold))).alias("at", "pair"))
        filed = known.filter(F.col("at_of_name") < _prefix(F.col("size_of_name"), threshold))
        # At the first pair that two sets share, they share no more than what either has from there on.
        most = F.least(F.col("size") - F.col("at"), F.col("size_of_name") - F.col("at_of_name"))
        either = F.col("size") + F.col("size_of_name")
        met = asked.join(filed, "pair").filter(most / (either - most) >= threshold)
        # Sets that meet at several pairs are compared at each. Later ones miss what is shared before, which changes no maximum.
        shared = F.size(F.array_intersect("pairs", "rest"))
        similar = met.withColumn("similarity", shared / (either - shared)).filter(F.col("similarity") >= threshold)
        best = similar.groupBy("pairs", "similarity").agg(F.min("low").alias("low"), F.max("high").alias("high")).groupBy(
            "pairs").agg(F.max(F.struct("similarity", "low", "high")).alias("best"))
        found = materialize(best, spark, "name_matching", "found")
        done = found if done is None else done.unionByName(found)
        waiting = materialize(waiting.join(found, "pairs", "left_anti"), spark, "name_matching", "waiting")
        if waiting.isEmpty():
            break
    return paired.join(done, "pairs", "left").select(
        "id", F.coalesce("best.similarity", F.lit(0.0)).alias("similarity"), F.col("best.low").alias("first_label"),
        F.col("best.high").alias("last_label"))
