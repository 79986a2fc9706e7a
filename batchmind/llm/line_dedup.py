"""Removing lines that many documents share.

Every line has a 64-bit hash of its key: the line without white space at its
ends, in lower case (A-Z). The distinct hashes found in enough documents are
indexed by minimal perfect hash functions, one for each shard of the hash
range: a hash leads to its place in two compact arrays, which hold its
fingerprint and its number of documents. Documents send their lines' hashes to
the shards, which look them up in the arrays; lines themselves never move. The
few lines so common that their lookups would crowd one shard are looked up in
an index of their own that every task has; there can't be more than
``COMMON`` of them.

Null or empty texts are one empty line. Empty keys are never removed. Whole
texts are read, and repeated rows count as documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchmind.llm.rows import ROW, keyed, stored
from batchmind.session import ship_package

SPACES = b" \t\n\x0b\x0c\r"
MIN_DOCS = 10
#: Most lines looked up by every task itself; each of them makes up more than 1/COMMON of all lines.
COMMON = 10_000
#: Hashes in one shard at most, on average.
SHARD_KEYS = 500_000
ROOM = 1.5
U64 = np.uint64


def line_hash(line: bytes) -> int:
    """Signed 64-bit hash of the line's key; 0 if the key is empty."""
    key = line.strip(SPACES).lower()  # on bytes this changes A-Z alone
    return (xxhash.xxh3_64_intdigest(key) or 1) - 2**63 if key else 0


def _place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (hashes ^ U64(level * 0x9E3779B97F4A7C15 % 2**64)) * U64(0xFF51AFD7ED558CCD)
    return ((mixed ^ (mixed >> U64(32))) * U64(0xC4CEB9FE1A85EC53) >> U64(24)) % U64(size)


class LineIndex:
    """Document counts of a set of distinct hashes under a minimal perfect hash function.

    Each level has some more bits than hashes left. A hash that is alone at its
    bit is placed there; the others go on to the next level. The number of set
    bits before a hash's bit is its place in the arrays.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        left, self.levels, placed = hashes.view(U64), [], []
        while len(left):
            size = int(len(left) * ROOM) // 64 * 64 + 64
            at = _place(left, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view(U64)
            before = np.cumsum(np.bitwise_count(words), dtype="int64") - np.bitwise_count(words)
            self.levels.append((size, words, before + sum(map(len, placed))))
            here = alone[at]
            placed.append(left[here][np.argsort(at[here])])
            left = left[~here]
        self.fingerprints = np.concatenate([*placed, np.empty(0, U64)])
        order = np.argsort(hashes.view(U64))
        self.counts = counts[order][np.searchsorted(hashes.view(U64)[order], self.fingerprints)]

    def documents(self, hashes: np.ndarray) -> np.ndarray:
        """How many documents have each line; 0 for hashes outside the set."""
        asked, found = hashes.view(U64), np.zeros(len(hashes), "int64")
        left = np.arange(len(hashes))
        for level, (size, words, before) in enumerate(self.levels):
            at = _place(asked[left], level, size)
            word, bit = at >> U64(6), at & U64(63)
            hit = (words[word] >> bit) & U64(1) == 1
            place = before[word[hit]] + np.bitwise_count(words[word[hit]] & ((U64(1) << bit[hit]) - U64(1)))
            same = self.fingerprints[place] == asked[left[hit]]
            found[left[hit][same]] = self.counts[place[same]]
            left = left[~hit]
        return found


@F.pandas_udf(T.ArrayType(T.LongType()))
def distinct_line_hashes(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: list({line_hash(x) for x in t.encode("utf-8").split(b"\n")} - {0}))


def _look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by shard, each shard's indexed hashes before what is asked; gives the asked ones found."""
    shard, hashes, counts, index = None, [], [], None
    for batch in batches:
        for number, rows in batch.groupby("shard", sort=False):
            if number != shard:
                shard, hashes, counts, index = number, [], [], None
            known = rows["n_docs"].notna().to_numpy()
            if known.any():
                hashes.append(rows["line"].to_numpy("int64")[known])
                counts.append(rows["n_docs"].to_numpy()[known].astype("int64"))
            asked = rows[~known]
            if len(asked) and hashes:
                index = index or LineIndex(np.concatenate(hashes), np.concatenate(counts))
                yield asked[index.documents(asked["line"].to_numpy("int64")) > 0][[*ROW, "line"]]


def drop_common_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """doc_id and the text without lines found in ``min_docs`` documents, with n_lines and n_dropped."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = keyed(docs)
    lines = stored(texts.select(*ROW, distinct_line_hashes("text").alias("lines")), "line_dedup")
    asked = lines.select(*ROW, F.explode("lines").alias("line"))
    counts = stored(asked.groupBy("line").agg(F.count("*").alias("n_docs")).filter(F.col("n_docs") >= min_docs), "line_dedup")
    total = lines.agg(F.sum(F.size("lines"))).first()[0] or 0
    top = counts.filter(F.col("n_docs") * COMMON > total).toPandas()  # under COMMON rows, as they add up to the total
    common = spark.sparkContext.broadcast(LineIndex(top["line"].to_numpy("int64"), top["n_docs"].to_numpy("int64")))

    @F.pandas_udf("array<long>")
    def less_common(found: pd.Series) -> pd.Series:
        def rest(x: np.ndarray) -> np.ndarray:
            return x[common.value.documents(x) == 0]
        return found.map(lambda x: rest(np.array(x, "int64")))

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(4 * tasks, counts.count() // SHARD_KEYS + 1)
    shard = F.pmod(F.shiftright("line", 20), F.lit(shards)).alias("shard")
    rare = lines.select(*ROW, F.explode(less_common("lines")).alias("line"))
    # Only n_docs may be null: pandas turns integers beside nulls into floats, which can't hold 64-bit keys.
    entries = counts.select(shard, "line", "n_docs", *(F.lit(0).cast("long").alias(c) for c in ROW)).unionByName(
        rare.select(shard, "line", F.lit(None).cast("long").alias("n_docs"), *ROW))
    hits = entries.repartition(tasks, "shard").sortWithinPartitions("shard", F.col("n_docs").isNull()).mapInPandas(
        _look_up, f"{ROW[0]} long, {ROW[1]} long, line long")
    found = hits.groupBy(*ROW).agg(F.collect_set("line").alias("found"))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def without(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, drop in zip(texts, found):
            parts = text.encode("utf-8").split(b"\n")
            hashes = np.array([line_hash(x) for x in parts], "int64")
            gone = common.value.documents(hashes) > 0
            if drop is not None:
                gone |= np.isin(hashes, drop)
            kept = b"\n".join(x for x, g in zip(parts, gone.tolist()) if not g)
            rows.append((kept.decode("utf-8"), len(parts), int(gone.sum())))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    return texts.join(found, ROW, "left").select("doc_id", without("text", "found").alias("kept")).select(
        "doc_id", "kept.*")
