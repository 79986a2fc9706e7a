"""Phrases whose words stand together far more often than chance, for each language.

A phrase is cut where it holds together least; with ``a`` occurrences of the
phrase, ``l`` and ``r`` of its two parts and ``n`` words in the language, it
scores 1000 * a * n / (l * r), rounded down. Since a part that occurs in a phrase
occurs at least as often, no phrase can score more than 1000 * n / f for the f
occurrences of its first word, nor for those of its last word.

1. Words are counted, and pairs of frequent words. Phrases only grow over pairs
   that are frequent themselves.
2. The frontier are words, best bound first. A round opens all words down to some
   bound and grows the phrases that begin or end with one: this gives the counts of
   every part of a phrase between two open words, and of all that is one word longer.
3. A language is settled once as many phrases as asked for reach the bound of the
   words that are still closed. The others go on to the next round, which adds
   phrases between the words closed before.

Pairs are counted by 64-bit hashes, whose only use is to rule out rare pairs;
phrases are counted as text. What tasks share are bitmaps of a fixed size: where
one says yes wrongly, something rare is counted in vain. Tasks combine the counts
of many texts before they send them.

Null texts have no words, null languages count as ``und``, and rows that repeat
count each time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchmind.llm.byte_hash import ByteHash, blocks, mixed
from batchmind.llm.rows import stored
from batchmind.session import ship_package

LONGEST, MIN_COUNT, BEST = 5, 100, 2_000
NO_LANGUAGE = "und"
#: The bounds on the score down to which each round opens words; none is below 1000.
BOUNDS = (1_000_000, 1_000)
BLANKS, ENDS = b" \t", b".,;:!?\n\x0b\x0c\r"
TO_BLANK = bytes(0x20 if b == 9 else b for b in range(256))
IS_END, IS_WORD = np.isin(np.arange(256), list(ENDS)), ~np.isin(np.arange(256), list(BLANKS + ENDS))
U64 = np.uint64
STEPS = mixed(np.arange(101, 101 + LONGEST, dtype="uint64")) | U64(1)
#: Bits of a bitmap as a power of two, and those of one row while it is made.
BITMAP_BITS, BITMAP_ROW = 26, 32_768
#: Text and occurrences that a task combines at once, and hashed pairs that one task sums up at once.
LOT_BYTES, LOT_OCCURRENCES, PART_PAIRS = 16 << 20, 3_000_000, 2_000_000


@dataclass
class Words:
    """The words of some texts in order: where they are in ``data``, their piece, their language and their hash."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    language: np.ndarray
    key: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], languages: list[int]) -> Words:
        """``languages`` are hashes, which make words of two languages differ. One blank is left between two words."""
        plain = [t.lower().translate(TO_BLANK) for t in texts]  # on bytes this changes A-Z alone
        for i, text in enumerate(plain):
            while b"  " in text:
                text = text.replace(b"  ", b" ")
            plain[i] = text
        data = b"\n" + b"\n".join(plain) + b"\n"
        codes = np.frombuffer(data, "uint8")
        inside = IS_WORD[codes]
        start, end = np.flatnonzero(~inside[:-1] & inside[1:]) + 1, np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        text = np.searchsorted(np.cumsum([len(t) + 1 for t in plain]), start - 1, side="right")
        language = np.array(languages, "uint64")[text]
        return cls(data, start, end, np.cumsum(IS_END[codes])[start], language,
                   mixed(ByteHash(codes).between(start, end) + language))

    def together(self, length: int) -> np.ndarray:
        """Whether the next ``length`` words from each word on are in one piece, for all words that so many follow."""
        n = max(0, len(self.piece) - length + 1)
        return self.piece[length - 1:] == self.piece[:n]

    def phrases(self, length: int) -> np.ndarray:
        """The hash of ``length`` words from each word on."""
        n = max(0, len(self.key) - length + 1)
        return mixed(sum(self.key[k:k + n] * STEPS[k] for k in range(length)))


def _words(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[Words, dict[int, str]]]:
    """The words of blocks of texts, with the names of all languages met so far."""
    names: dict[int, str] = {}
    for batch in batches:
        languages = [xxhash.xxh3_64_intdigest(x) for x in batch["lang"]]
        names.update(zip(languages, batch["lang"]))
        for block in blocks(t.encode("utf-8") for t in batch["text"]):
            yield Words.of(block, languages[:len(block)]), names
            languages = languages[len(block):]


def _plain(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))


class Bitmap:
    """Which hashes belong to a set; now and then one more seems to."""

    def __init__(self, keys: DataFrame):
        place = F.shiftrightunsigned("key", 64 - BITMAP_BITS)
        rows = keys.select(F.floor(place / BITMAP_ROW).alias("row"), (place % BITMAP_ROW).alias("bit")).groupBy(
            "row").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()  # at most 2**BITMAP_BITS / 8 bytes
        self.bits = np.zeros((2**BITMAP_BITS // BITMAP_ROW, BITMAP_ROW // 8), "uint8")
        for r in rows:
            self.bits[r["row"]] = np.frombuffer(r["bits"], "uint8")
        self.bits = self.bits.reshape(-1)

    def has(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> U64(64 - BITMAP_BITS)
        return (self.bits[place >> U64(3)] >> (place & U64(7)).astype("uint8")) & 1 == 1


def count_phrases(docs: DataFrame, wanted: Callable[[Words], Iterator[tuple[int, np.ndarray]]]) -> DataFrame:
    """lang, phrase, its hash and its number ``n`` of occurrences.

    ``wanted`` gives lengths with the numbers of the words where phrases of that length begin.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, size, found, n_found, names = [], 0, [], 0, {}

        def combined() -> pd.DataFrame:
            key, start, end, language = (np.concatenate(x) for x in zip(*found)) if found else [np.empty(0, "uint64")] * 4
            key, at, n = np.unique(key, return_index=True, return_counts=True)
            data = b"".join(texts)
            phrases = [data[a:b].decode("utf-8") for a, b in zip(start[at].tolist(), end[at].tolist())]
            return pd.DataFrame({"lang": np.array([names[x] for x in language[at].tolist()], object),
                                 "phrase": np.array(phrases, object), "key": key.view("int64"), "n": n})

        for words, names in _words(batches):
            for length, at in wanted(words):
                found.append((words.phrases(length)[at] if length > 1 else words.key[at], words.start[at] + size,
                              words.end[at + length - 1] + size, words.language[at]))
                n_found += len(at)
            texts.append(words.data)
            size += len(words.data)
            if size >= LOT_BYTES or n_found >= LOT_OCCURRENCES:
                yield combined()
                texts, size, found, n_found = [], 0, [], 0
        yield combined()

    counted = _plain(docs).mapInPandas(count, "lang string, phrase string, key long, n long")
    return stored(counted.groupBy("lang", "phrase").agg(F.first("key").alias("key"), F.sum("n").alias("n")), "phrases")


def frequent_pairs(docs: DataFrame, frequent: Broadcast[Bitmap], n_words: int, min_count: int) -> DataFrame:
    """The hashes (``key``) of pairs of frequent words that occur ``min_count`` times or more.

    Most pairs are rare and many. Tasks send them as sorted blocks of hashes with their counts.
    """
    parts = n_words // PART_PAIRS + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n_found = [], 0

        def combined() -> pd.DataFrame:
            key, n = np.unique(np.concatenate([*found, np.empty(0, "uint64")]), return_counts=True)
            part = ((key >> U64(32)) * U64(parts) >> U64(32)).astype("int64")
            at = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(key) else np.empty(0, "int64")
            cuts = list(zip(at, [*at[1:], len(key)]))
            return pd.DataFrame({"part": part[at], "keys": [key[a:b].tobytes() for a, b in cuts],
                                 "counts": [n[a:b].astype("uint32").tobytes() for a, b in cuts]})

        for words, _ in _words(batches):
            known = frequent.value.has(words.key)
            found.append(words.phrases(2)[words.together(2) & known[:-1] & known[1:]])
            n_found += len(found[-1])
            if n_found >= LOT_OCCURRENCES:
                yield combined()
                found, n_found = [], 0
        yield combined()

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        key = np.frombuffer(b"".join(rows["keys"]), "uint64")
        n = np.frombuffer(b"".join(rows["counts"]), "uint32")
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        return pd.DataFrame({"key": key[first][np.add.reduceat(n[order], first, dtype="int64") >= min_count].view("int64")})

    blocks_sent = _plain(docs).mapInPandas(count, "part long, keys binary, counts binary")
    return blocks_sent.groupBy("part").applyInPandas(total, "key long")


def growth(pairs: Broadcast[Bitmap], opened: Broadcast[Bitmap], before: Broadcast[Bitmap] | None,
           longest: int) -> Callable[[Words], Iterator[tuple[int, np.ndarray]]]:
    """Phrases over frequent pairs that begin or end with an open word, but for those of the round before."""

    def wanted(words: Words) -> Iterator[tuple[int, np.ndarray]]:
        joined = words.together(2) & pairs.value.has(words.phrases(2))
        is_open = opened.value.has(words.key)
        done = before.value.has(words.key) if before else np.zeros(len(is_open), bool)
        whole = np.ones(len(is_open), bool)
        for length in range(2, longest + 1):
            n = max(0, len(is_open) - length + 1)
            whole = whole[:n] & joined[length - 2:length - 2 + n]
            first, last = slice(0, n), slice(length - 1, length - 1 + n)
            yield length, np.flatnonzero(whole & (is_open[first] | is_open[last]) & ~done[first] & ~done[last])

    return wanted


def score_phrases(phrases: DataFrame, words: DataFrame, sizes: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r, n, score of the phrases between open words that no longer phrase always contains.

    ``phrases`` and ``words`` have lang, phrase and n; ``sizes`` has lang, ``total`` words and ``limit``, the number
    of occurrences up to which words are open.
    """
    split = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.size(split) - 1)).alias("k")
    parts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.size(split).alias("length"), split.alias("words"), cut).select(
        "lang", "phrase", "a", "length", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.col("length")), " ").alias("right"))
    counts = phrases.select("lang", "phrase", "n").unionByName(words.select("lang", "phrase", "n"))
    known = stored(parts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"]).join(
        counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]), "phrases")
    # A phrase is always part of a longer one if it is so of one with one word more.
    contained = known.filter("k = 1 and r = a").select("lang", F.col("right").alias("phrase")).unionByName(
        known.filter("k = length - 1 and l = a").select("lang", F.col("left").alias("phrase"))).distinct()

    def exact(x: str) -> Column:
        return F.col(x).cast("decimal(15,0)")

    scored = known.join(sizes, "lang").withColumn("top", exact("a") * exact("total") * F.lit(1000).cast("decimal(4,0)")).withColumn(
        "bottom", exact("l") * exact("r")).withColumn("score", F.expr("top div bottom"))
    # The first cut leaves the first word on its left, and the last cut the last word on its right.
    best = scored.groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "l", "r", "a", F.col("total").alias("n"))).alias("cut"),
        F.max(F.when(F.col("k") == 1, F.col("l") > F.col("limit"))).alias("closed_first"),
        F.max(F.when(F.col("k") == F.col("length") - 1, F.col("r") > F.col("limit"))).alias("closed_last"))
    return best.filter("not closed_first and not closed_last").join(contained, ["lang", "phrase"], "left_anti").select(
        "lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")


def best_of_each(scored: DataFrame, best: int) -> DataFrame:
    """The ``best`` phrases of each language with their ``rank``: by score, occurrences and text."""
    order = "order by score desc, a desc, phrase"
    # Each of some parts of a language gives its best first, so no task sorts a whole language.
    first = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64))).withColumn(
        "place", F.expr(f"row_number() over (partition by lang, part {order})")).filter(F.col("place") <= best)
    return first.withColumn("rank", F.expr(f"row_number() over (partition by lang {order})").cast("long")).filter(
        F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(docs: DataFrame, best: int = BEST, min_count: int = MIN_COUNT, longest: int = LONGEST) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words in each language that occur ``min_count`` times or more.

    ``docs`` has text and lang; other columns are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    share = spark.sparkContext.broadcast
    all_words = count_phrases(docs, lambda words: iter([(1, np.arange(len(words.key)))]))
    sizes = stored(all_words.groupBy("lang").agg(F.sum("n").alias("total")), "phrases")
    words = all_words.filter(F.col("n") >= min_count)
    n_words = sizes.agg(F.sum("total")).first()[0] or 0
    pairs = share(Bitmap(frequent_pairs(docs, share(Bitmap(words)), n_words, min_count)))
    counted, done, before = [], [], None
    for bound in BOUNDS:
        limits = sizes.withColumn("limit", F.floor(1000 * F.col("total") / bound))
        opened = share(Bitmap(words.join(limits, "lang").filter("n <= limit")))
        waiting = docs.withColumn("lang", F.coalesce("lang", F.lit(NO_LANGUAGE))).join(sizes, "lang", "left_semi")
        counted.append(count_phrases(waiting, growth(pairs, opened, before, longest)).filter(F.col("n") >= min_count))
        phrases = reduce(DataFrame.unionByName, counted).join(sizes, "lang", "left_semi")
        found = stored(best_of_each(score_phrases(phrases, words, limits), best), "phrases")
        # What is closed scores less than the bound.
        settled = found.groupBy("lang").agg(F.count("*").alias("found"), F.min("score").alias("least")).filter(
            (F.col("found") == best) & (F.col("least") >= bound) | F.lit(bound == BOUNDS[-1]))
        done.append(found.join(settled, "lang", "left_semi"))
        sizes, before = stored(sizes.join(settled, "lang", "left_anti"), "phrases"), opened
        if sizes.isEmpty():
            break
    return reduce(DataFrame.unionByName, done)
