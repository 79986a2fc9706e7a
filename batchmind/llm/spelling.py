"""Words that differ by one letter, and the common form that a rare spelling belongs to.

Two words are near if one inserted, deleted or replaced letter makes them equal,
that is, if their common prefix and common suffix together reach the length of
the longer one minus one. Wherever the edit lies, all letters but a few around
it agree. So every word is filed under what is left of it without each short
stretch in turn, and near words meet under one key. A key leaves so few letters
open that only a fixed number of words up to ``LONG`` letters can have it.

The words under one key lie next to each other. Their letters fill a padded
matrix, once from the left and once from the right, and the matrix is compared
with itself moved down row by row, which gives the common prefixes and suffixes
of whole blocks of pairs at once. A pair counts under the first key that it
meets at; tasks send only the number of near words and the best of them.

Null texts have no words. Rows that repeat count each time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchmind.llm.rows import stored
from batchmind.session import ship_package

MIN_LETTERS, MIN_COUNT = 7, 2
#: How many times as common a near word must be to count as the right form.
FORM_RATIO = 10
#: Letters that one key leaves open, and the length from which on it leaves open a share of the word.
OPEN, LONG = 2, 32
#: Distinct words that a task counts at once, rows that it compares at once (and those of the last key), and letters of
#: one comparison.
COUNTED, COMPARED, CELLS = 500_000, 200_000, 1 << 22
#: Every letter here is one Latin-1 byte, so bytes are compared instead of characters.
LATIN = "ISO-8859-1"
RUN = re.compile(rb"[a-z\xC0-\xFF]{%d,}" % MIN_LETTERS)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) for the words of at least MIN_LETTERS letters that occur MIN_COUNT times or more in ``text``.

    Words are the longest runs of letters of the Latin-1 alphabet, with A-Z in lower case.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()

        def combined() -> pd.DataFrame:
            return pd.DataFrame({"word": np.array([w.decode("latin-1") for w in found], object),
                                 "n": np.array(list(found.values()), "int64")})

        for batch in batches:
            for text in batch["text"]:
                found.update(RUN.findall(text.encode("latin-1", "replace").lower()))  # on bytes this changes A-Z alone
                if len(found) >= COUNTED:
                    yield combined()
                    found.clear()
        yield combined()

    ship_package(docs.sparkSession)
    counted = docs.select("text").filter("text is not null").mapInPandas(count, "word string, n long")
    return stored(counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT), "spelling")


def open_letters(length: int) -> int:
    """Letters that a key of words of this length leaves open."""
    return max(OPEN, -(-length * OPEN // LONG))


def _keys(words: DataFrame) -> DataFrame:
    """Each word under all its keys, once as the longer word of a pair and once as the shorter one.

    ``length`` is that of the longer word, and ``start`` where the letters begin that the key leaves open.
    """
    lengths = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("length"))
    width = F.greatest(F.lit(OPEN), F.ceil(F.col("length") * OPEN / LONG).cast("int"))
    keyed = lengths.withColumn("open", width).withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.col("open"))))
    behind = F.greatest(F.col("length") - F.col("start") - F.col("open"), F.lit(0))
    key = F.xxhash64("length", "start", F.substring("word", F.lit(1), F.col("start")), F.right("word", behind))
    return keyed.select("length", key.alias("key"), "start", F.encode("word", LATIN).alias("word"), "n")


def _matrix(words: list[bytes], width: int, back: bool) -> np.ndarray:
    """A row for each word, padded with zeros; ``back``: read from its end."""
    return np.frombuffer(b"".join([(w[::-1] if back else w).ljust(width, b"\0") for w in words]), "uint8").reshape(-1, width)


def near_pairs(words: list[bytes], key: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers (i, j) of near words under one key, with a longer word of this length, that meet at no earlier key."""
    size = np.array([len(w) for w in words])
    left, right = _matrix(words, length + 1, back=False), _matrix(words, length + 1, back=True)
    stop = start + open_letters(length)
    above, below, rows, step = [], [], np.arange(len(words)), 0
    while len(rows):
        step += 1
        rows = rows[rows + step < len(words)]
        rows = rows[key[rows] == key[rows + step]]
        for part in np.array_split(rows, len(rows) * length // CELLS + 1):
            other = part + step
            part = part[np.maximum(size[part], size[other]) == length]
            other = part + step
            differs = left[part] != left[other]
            prefix = np.where(differs.any(1), differs.argmax(1), length)
            differs = right[part] != right[other]
            suffix = np.where(differs.any(1), differs.argmax(1), length)
            near = (prefix + suffix >= length - 1) & (start[part] <= prefix) & (prefix < stop[part])
            above.append(part[near])
            below.append(other[near])
    return np.concatenate([*above, np.empty(0, "int64")]), np.concatenate([*below, np.empty(0, "int64")])


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by length and key; for each word its number of near words and the most common of them."""

    def found(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for length, same in rows.groupby("length", sort=False):
            words, n = same["word"].map(bytes).to_numpy(object), same["n"].to_numpy()
            i, j = near_pairs(list(words), same["key"].to_numpy(), same["start"].to_numpy(), int(length))
            if len(i):
                near = pd.DataFrame({"word": words[np.r_[i, j]], "form": words[np.r_[j, i]], "form_n": n[np.r_[j, i]]})
                near = near.sort_values(["word", "form_n", "form"], ascending=[True, False, True])
                best = near.drop_duplicates("word").set_index("word")
                best["n_near"] = near["word"].value_counts()
                yield best.reset_index()

    waiting: list[pd.DataFrame] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= COMPARED:
            rows = pd.concat(waiting, ignore_index=True)
            cut = int(np.flatnonzero(rows["key"] != rows["key"].iloc[-1]).max(initial=-1)) + 1
            waiting = [rows.iloc[cut:]]
            yield from found(rows.iloc[:cut])
    if waiting:
        yield from found(pd.concat(waiting, ignore_index=True))


def spelling_variants(words: DataFrame) -> DataFrame:
    """word, form, root, n, n_near and form_n for each of ``words`` (word, n), which are distinct.

    ``form`` is the near word with the largest n, if that is FORM_RATIO times
    the word's own, and ``root`` the last of the forms that lead on from it.
    """
    ship_package(words.sparkSession)
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = _keys(words).repartition(tasks, "key").sortWithinPartitions("length", "key").mapInPandas(
        _compare, "word binary, form binary, form_n long, n_near long")
    best = met.groupBy(F.decode("word", LATIN).alias("word")).agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), F.decode("form", LATIN).alias("form"))).alias("best"))
    joined = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.form").alias("form"),
        (-F.col("best.less")).alias("form_n"))
    right = F.col("form_n") >= FORM_RATIO * F.col("n")
    found = stored(joined.select("word", "n", "n_near", F.when(right, F.col("form")).alias("form"),
                                 F.when(right, F.col("form_n")).alias("form_n")), "spelling", batch_rows=50_000)
    # Each form is FORM_RATIO times as common as the one before it, so only a few lead on to another.
    steps = stored(found.filter("form is not null").select("word", F.col("form").alias("root")), "spelling")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(steps.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling")
        steps = longer.drop("moved")
        if longer.filter("moved").isEmpty():
            break
    return found.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
