"""Language identification with string kernels.

Two texts are as alike as their shares of common byte n-grams: the kernel is the
cosine of their vectors of n-gram presence, for all n up to ``LONGEST`` together.
A bounded sample of labelled texts trains the model. Some of them, the
landmarks, span the space of a Nyström approximation, in which kernel ridge
regression separates each language from the rest. Texts are scored in batches by
matrix products with the landmarks and then with the regression's weights.

Whole texts are read. Texts that are null or have no letter are ``und`` with
score 0, as is every text when there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchmind.llm.byte_hash import blocks
from batchmind.session import ship_package

UNKNOWN = "und"
LONGEST = 3
BUCKET_BITS = 14
#: Labelled texts per language, on average, that the model learns from, and how many of them are landmarks.
TRAINING_TEXTS, LANDMARKS = 300, 30
#: The most frequent labels are learnt, and no text with more characters than this.
MOST_LANGUAGES, LONGEST_TEXT = 100, 20_000
RIDGE = 1e-2
BLOCK_TEXTS = 128
HAS_LETTER = r"\p{L}"


def _letters() -> np.ndarray:
    """What each byte counts as: letters lower-cased, other ASCII characters a blank, and 0 between two texts."""
    table = np.arange(256, dtype="uint32")
    table[ord("A"):ord("Z") + 1] += 32
    table[[b for b in range(1, 128) if not chr(b).isalpha()]] = 32
    return table


LETTERS = _letters()


def presence(packed: list[bytes]) -> np.ndarray:
    """One row per text, scaled to length 1: which buckets of its n-grams it has."""
    codes = LETTERS[np.frombuffer(b"\0".join(packed) + b"\0" * LONGEST, "uint8")]
    row = np.repeat(np.arange(len(packed)), [len(p) + 1 for p in packed])
    found = np.zeros((len(packed), 1 << BUCKET_BITS), "float32")
    gram, inside = np.zeros(len(row), "uint32"), np.ones(len(row), bool)
    for n in range(LONGEST):
        step = codes[n:n + len(row)]
        inside &= step != 0
        gram = (gram << 8) | step
        bucket = ((gram + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
        found[row[inside], bucket[inside]] = 1
    return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))


def text_blocks(texts: Iterable[str]) -> Iterator[list[bytes]]:
    return blocks((t.encode("utf-8") for t in texts), BLOCK_TEXTS)


@dataclass
class KernelClassifier:
    """Landmarks, and for each of them and each language a weight."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], languages: list[str]) -> KernelClassifier:
        names, label = np.unique(np.array(languages, dtype=object), return_inverse=True)
        x = np.concatenate([presence(b) for b in text_blocks(texts)])
        chosen = np.concatenate([np.flatnonzero(label == k)[:LANDMARKS] for k in range(len(names))])
        z = x[chosen]
        values, vectors = np.linalg.eigh((z @ z.T).astype("float64"))
        good = values > 1e-6 * values.max()
        root = vectors[:, good] / np.sqrt(values[good])
        features = (x @ z.T).astype("float64") @ root
        target = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
        ridge = RIDGE * len(x) / len(names) * np.eye(features.shape[1])
        weights = root @ np.linalg.solve(features.T @ features + ridge, features.T @ target)
        return cls(names.tolist(), np.ascontiguousarray(z.T), weights.astype("float32"))

    def scores(self, packed: list[bytes]) -> np.ndarray:
        """For every text and language about 1 if the text is in that language, and 0 if not."""
        return np.clip((presence(packed) @ self.landmarks @ self.weights + 1) / 2, 0, 1)


def train_language_model(docs: DataFrame, usable: Column | None = None) -> KernelClassifier | None:
    """Learn from about TRAINING_TEXTS texts of each language in ``lang``, chosen by a hash of doc_id and text.

    ``usable`` says which rows may be learnt from, by default all with a label.
    Null or repeated ids change nothing, and rows that repeat are learnt from
    once. At most twice as many texts as asked for, none longer than
    LONGEST_TEXT, ever come to the driver.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(HAS_LETTER) & (F.length("text") <= LONGEST_TEXT))
    if usable is not None:
        labelled = labelled.filter(usable)
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(
        MOST_LANGUAGES).collect()}
    if not sizes:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, TRAINING_TEXTS / n)))
    place = F.xxhash64(F.coalesce("doc_id", F.lit(0)), "text", "lang")
    drawn = F.pmod(place, F.lit(1_000_003)) / 1_000_003 < share[F.col("lang")]
    sample = labelled.filter(drawn).select(place.alias("place"), "text", "lang").dropDuplicates(["place"]).orderBy(
        "place").limit(2 * TRAINING_TEXTS * len(sizes)).toPandas()
    return KernelClassifier.fit(list(sample["text"]), list(sample["lang"])) if len(sample) else None


def identify_language(docs: DataFrame, model: KernelClassifier | None, text: str = "text") -> Column:
    """A column with the struct (lang_pred, score) of each text, which a filter on it does not compute anew."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def language_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts, readable in batches:
            names = np.full(len(texts), UNKNOWN, dtype=object)
            scores = np.zeros(len(texts))
            rows = np.flatnonzero(readable) if model else np.empty(0, "int64")
            for block in text_blocks(texts.iloc[rows]):
                at, rows = rows[:len(block)], rows[len(block):]
                found = model.scores(block)
                names[at] = np.array(model.languages, dtype=object)[found.argmax(1)]
                scores[at] = found.max(1)
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return language_of.asNondeterministic()(F.col(text), F.coalesce(F.col(text).rlike(HAS_LETTER), F.lit(False)))
