"""Byte-pair encoding and decoding of whole texts.

The vocabulary file is a ``tokenizers`` JSON file of a BPE model with an
end-of-word suffix: lower-cased words are cut by the file's split pattern,
written as one symbol per UTF-8 byte and merged by rank. A word's symbols form
a doubly linked list; a priority queue holds the possible merges by rank and
position, and entries whose symbols have changed meanwhile are skipped.
Decoding looks every id up in the vocabulary and concatenates the strings.

Null texts encode to no ids; texts of any length are encoded whole.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from batchmind.llm.remembered import Remembered
from batchmind.session import ship_package

ID = np.dtype("<u4")
NORMALIZERS = ["NFC", "Replace", "Lowercase"]


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class BpeCodec:
    """Encodes and decodes texts, remembering the packed ids of words and of pieces between blanks."""

    def __init__(self, spec: str | bytes):
        spec = json.loads(spec)
        model = spec["model"]
        kinds = [x["type"] for x in (spec.get("normalizer") or {}).get("normalizers", [])]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix") or kinds != NORMALIZERS:
            raise ValueError("expected a lower-casing BPE vocabulary with an end-of-word suffix")
        self.vocab = model["vocab"]
        self.suffix = model["end_of_word_suffix"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {(self.vocab[a], self.vocab[b]): (rank, self.vocab[a + b])
                       for rank, (a, b) in enumerate(pairs)}
        self.symbols = byte_symbols()
        self.known_words = Remembered(lambda word: np.array(self.word_ids(word), ID).tobytes())
        self.known = Remembered(self.piece_ids)
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.strings = {i: s for s, i in [*self.vocab.items(), *self.added.items()]}

    def word_ids(self, word: str) -> list[int]:
        """Merge one word's symbols, lowest rank first and leftmost among equals."""
        chars = [self.symbols[b] for b in word.encode("utf-8")]
        chars[-1] += self.suffix
        ids = [self.vocab[c] for c in chars]
        n = len(ids)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        queue = [(merge[0], i, merge[1]) for i, pair in enumerate(zip(ids, ids[1:])) if (merge := self.merges.get(pair))]
        heapq.heapify(queue)

        def offer(left: int) -> None:
            if left >= 0 and after[left] >= 0 and (merge := self.merges.get((ids[left], ids[after[left]]))):
                heapq.heappush(queue, (merge[0], left, merge[1]))

        while queue:
            _, left, merged = heapq.heappop(queue)
            right = after[left]
            if ids[left] < 0 or right < 0 or self.merges.get((ids[left], ids[right]), (0, -1))[1] != merged:
                continue  # stale: one of its symbols has been merged since
            ids[left], ids[right] = merged, -1
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            offer(before[left])
            offer(left)
        return [i for i in ids if i >= 0]

    def piece_ids(self, piece: str) -> bytes:
        """The packed ids of text without blanks, whose special strings are tokens of their own."""
        ids = []
        for part in self.special.split(piece) if self.special else [piece]:
            if part in self.added:
                ids.append(np.array([self.added[part]], ID).tobytes())
                continue
            # Each character is lower-cased by itself, so a capital sigma has one form everywhere.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            ids += map(self.known_words.__getitem__, self.words.findall(plain))
        return b"".join(ids)

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers.

        No token holds a blank, so the pieces between blanks encode on their own.
        """
        return b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" "))) if text else b""

    def decode(self, ids: bytes) -> str:
        """The ids' vocabulary strings with a blank between two; this vocabulary names no other joint."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, ID).tolist()))


@lru_cache(maxsize=2)
def codec_for(spec: bytes) -> BpeCodec:
    return BpeCodec(spec)


class BpeColumns:
    """Column functions over one vocabulary file, whose content is broadcast (a few megabytes)."""

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        with open(path, "rb") as f:
            self.spec = spark.sparkContext.broadcast(f.read())

    def encode(self, text: str | Column) -> Column:
        """Packed ids (binary) of each text; null gives no ids."""
        spec = self.spec

        @F.pandas_udf("binary")
        def bpe_encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = codec_for(spec.value)
            for texts in batches:
                yield texts.map(codec.encode)

        return bpe_encode(text)

    def decode(self, ids: str | Column) -> Column:
        """The text that packed ids stand for; null gives an empty text."""
        spec = self.spec

        @F.pandas_udf("string")
        def bpe_decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = codec_for(spec.value)
            for packed in batches:
                yield packed.map(lambda x: codec.decode(x or b""))

        return bpe_decode(ids)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
