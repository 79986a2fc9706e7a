"""Token ids of many texts, equal to those of the ``tokenizers`` library but found several times faster.

The merges of a ``tokenizers`` JSON file are handed to ``tiktoken``, and results
are remembered by the pieces of text between blanks. Two kinds of byte-level BPE
vocabularies are read: those that lower-case words and mark their ends, and
those whose tokens hold the blank before a word. Texts in which pieces don't
encode on their own, or that hold a vocabulary's special strings, are encoded
whole.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import cached_property, lru_cache

import numpy as np
import regex

from batchmind.llm.bpe import NORMALIZERS, byte_symbols
from batchmind.llm.remembered import LONGEST

ID = np.dtype("<u4")
#: Bytes that the ids of all remembered pieces may take, and what Python needs for one besides its characters and ids.
MOST_BYTES, PIECE_BYTES = 96 << 20, 200
END = "\0"
#: How byte-level vocabularies with blanks split text before they merge.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A blank with white space on both sides belongs to a token with them; the first pattern is a quick test for it.
BEFORE_BLANKS, INSIDE_BLANKS = re.compile(r" (?:\s|\Z)"), re.compile(r"\s \s|\s \Z")
#: More white space in a row may overflow the stack of ``tiktoken``.
MOST_BLANKS = 1_000
LONG_BLANKS = re.compile(rf"\s{{{MOST_BLANKS}}}")


class MergedIds:
    """Ids of strings by the merges of a vocabulary; with ``suffix``, words end in END.

    ``limits`` says which ids begin with a blank or, with ``suffix``, end a word.
    """

    def __init__(self, model: dict, pattern: str, suffix: str | None):
        import tiktoken

        symbols, vocab = byte_symbols(), model["vocab"]
        value = {s: bytes([b]) for b, s in enumerate(symbols)}
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        # The end of a word is a byte of its own here, which joins the last byte before any other merge.
        tokens = [*symbols, *(s + suffix for s in symbols if suffix), *(a + b for a, b in pairs)]
        ranks = {}
        for rank, token in enumerate(tokens):
            ended = suffix and token.endswith(suffix)
            plain = token.removesuffix(suffix) if ended else token
            ranks[b"".join(map(value.__getitem__, plain)) + (b"\0" if ended else b"")] = rank
        if len(ranks) != len(tokens):
            raise ValueError("expected a vocabulary with one merge for each token")
        self.ids = np.array([vocab[t] for t in tokens], ID)
        self.limits = np.array([t.endswith(b"\0") if suffix else t.startswith(b" ") for t in ranks])
        self.merges = tiktoken.Encoding("merges", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def ranks(self, text: str) -> np.ndarray:
        return np.array(self.merges.encode_ordinary(text), "int64")

    def __call__(self, text: str) -> bytes:
        return self.ids[self.ranks(text)].tobytes()


def _cut(packed: bytes, ends: list[int]) -> list[bytes]:
    """Packed ids cut after each of these numbers of ids."""
    return [packed[ID.itemsize * a:ID.itemsize * b] for a, b in zip([0, *ends], ends)]


class TextIds:
    """Encodes texts to packed little-endian 32-bit ids under one vocabulary file."""

    def __init__(self, spec: bytes):
        self.spec = spec
        content = json.loads(spec)
        model, suffix = content["model"], content["model"].get("end_of_word_suffix")
        self.special = re.compile("|".join(re.escape(x["content"]) for x in content["added_tokens"]) or r"(?!)")
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0
        kinds = [x["type"] for x in (content.get("normalizer") or {}).get("normalizers", [])]
        self.by_word = bool(suffix)
        if self.by_word and kinds == NORMALIZERS:
            self.merged = MergedIds(model, f"[^{END}]+{END}", suffix)
            self.words = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        elif not kinds and content["pre_tokenizer"] == {
                "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
            self.merged = MergedIds(model, BYTE_LEVEL, None)
        else:
            raise ValueError("expected a byte-level BPE vocabulary, either plain or of lower-cased words")

    @cached_property
    def library(self):
        """The library's own tokenizer, which only few texts need."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(self.spec.decode("utf-8"))
        library.no_truncation()
        library.no_padding()
        return library

    def _whole(self, text: str) -> bytes:
        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID).tobytes()

    def _merge(self, text: str) -> bytes:
        overflows = len(text) >= MOST_BLANKS and LONG_BLANKS.search(text)
        return self._whole(text) if overflows else self.merged(text)

    def _of_words(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece's lower-cased words, all encoded at once."""
        # Each character is lower-cased by itself, so a capital sigma has one form everywhere.
        plain = unicodedata.normalize("NFC", " ".join(pieces)).replace("Σ", "σ").lower().split(" ")
        words = [[p] if p.isalpha() else self.words.findall(p) for p in plain]
        ranks = self.merged.ranks("".join([w + END for found in words for w in found]))
        ends = np.r_[0, np.flatnonzero(self.merged.limits[ranks]) + 1]
        return _cut(self.merged.ids[ranks].tobytes(), ends[np.cumsum(list(map(len, words)))].tolist())

    def _after_blanks(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece with a blank before it, all encoded at once but for those with white space inside."""
        joined = " " + " ".join(pieces)
        if joined.split() != pieces:
            plain = [p for p in pieces if p.split() == [p]]
            found = dict(zip(plain, self._after_blanks(plain))) if plain else {}
            return [found[p] if p in found else self._merge(" " + p) for p in pieces]
        ranks = self.merged.ranks(joined)
        starts = np.flatnonzero(self.merged.limits[ranks])
        return _cut(self.merged.ids[ranks].tobytes(), [*starts[1:].tolist(), len(ranks)])

    def _joined(self, pieces: list[str]) -> bytes:
        new = list(set(pieces).difference(self.known))
        if not new:
            return b"".join(map(self.known.__getitem__, pieces))
        found = self._of_words(new) if self.by_word else self._after_blanks(new)
        self.known.update(zip(new, found))
        ids = b"".join(map(self.known.__getitem__, pieces))
        self._forget(new, found)
        return ids

    def _forget(self, new: list[str], found: list[bytes]) -> None:
        """Keep what is known within MOST_BYTES: long pieces go at once, and all others when there are too many."""
        size = sum(map(len, new))
        if size > LONGEST:
            for piece in [p for p in new if len(p) > LONGEST]:
                size -= len(piece)
                del self.known[piece]
        self.known_bytes += len(new) * PIECE_BYTES + size * 4 + sum(map(len, found))
        if self.known_bytes > MOST_BYTES:
            self.known.clear()
            self.known_bytes = 0

    def of(self, text: str | None) -> bytes:
        """The text's packed ids; null has none."""
        if not text:
            return b""
        if END in text or self.special.search(text):
            return self._whole(text)
        if self.by_word:
            return self._joined(text.replace("\n", " ").split(" "))
        if BEFORE_BLANKS.search(text) and INSIDE_BLANKS.search(text):
            return self._merge(text)
        first, *pieces = text.split(" ")
        return self._merge(first) + self._joined(pieces)


@lru_cache(maxsize=1)
def text_ids(spec: bytes) -> TextIds:
    return TextIds(spec)
