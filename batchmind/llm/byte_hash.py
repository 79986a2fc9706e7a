"""Hashes of any stretches of a byte buffer, from one pass over it, and the blocks of texts that one pass takes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype="uint64") * U64(2) + U64(1)
#: Bytes of text taken at once; arrays over them stay in the processor's cache.
BLOCK_BYTES = 128 << 10
_powers: dict[int, np.ndarray] = {}


def blocks(texts: Iterable[bytes], most: int = 1_000) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about BLOCK_BYTES and at most ``most`` texts."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK_BYTES or len(block) == most:
            yield block
            block, size = [], 0
    if block:
        yield block


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 20), base, "uint64")
        known[0] = 1
        known = _powers[base] = np.multiply.accumulate(known)
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class ByteHash:
    """Polynomial hashes modulo 2**64 with a random value for each byte."""

    def __init__(self, data: np.ndarray):
        terms = BYTE_VALUES[data] * _powers_of(BASE, len(data))
        self.sums = np.concatenate([np.zeros(1, "uint64"), np.cumsum(terms, dtype="uint64")])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes in [start, end) for each pair; equal stretches have equal hashes wherever they lie."""
        shift = _powers_of(INVERSE, len(self.sums))
        return mixed((self.sums[end] - self.sums[start]) * shift[start] + (end - start).astype("uint64"))
