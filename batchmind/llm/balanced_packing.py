"""Packing token sequences that cost about the same to train on, with no padding.

A piece of n tokens costs n and, for attention within it, a share of n squared.
The longest pieces come first, and each goes to the cheapest sequence that has
room for it. A piece that no sequence can hold whole, as every text longer than
a sequence, fills the roomiest one, and its rest waits in line again.

Each task packs its own texts as it reads them, a fixed number of tokens at a
time, so its memory does not depend on its input. Sequences are always filled:
what is left over goes on to the next lot, and at the end of a task into
sequences whose lengths are powers of two, which need no padding either.

Null texts count as empty and give a piece that holds the end id alone. Rows
with equal doc_id are texts of their own.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from batchmind.llm.text_ids import ID, text_ids
from batchmind.session import ship_package

SEQUENCE_TOKENS, END_ID = 2048, 1
#: Tokens that a task packs at once.
LOT_TOKENS = 1 << 22
#: Of a transformer's work on n tokens, attention takes n * n / (12 * hidden size) parts to n parts for the rest.
HIDDEN_SIZE = 1024
PLACES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "sequence_tokens long")


def training_cost(tokens: int) -> float:
    """What a piece costs, in tokens without attention."""
    return tokens + tokens * tokens / (12 * HIDDEN_SIZE)


def balance(pieces: list[tuple[int, int, int]], sizes: list[int]) -> tuple[list[tuple], list[tuple]]:
    """Fill sequences of the given sizes with (text, start, length) pieces, which hold as many tokens or more.

    Returns the placed pieces as (text, start, length, sequence, offset), and
    the pieces left over.
    """
    room = list(sizes)
    cheapest = [(0.0, s) for s in range(len(sizes))]  # a heap of sequences by cost
    narrow: list[tuple[int, int, float]] = []  # those without room for the current piece, the roomiest first
    waiting = [(-length, text, start) for text, start, length in pieces]
    heapq.heapify(waiting)
    placed = []
    while waiting and (cheapest or narrow):
        length, text, start = heapq.heappop(waiting)
        length = -length
        while narrow and -narrow[0][0] >= length:
            _, s, cost = heapq.heappop(narrow)
            heapq.heappush(cheapest, (cost, s))
        while cheapest and room[cheapest[0][1]] < length:
            cost, s = heapq.heappop(cheapest)
            heapq.heappush(narrow, (-room[s], s, cost))
        cost, s = heapq.heappop(cheapest) if cheapest else heapq.heappop(narrow)[:0:-1]
        taken = min(length, room[s])
        placed.append((text, start, taken, s, sizes[s] - room[s]))
        room[s] -= taken
        if room[s]:
            heapq.heappush(cheapest, (cost + training_cost(taken), s))
        if taken < length:
            heapq.heappush(waiting, (taken - length, text, start + taken))
    return placed, [(text, start, -length) for length, text, start in waiting]


def powers_of_two(tokens: int) -> list[int]:
    """The powers of two that add up to ``tokens``."""
    return [1 << b for b in range(tokens.bit_length()) if tokens >> b & 1]


def pack_balanced(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The place of every piece of every text: its sequence and its offset there, gapless from 0.

    ``start`` counts the tokens of its text before the piece, ``doc_tokens`` all
    tokens of the text with its end id, and ``sequence_tokens`` those of the
    sequence: ``size``, or a smaller power of two.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_path, "rb") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, first = text_ids(spec.value), TaskContext.get().partitionId() << 32
        texts: dict[int, tuple] = {}  # doc_id and ids of texts with tokens not yet placed
        pieces, tokens, numbers, made = [], 0, count(), 0

        def settle(last: bool) -> pd.DataFrame:
            nonlocal texts, pieces, tokens, made
            sizes = [size] * (tokens // size) + (powers_of_two(tokens % size) if last else [])
            placed, pieces = balance(pieces, sizes)
            rows = []
            for text, start, length, s, offset in placed:
                doc_id, ids = texts[text]
                crc = zlib.crc32(ids[start:start + length].tobytes())
                rows.append((doc_id, start, length, crc, len(ids), first + made + s, offset, sizes[s]))
            texts = {text: texts[text] for text, *_ in pieces}
            made, tokens = made + len(sizes), tokens - sum(sizes)
            return pd.DataFrame(rows, columns=[c.split()[0] for c in PLACES.split(", ")]).astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = np.append(np.frombuffer(encoder.of(text), ID), ID.type(END_ID))
                number = next(numbers)
                texts[number] = (doc_id, ids)
                pieces.append((number, 0, len(ids)))
                tokens += len(ids)
                if tokens >= LOT_TOKENS:
                    yield settle(last=False)
        yield settle(last=True)

    return docs.select("doc_id", "text").mapInPandas(pack, PLACES)
