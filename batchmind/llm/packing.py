"""Packing token sequences of fixed size by hierarchical best fit.

Texts become token ids with an end id after each; only those longer than a
sequence are cut, into whole sequences and a rest. Every task packs its
own pieces, the longest first, each into the fullest sequence that still has
room. Sequences with hardly any room left are done. The others go on as single
items to fewer partitions, which pack them again, until one partition has seen
all that is left or merging no longer helps. Only lengths and ids of pieces
move between tasks, never tokens.

Null texts count as empty and give a piece that holds the end id alone. Rows
with equal doc_id are pieces of their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchmind.llm.rows import stored
from batchmind.llm.text_ids import ID, text_ids
from batchmind.session import ship_package

SEQUENCE_TOKENS, END_ID = 2048, 0
#: Free tokens with which a sequence counts as full.
NEARLY_FULL = 8
#: Partitions whose open sequences one partition of the next round takes, and how many of them it may have to hold.
FAN_IN, ITEMS_PER_TASK = 8, 200_000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every text: where they start in its ids, their length and a checksum of their ids."""
    ship_package(docs.sparkSession)
    with open(tokenizer_path, "rb") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_ids(spec.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, rows = batch.iloc[at:at + 500], []
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    ids = np.append(np.frombuffer(encoder.of(text), ID), ID.type(END_ID))
                    rows += [(doc_id, k, start, len(x := ids[start:start + size]), zlib.crc32(x.tobytes()))
                             for k, start in enumerate(range(0, len(ids), size))]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype(
                    {"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECE)


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """A bin for each length, the longest first, each into the fullest bin that has room."""
    bins = np.empty(len(lengths), "int64")
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms, made = 0, 0  # a bit for each room that some bin has
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, made = size, made, made + 1
        bins[i] = chosen
        by_room[room - length].append(chosen)
        rooms |= 1 << (room - length)
    return bins


def _pack_round(pieces: DataFrame, depth: int, size: int, last: bool) -> DataFrame:
    """Best fit in each partition, with what shares a ``sequence_id`` as one item; ``open``: goes to the next round."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        all_rows = pd.concat(rows, ignore_index=True)
        if depth == 0:
            item = np.arange(len(all_rows))
        else:  # in an order of its own, so that a repeated task packs the same way
            all_rows = all_rows.sort_values(["sequence_id", "offset"], ignore_index=True)
            item = pd.factorize(all_rows["sequence_id"])[0]
        length = all_rows["length"].to_numpy("int64")
        chosen = best_fit(np.bincount(item, length).astype("int64"), size)[item]
        order = np.argsort(chosen, kind="stable")
        packed, chosen, length = all_rows.iloc[order].copy(), chosen[order], length[order]
        before = np.cumsum(length) - length
        first = np.r_[True, chosen[1:] != chosen[:-1]]
        packed["offset"] = before - before[first][np.cumsum(first) - 1]
        packed["sequence_id"] = (depth << 56) + (TaskContext.get().partitionId() << 32) + chosen
        used = np.bincount(chosen, length)[chosen]
        packed["open"] = (used < size - NEARLY_FULL) & (not last)
        yield packed

    return pieces.mapInPandas(pack, f"{PIECE}, sequence_id long, offset long, open boolean")


def pack_sequences(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece with its sequence_id and its offset there; sequences have no gaps before their end."""
    spark = pieces.sparkSession
    ship_package(spark)
    # Written first: a task that cuts and packs at once would need two Python workers.
    pieces = stored(pieces, "packing")
    tasks, done = pieces.count() // ITEMS_PER_TASK + 1, []
    dealt = pieces.repartition(tasks, "doc_id", "piece", "ids_crc32").sortWithinPartitions("doc_id", "piece", "ids_crc32")
    packed = stored(_pack_round(dealt, 0, size, last=tasks == 1), "packing")
    for depth in range(1, 100):
        done.append(packed.filter("not open"))
        left = packed.filter("open").drop("open")
        items = left.select("sequence_id").distinct().count()
        if not items:
            break
        fewer = max(1, tasks // FAN_IN, -(-items // ITEMS_PER_TASK))
        dealt = left.repartition(fewer, "sequence_id")
        packed = stored(_pack_round(dealt, depth, size, last=fewer == 1 or fewer >= tasks), "packing")
        tasks = fewer
    return reduce(DataFrame.unionByName, done).drop("open")
