"""Removing passages that occur more than once anywhere in a corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts somewhere
else, in the same text or another. Suffixes are compared at anchors only:
positions whose next ``CORE`` bytes have the smallest hash in some window. Equal
strings of LENGTH bytes choose equal anchors, so every repeated string has an
anchor whose core is repeated.

1. Cores are counted. An anchor whose core occurs once needs nothing more.
2. If all that surrounds an anchor, as far as a string through its core can
   reach, occurs again as a whole, all of it goes. That too is counted, by hash.
3. The surroundings that are left differ from all others somewhere. Together
   with one of each repeated kind they are sent to the task of their core. There
   the suffixes that start at the anchors are sorted, and so are the bytes before
   them read backwards; neighbours' common prefixes tell which strings agree.

So copies are combined before they meet, and a task holds different
surroundings of a core only. A core with more than ``CROWD`` of them, such as one
near the edge of a passage that very many texts quote, has no task of its own:
there, all strings of LENGTH bytes through the core are counted by hash, which
tasks do for their own texts first. Null texts count as empty, and rows that repeat
are texts of their own. What is left of a text is bytes, since a repeated string
may end inside a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchmind.llm.byte_hash import ByteHash, blocks, mixed
from batchmind.llm.rows import ROW, keyed, stored, stored_alone
from batchmind.llm.suffix_sort import common_prefixes, deep_shallow_order
from batchmind.session import ship_package

LENGTH, CORE = 200, 100
BEFORE = LENGTH - CORE
#: Surroundings compared at once, cut at the end of a core's group.
BATCH = 20_000
#: The most surroundings of one core that are sorted in one task.
CROWD = 20_000
WINDOW = LENGTH - CORE + 1
ANCHORS = T.StructType([T.StructField("pos", T.ArrayType(T.IntegerType())), T.StructField("core", T.ArrayType(
    T.LongType())), T.StructField("around", T.ArrayType(T.LongType()))])


def _slide(x: np.ndarray, pick, back: bool) -> np.ndarray:
    """``pick`` (minimum or maximum) over each WINDOW values from a position on, or up to it."""
    x, width = x.copy(), 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        if back:
            x[step:] = pick(x[step:], x[:-step])
        else:
            x[:-step] = pick(x[:-step], x[step:])
        width += step
    return x


def find_anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text, position, hash of the core and hash of the surroundings of every anchor."""
    size = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), "uint8")
    if len(data) < LENGTH:
        return (np.empty(0, "int64"),) * 4
    hashed, at = ByteHash(data), np.arange(len(data) - CORE + 1)
    end = np.repeat(np.cumsum(size), size)[:len(at)]
    core = hashed.between(at, at + CORE)
    smallest = _slide(core, np.minimum, back=False)
    smallest[at + LENGTH > end] = 0  # no string of that length starts here
    chosen = np.flatnonzero(_slide(smallest, np.maximum, back=True) == core)
    text = np.searchsorted(np.cumsum(size), chosen, side="right")
    first = (np.cumsum(size) - size)[text]
    low, high = np.maximum(chosen - BEFORE, first), np.minimum(chosen + LENGTH, first + size[text])
    around = mixed(hashed.between(low, high) + (chosen - low).astype("uint64"))
    return text, chosen - first, core[chosen].view("int64"), around.view("int64")


@F.pandas_udf(ANCHORS)
def anchors_of(texts: pd.Series) -> pd.DataFrame:
    """Positions, cores and surroundings of each text's anchors."""
    rows = []
    for block in blocks(t.encode("utf-8") for t in texts):
        number, *found = find_anchors(block)
        bounds = np.searchsorted(number, np.arange(len(block) + 1))
        rows += [tuple(x[a:b] for x in found) for a, b in zip(bounds[:-1], bounds[1:])]
    return pd.DataFrame(rows, columns=ANCHORS.names)


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every anchor to be compared the bytes before it, backwards, and those from it on."""
    for batch in batches:
        rows = []
        for row_id, row_hash, text, marks in zip(batch[ROW[0]], batch[ROW[1]], batch["text"], batch["marks"]):
            data = text.encode("utf-8")
            rows += [(row_id, row_hash, m["pos"], m["core"], data[max(0, m["pos"] - BEFORE):m["pos"]][::-1],
                      data[m["pos"]:m["pos"] + LENGTH]) for m in marks]
            if len(rows) >= BATCH:
                yield pd.DataFrame(rows, columns=[*ROW, "pos", "core", "before", "after"])
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=[*ROW, "pos", "core", "before", "after"])


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Where each string of LENGTH bytes through one of the marked cores starts, with its hash."""
    for batch in batches:
        for row_id, row_hash, text, marks in zip(batch[ROW[0]], batch[ROW[1]], batch["text"], batch["marks"]):
            data = np.frombuffer(text.encode("utf-8"), "uint8")
            start = np.unique(np.array([m["pos"] for m in marks])[:, None] - np.arange(BEFORE + 1))
            start = start[(start >= 0) & (start + LENGTH <= len(data))]
            string = ByteHash(data).between(start, start + LENGTH).view("int64")
            yield pd.DataFrame({ROW[0]: row_id, ROW[1]: row_hash, "start": start, "string": string})


def _repeated_strings(sized: DataFrame, marked: DataFrame) -> DataFrame:
    """Repeated stretches of ``sized`` texts that run through the cores of ``marked``, however many each core has."""
    marks = marked.groupBy(*ROW).agg(F.collect_list(F.struct("pos")).alias("marks"))
    strings = stored(sized.select(*ROW, "text").join(marks, ROW).mapInPandas(
        _strings, f"{ROW[0]} long, {ROW[1]} long, start long, string long"), "repeats")
    repeated = strings.groupBy("string").count().filter("count > 1").select("string")
    return strings.join(repeated, "string").select(*ROW, "start", (F.col("start") + LENGTH).alias("end"))


def repeated_stretches(before: list[bytes], after: list[bytes]) -> Iterator[tuple[np.ndarray, int]]:
    """Which anchors have a repeated string of LENGTH bytes that starts ``k`` bytes before them, for each k."""
    n = len(before)
    forwards, backwards = deep_shallow_order(after), deep_shallow_order(before)
    shared_after, shared_before = common_prefixes(after, forwards, LENGTH), common_prefixes(before, backwards, BEFORE)
    long_after, long_before = np.array([len(x) for x in after]), np.array([len(x) for x in before])
    alike_after, alike_before = np.empty(n, "int64"), np.empty(n, "int64")
    for k in range(BEFORE + 1):
        alike_after[forwards] = np.cumsum(shared_after < LENGTH - k)
        alike_before[backwards] = np.cumsum(shared_before < k)
        whole = np.flatnonzero((long_after >= LENGTH - k) & (long_before >= k))
        kind = alike_after[whole] * (n + 1) + alike_before[whole]
        order = np.argsort(kind, kind="stable")
        same = kind[order][1:] == kind[order][:-1]
        yield whole[order[np.r_[same, False] | np.r_[False, same]]] if len(whole) else whole, k


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated stretches [start, end) of each text, from surroundings sorted by core."""

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = np.full(len(rows), -1), np.full(len(rows), -1)
        spans = []
        for hit, k in repeated_stretches(list(rows["before"]), list(rows["after"])):
            # Runs of k become one stretch; a gap between two runs closes the first.
            closed = hit[(high[hit] >= 0) & (high[hit] != k - 1)]
            spans.append((closed, low[closed].copy(), high[closed].copy()))
            low[hit] = np.where((high[hit] >= 0) & (high[hit] == k - 1), low[hit], k)
            high[hit] = k
        last = np.flatnonzero(high >= 0)
        spans.append((last, low[last], high[last]))
        at, low, high = (np.concatenate(x) for x in zip(*spans))
        pos = rows["pos"].to_numpy("int64")[at]
        return rows.iloc[at][ROW].assign(start=pos - high, end=pos - low + LENGTH)

    waiting: list[pd.DataFrame] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= BATCH:
            rows = pd.concat(waiting, ignore_index=True)
            cut = int(np.searchsorted(rows["core"].to_numpy(), rows["core"].iloc[-1]))
            waiting = [rows.iloc[cut:]]
            if cut:
                yield found(rows.iloc[:cut])
    if waiting and sum(map(len, waiting)):
        yield found(pd.concat(waiting, ignore_index=True))


def _without(text: str, start: np.ndarray | None, end: np.ndarray | None) -> tuple[bytes, int, int]:
    """What is left of a text without these stretches, its removed bytes and the number of gaps."""
    data = text.encode("utf-8")
    if start is None or not len(start):
        return data, 0, 0
    order = np.argsort(start, kind="stable")
    start, reach = np.asarray(start)[order], np.maximum.accumulate(np.asarray(end)[order])
    fresh = np.r_[True, start[1:] > reach[:-1]]
    start, end = start[fresh], reach[np.r_[fresh[1:], True]]
    kept = b"".join(data[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(data)]))
    return kept, len(data) - len(kept), len(start)


def as_text(kept: bytes) -> str:
    """The bytes as text, without what is left of characters that were cut."""
    return kept.decode("utf-8", "ignore")


def cut_column(text: bool, *columns: str | Column) -> Column:
    """struct(kept, n_removed, n_spans) of texts, starts and ends; ``kept`` is bytes or, with ``text``, a string."""

    @F.pandas_udf(f"kept {'string' if text else 'binary'}, n_removed long, n_spans long")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        kept, n_removed, n_spans = zip(*map(_without, texts, starts, ends)) if len(texts) else ((), (), ())
        return pd.DataFrame({"kept": pd.Series(map(as_text, kept) if text else kept, dtype=object),
                             "n_removed": np.array(n_removed, "int64"), "n_spans": np.array(n_spans, "int64")})

    return cut(*columns)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """ROW and ``spans``, the repeated stretches (start, end) of each of the ``keyed`` texts that has any."""
    spark = texts.sparkSession
    sized = texts.filter(F.octet_length("text") >= LENGTH)
    anchors = stored(sized.select(*ROW, F.octet_length("text").alias("size"), anchors_of("text").alias("found")),
                     "repeats")
    each = anchors.select(*ROW, "size", F.explode(F.arrays_zip("found.pos", "found.core", "found.around"))).select(
        *ROW, "size", "col.*")
    cores = stored(each.groupBy("core").count().filter("count > 1").select("core"), "repeats")
    place = F.xxhash64(*ROW, "pos")
    copied = stored(each.groupBy("core", "around").agg(F.count("*").alias("n"), F.min(place).alias("chosen")).filter(
        "n > 1").drop("n"), "repeats")
    marked = stored(each.join(cores, "core").join(copied, ["core", "around"], "left").select(
        *ROW, "size", "pos", "core", F.col("chosen").isNotNull().alias("whole"),
        (F.col("chosen").isNull() | (F.col("chosen") == place)).alias("compared")), "repeats")
    compared = marked.filter("compared")
    crowded = stored(compared.groupBy("core").count().filter(F.col("count") > CROWD).select("core"), "repeats")
    to_compare = compared.join(crowded, "core", "left_anti").groupBy(*ROW).agg(F.collect_list(F.struct("pos", "core")).alias("marks"))
    surroundings = sized.select(*ROW, "text").join(to_compare, ROW).mapInPandas(
        _surroundings, f"{ROW[0]} long, {ROW[1]} long, pos int, core long, before binary, after binary")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spans = f"{ROW[0]} long, {ROW[1]} long, start long, end long"
    partly = stored(surroundings.repartition(tasks, "core").sortWithinPartitions("core").mapInPandas(
        _compare, spans), "repeats")
    wholly = marked.filter("whole").select(
        *ROW, F.greatest(F.col("pos") - BEFORE, F.lit(0)).cast("long").alias("start"),
        F.least(F.col("pos") + LENGTH, "size").cast("long").alias("end")).filter(F.col("end") - F.col("start") >= LENGTH)
    found = partly.unionByName(wholly)
    if not crowded.isEmpty():
        found = found.unionByName(_repeated_strings(sized, compared.join(crowded, "core")))
    return found.groupBy(*ROW).agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, *columns: str, text: bool = False) -> DataFrame:
    """doc_id and ``columns`` with ``kept``, n_bytes, n_removed and n_spans (removed stretches).

    ``kept`` is bytes or, with ``text``, a string without the rest of characters that were cut.
    """
    ship_package(docs.sparkSession)
    texts = keyed(docs, *columns)
    stretches = stored_alone("repeats", repeated_spans, texts)
    return texts.join(stretches, ROW, "left").select(
        "doc_id", *columns, F.octet_length("text").cast("long").alias("n_bytes"),
        cut_column(text, "text", F.col("spans")["start"], F.col("spans")["end"]).alias("cut")).select(
        "doc_id", *columns, "n_bytes", "cut.*")
