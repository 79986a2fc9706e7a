"""Classes of near-duplicate documents by ProbMinHash signatures.

Documents are near duplicates if the sets of their five-word windows (shingles)
have a Jaccard similarity of at least 0.8. Candidates come from signatures that
estimate the probability Jaccard similarity of weighted shingles, a repeated one
weighing slightly more: every shingle sends out a Poisson process of arrivals, at
a rate of its weight, to random places of the signature, each place keeps the
shingle that arrived first, and a shingle stops once its arrivals come later than
all places have. Signatures are cut into bands; documents that agree in a band
are candidates, and each candidate pair is verified with all shingles.

Documents with the same shingles are one node, however many they are. Every two
nodes that share a band are compared, unless links found before already join
them; classes are the connected components of the verified links.

1. In each band all nodes are compared with the smallest node and with a drawn one.
2. In bands that still hold several classes, all nodes are compared with the one
   that has most links: where many documents were made from one, each edited on
   its own, that is the original, which may be the only one they are all close to.
3. What is left is compared pair by pair. Large bands are split into parts, and
   each two parts meet in a group of their own, so no task holds a whole band.

Texts under five words are one shingle. Texts without words are in no class but
their own. Words are what white space separates, in upper and lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchmind.llm.byte_hash import ByteHash, blocks, mixed
from batchmind.llm.components import connected_components
from batchmind.llm.rows import ROW, keyed, stored, stored_alone
from batchmind.session import ship_package

SHINGLE_WORDS, SIMILARITY = 5, 0.8
BANDS, BAND_PLACES = 20, 4
PLACES = BANDS * BAND_PLACES
#: The most nodes and shingles, on average, in each part of a band that is compared pair by pair.
PART_NODES, PART_SHINGLES = 500, 1_000_000
U64 = np.uint64
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
STEPS = mixed(np.arange(1, SHINGLE_WORDS + 1, dtype="uint64")) | U64(1)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every window of five words, and the number of the text that it is in."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", "uint8")
    blank = IS_SPACE[data]
    start, end = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1, np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start - 1, side="right")
    word = ByteHash(data).between(start, end)
    total = np.zeros(len(word), "uint64")
    for k in range(SHINGLE_WORDS):
        here = text[k:] == text[:len(text) - k]
        total[:len(here)] += np.where(here, word[k:] * STEPS[k], U64(0))
    n = len(word)
    whole = np.zeros(n, bool)
    whole[:max(0, n - SHINGLE_WORDS + 1)] = text[SHINGLE_WORDS - 1:] == text[:max(0, n - SHINGLE_WORDS + 1)]
    first = np.ones(n, bool)
    first[1:] = text[1:] != text[:-1]
    used = whole | first  # the first window of a short text holds all its words
    return mixed(total[used]), text[used]


def prob_minhash(shingle: np.ndarray, weight: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Signatures (n_texts x PLACES) of sets of distinct weighted shingles."""
    earliest = np.full(n_texts * PLACES, np.inf)
    signature = np.zeros(n_texts * PLACES, "uint64")
    time, going, arrival = np.zeros(len(shingle)), np.arange(len(shingle)), 0
    while len(going):
        arrival += 1
        drawn = mixed(shingle[going] + U64(arrival * 0x9E3779B97F4A7C15 % 2**64))
        time[going] -= np.log(((drawn >> U64(11)).astype("float64") + 1) * 2.0**-53) / weight[going]
        place = text[going] * PLACES + ((drawn & U64(2047)) * U64(PLACES) >> U64(11)).astype("int64")
        np.minimum.at(earliest, place, time[going])
        won = earliest[place] == time[going]
        signature[place[won]] = shingle[going][won]
        latest = earliest.reshape(n_texts, PLACES).max(1)
        going = going[time[going] < latest[text[going]]]
    return signature.reshape(n_texts, PLACES)


def sketches(texts: list[bytes]) -> Iterator[tuple[int | None, list, np.ndarray]]:
    """For each text a hash of its set of shingles (None: no words), its bands' hashes and its distinct shingles.

    Shingles are kept with 32 bits, enough to compare two texts.
    """
    found, text = shingles(texts)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    times = np.diff(np.r_[at, len(found)])
    found, text = found[at], text[at]
    places = prob_minhash(found, 1 + np.log(times), text, len(texts)).reshape(len(texts), BANDS, BAND_PLACES)
    bands = mixed((places * STEPS[:BAND_PLACES]).sum(2, dtype="uint64") + np.arange(BANDS, dtype="uint64")).view("int64")
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    small = (found >> U64(32)).astype("uint32").view("int32")
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if a == b:
            yield None, [], small[a:b]
        else:
            node = mixed(np.array([found[a:b].sum(dtype="uint64") + U64(b - a)])).view("int64")[0]
            yield int(node), bands[i], np.unique(small[a:b])


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        at = 0
        for block in blocks(t.encode("utf-8") for t in batch["text"]):
            made = pd.DataFrame(sketches(block), columns=["node", "bands", "shingles"]).astype({"node": "Int64"})
            rows = batch[[*ROW, "doc_id"]].iloc[at:at + len(block)].reset_index(drop=True)
            at += len(block)
            yield pd.concat([rows, made], axis=1)


def candidate_pairs(banded: DataFrame) -> DataFrame:
    """Pairs of nodes (a, b) that share a band, each node with two of those in the band."""
    drawn = F.struct(F.xxhash64("node", "band"), "node")
    pivots = stored(banded.groupBy("band").agg(F.count("*").alias("n"), F.min("node").alias("smallest"),
                                               F.min(drawn)["node"].alias("drawn")).filter("n > 1"), "near_dedup")
    return _pairs(banded.join(pivots, "band").select("node", F.explode(F.array("smallest", "drawn")).alias("other")))


def _pairs(met: DataFrame) -> DataFrame:
    return met.filter("node != other").select(
        F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).distinct()


def undecided(banded: DataFrame, roots: DataFrame) -> DataFrame:
    """(band, node, root) of the bands whose nodes are not all in one class yet; of bands with equal nodes, one.

    Two nodes alone in a band have been compared already.
    """
    rooted = stored(banded.join(roots, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root")),
                    "near_dedup")
    bands = rooted.groupBy("band").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("nodes"), F.min("root").alias("low"),
        F.max("root").alias("high")).filter("n > 2 and low < high").groupBy("n", "nodes").agg(F.min("band").alias("band"))
    return rooted.join(bands.select("band"), "band")


def pairs_with_hubs(open_bands: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs (a, b) of each node with the node of its band that has most links, if their classes differ."""
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
    hubs = open_bands.join(degree, "node").groupBy("band").agg(F.max(F.struct("degree", "node", "root")).alias("hub"))
    return _pairs(open_bands.join(hubs, "band").filter(F.col("root") != F.col("hub")["root"]).select(
        "node", F.col("hub")["node"].alias("other")))


def shingle_sets(sketched: DataFrame, used: DataFrame) -> DataFrame:
    """node and shingles of the nodes in ``used``."""
    # One row stands for all with the same shingles. The list of them grows with the corpus, so it is never broadcast.
    chosen = stored(sketched.filter("node is not null").groupBy("node").agg(F.min(F.struct(*ROW)).alias("row")).join(
        used, "node"), "near_dedup").select("node", "row.*").hint("merge")
    return stored(sketched.select("node", *ROW, "shingles").join(chosen, ["node", *ROW]).dropDuplicates(["node"]).select(
        "node", "shingles"), "near_dedup")


def verified_links(sketched: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose sets of shingles are similar enough."""
    pairs = stored(pairs, "near_dedup")
    sets = shingle_sets(sketched, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.filter(shared >= similarity * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def joining_pairs(sets: list[np.ndarray], root: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    """Numbers of similar sets, as few pairs as join all classes (``root``) that any similar pair joins."""
    size, root = np.array([len(x) for x in sets]), root.copy()
    start = np.cumsum(size) - size
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(len(values), bool)
    for i in range(len(sets) - 1):
        if (root[i + 1:] == root[i]).all():
            continue
        rest, mine = start[i + 1], flat[start[i]:start[i + 1]]
        held[mine] = True
        shared = np.add.reduceat(held[flat[rest:]], start[i + 1:] - rest, dtype="int64")
        held[mine] = False
        alike = (shared >= similarity * (size[i] + size[i + 1:] - shared)) & (root[i + 1:] != root[i])
        joined, first = np.unique(root[i + 1:][alike], return_index=True)
        yield from ((i, int(j)) for j in (np.flatnonzero(alike) + i + 1)[first])
        root[np.isin(root, joined)] = root[i]


def remaining_links(sketched: DataFrame, open_bands: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join all classes with a similar pair of nodes in one of the bands."""
    sized = stored(open_bands.join(shingle_sets(sketched, open_bands.select("node").distinct()), "node"), "near_dedup")
    parts = sized.groupBy("band").agg(F.ceil(F.greatest(
        F.count("*") / PART_NODES, F.sum(F.size("shingles")) / PART_SHINGLES)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: (x != F.col("part")) | (F.col("parts") == 1))
    met = sized.join(parts, "band").withColumn("part", part).withColumn("other", F.explode(others)).select(
        "band", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node", "root", "shingles")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        node = group["node"].to_numpy()
        pairs = joining_pairs(list(group["shingles"]), group["root"].to_numpy(), similarity)
        return pd.DataFrame([(node[i], node[j]) for i, j in pairs], columns=["a", "b"], dtype="int64")

    return met.groupBy("band", "low", "high").applyInPandas(compare, "a long, b long")


def near_classes(sketched: DataFrame, similarity: float) -> DataFrame:
    """(node, root) for every node that is linked to another."""
    banded = stored(sketched.filter("node is not null").select("node", F.explode("bands").alias("band")).distinct(),
                    "near_dedup")
    links = stored_alone("near_dedup", lambda: verified_links(sketched, candidate_pairs(banded), similarity))
    roots = stored_alone("components", connected_components, links)
    for more in (lambda bands: verified_links(sketched, pairs_with_hubs(bands, links), similarity),
                 lambda bands: remaining_links(sketched, bands, similarity)):
        open_bands = stored_alone("near_dedup", undecided, banded, roots)
        if open_bands.isEmpty():
            break
        found = stored_alone("near_dedup", more, open_bands).unionByName(
            roots.select(F.col("node").alias("a"), F.col("root").alias("b")))
        roots = stored_alone("components", connected_components, found)
    return roots


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: class_id (the class's smallest doc_id), class_size, and ``kept`` for one of each class."""
    ship_package(docs.sparkSession)
    kept_columns = f"{ROW[0]} long, {ROW[1]} long, doc_id long, node long, bands array<long>, shingles array<int>"
    sketched = stored(keyed(docs).mapInPandas(_sketch, kept_columns), "near_dedup")
    roots = stored_alone("near_dedup", near_classes, sketched, similarity)
    members = stored(sketched.select(*ROW, "doc_id", "node").join(roots, "node", "left").select(
        "doc_id", *ROW, F.coalesce("root", "node").alias("class"), F.monotonically_increasing_id().alias("place")),
        "near_dedup")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "place")
    classes = stored(members.filter("class is not null").groupBy("class").agg(
        F.count("*").alias("class_size"), F.min(first).alias("first")).filter("class_size > 1"), "near_dedup")
    return members.join(classes, "class", "left").select(
        "doc_id", *ROW, F.when(F.col("class_size").isNull(), F.col("doc_id")).otherwise(
            F.col("first")["doc_id"]).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce(F.col("place") == F.col("first")["place"], F.lit(True)).alias("kept"))
