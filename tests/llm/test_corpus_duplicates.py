"""Duplicate, line and passage operators against brute force on made-up documents."""

import random
import re
from collections import Counter, defaultdict

import pytest
from corpora import WORDS, documents, made_up_documents
from pyspark.sql import functions as F

from batchmind.llm import line_dedup, near_dedup, repeats
from batchmind.llm.components import connected_components
from batchmind.llm.exact_dedup import equal_text_groups
from batchmind.llm.line_dedup import drop_common_lines
from batchmind.llm.near_dedup import near_duplicates
from batchmind.llm.repeats import remove_repeats
from batchmind.llm.suffix_sort import common_prefixes, deep_shallow_order

SPACES = " \t\n\x0b\x0c\r"
ROWS = [(r[0], r[1] or "") for r in made_up_documents()]


def test_equal_texts(spark):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[re.sub(f"[{SPACES}]", "", text)].append((len(text), -doc_id if doc_id is not None else -2**63, doc_id))
    want = Counter((d, max(g)[2], len(g)) for g in groups.values() for _, _, d in g)
    got = equal_text_groups(documents(spark)).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def near_classes(rows):
    sets = []
    for _, text in rows:
        words = WORDS.findall(text)
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else None)
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                root[find(i)] = find(j)
    return Counter(find(i) for i in range(len(rows)))


def test_near_duplicates(spark):
    got = near_duplicates(documents(spark)).collect()
    sizes = near_classes(ROWS)
    assert len(got) == len(ROWS)
    assert sum(r.kept for r in got) == len(sizes)
    assert Counter(r.class_size for r in got if r.kept) == Counter(sizes.values())


def test_copies_that_are_close_to_their_original_only(spark):
    rng = random.Random(4)
    original = [f"w{rng.randrange(5_000)}" for _ in range(604)]
    rows = [(0, " ".join(original), None, None, None, None)]
    for i in range(1, 1_001):
        copy = list(original)
        for at in range(rng.randrange(60), 604, 61):
            copy[at] = f"new{i}"
        rows.append((i, " ".join(copy), None, None, None, None))
    rng.shuffle(rows)
    got = near_duplicates(documents(spark, rows)).collect()
    assert {(r.class_id, r.class_size) for r in got} == {(0, 1_001)}
    assert sum(r.kept for r in got) == 1


def test_every_pair_in_a_band_is_compared(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "PART_NODES", 4)
    # Node i is similar to node i + 20 only.
    sets = [[1_000 * (i % 20) + k for k in range(10)] for i in range(40)]
    sketched = spark.createDataFrame([(i, i, i, x) for i, x in enumerate(sets)],
                                     "_row_id long, _row_hash long, node long, shingles array<int>")
    bands = sketched.select(F.lit(7).alias("band"), "node", F.col("node").alias("root"))
    links = near_dedup.remaining_links(sketched, bands, 0.8).collect()
    assert {(min(r), max(r)) for r in links} == {(i, i + 20) for i in range(20)}


@pytest.mark.parametrize("common", [0, 10_000])
def test_common_lines(spark, monkeypatch, common):
    monkeypatch.setattr(line_dedup, "COMMON", common)

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACES))

    found = Counter(k for _, text in ROWS for k in {key(x) for x in text.split("\n")})
    want = Counter()
    for doc_id, text in ROWS:
        kept = [x for x in text.split("\n") if not key(x) or found[key(x)] < 10]
        want[doc_id, "\n".join(kept), len(text.split("\n")), len(text.split("\n")) - len(kept)] += 1
    got = drop_common_lines(documents(spark)).collect()
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got) == want
    assert sum(r.n_dropped for r in got) >= 11


@pytest.mark.parametrize("crowd", [0, 3, 20_000])
def test_repeated_passages(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    texts = [t.encode() for _, t in ROWS]
    found = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    want = Counter()
    for (doc_id, _), text in zip(ROWS, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if found[text[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        want[doc_id, bytes(x for x, g in zip(text, gone) if not g), sum(gone), len(re.findall(b"\1+", gone))] += 1
    got = remove_repeats(documents(spark)).collect()
    assert Counter((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in got) == want


@pytest.mark.parametrize("operator", [equal_text_groups, near_duplicates, drop_common_lines, remove_repeats])
def test_empty_table(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_suffix_order():
    rng = random.Random(2)
    for _ in range(200):
        base = bytes(rng.choices(b"ab", k=60))
        strings = [base[:rng.randint(0, 60)] + bytes(rng.choices(b"\0abc", k=rng.randint(0, 9))) for _ in range(30)]
        order = deep_shallow_order(strings)
        assert [strings[i] for i in order] == sorted(strings)
        shared = common_prefixes(strings, order, 70).tolist()
        for at in range(1, len(order)):
            a, b = strings[order[at - 1]], strings[order[at]]
            assert a[:shared[at]] == b[:shared[at]] and a[:shared[at] + 1] != b[:shared[at] + 1] or a == b
