"""Collocations and spelling variants against brute force on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest
from corpora import documents, made_up_documents

from batchmind.llm import phrases, spelling

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def made_up_prose(seed=1):
    """Texts of few words, with some phrases that always stand together, in two languages and without one."""
    rng = random.Random(seed)
    rows = []
    for i in range(160):
        words = ["a", "a", "a", "a", "the", "the", "of", "À", "x\0y", *(f"w{k}" for k in range(25))]
        parts = [rng.choice([*words, "New  York", "kick the\tbucket", "one two three four five six", "of the"])
                 for _ in range(rng.randrange(90))]
        rows.append((i, "".join(p + rng.choice([" ", " ", " ", "  ", ", ", "\n", ".", "\t"]) for p in parts),
                     ["en", "en", "en", "fr", None][i % 5], None, None, None))
    return [*rows, (None, None, "en", None, None, None), (3, "", None, None, None, None), rows[0], rows[0]]


def expected_phrases(rows, best, min_count):
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + m]) for m in range(1, 6) for i in range(len(words) - m + 1))
    found = []
    for lang, f in counts.items():
        n, scored = sizes[lang], []
        frequent = [p for p, a in f.items() if a >= min_count and len(p) > 1]
        inside = {q[i:j] for q in frequent for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and f[q] >= f[q[i:j]]}
        for p in set(frequent) - inside:
            score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, x, y, n, -s) for i, (s, a, p, x, y) in enumerate(sorted(scored)[:best], 1)]
    return found


@pytest.mark.parametrize("bounds", [phrases.BOUNDS, (60_000, 20_000, 5_000, 1_000)])
@pytest.mark.parametrize("best", [7, 2_000])
def test_collocations(spark, monkeypatch, bounds, best):
    monkeypatch.setattr(phrases, "BOUNDS", bounds)
    rows = made_up_prose()
    got = phrases.collocations(documents(spark, rows), best=best, min_count=8).collect()
    want = expected_phrases(rows, best, 8)
    assert len({r[0] for r in want}) == 3 and len(want) > 15
    assert sorted(map(tuple, got)) == sorted(want)


def test_collocations_of_nothing(spark):
    assert phrases.collocations(documents(spark, [])).collect() == []
    assert phrases.collocations(documents(spark), min_count=10_000).collect() == []


def expected_spellings(n):
    def near(a, b):
        if len(a) < len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))

    form, links = {}, {w: [v for v in n if near(w, v)] for w in n}
    for w, others in links.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        if best and n[best] >= 10 * n[w]:
            form[w] = best
    rows = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n[w], len(links[w]), n.get(form.get(w))))
    return rows


def test_spelling_variants(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COMPARED", 50)
    monkeypatch.setattr(spelling, "CELLS", 500)
    rng, n = random.Random(2), {"a" * 7: 3, "a" * 8: 40, "a" * 9: 500, "b" * 70: 2, "b" * 71: 30, "c" + "b" * 70: 31}
    for _ in range(60):
        word = "".join(rng.choices("abÿ", k=rng.choice([7, 8, 12, 40])))
        for times in (1_000, 90, 8, 2, 2, 2):
            n[word] = times + rng.randrange(4)
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "ÿ", "ab"]) + word[at + rng.randrange(2):]
            if len(word) < 7:
                break
    got = spelling.spelling_variants(spark.createDataFrame(list(n.items()), "word string, n long")).collect()
    want = expected_spellings(n)
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert any(root not in (word, form) for word, form, root, *_ in want)
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_are_counted(spark):
    rows = [*made_up_documents(), (77, "Éclairage×x ÉCLAIRAGE straßenbahn日本語Bahnhof Äbcdefg 1234567 abcdefgh" * 9, *[None] * 4)]
    want = Counter(w.translate(LOWER) for _, text, *_ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    got = {r.word: r.n for r in spelling.count_words(documents(spark, rows)).collect()}
    assert got == {w: n for w, n in want.items() if n >= 2 and len(w) >= 7}
    assert spelling.count_words(documents(spark, [])).collect() == []
