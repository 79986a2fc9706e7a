"""Small made-up documents with awkward rows, for the tests of corpus operators."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_tokens string, part int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents(seed: int = 5) -> list[tuple]:
    """Random prose with copies, near copies, shared passages, repeated rows, null and empty texts, and a long text.

    The last two columns are there to clash with names that operators use themselves.
    """
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(900)]

    def prose(n: int) -> str:
        return "".join(w + rng.choice("    \n") for w in rng.choices(words, k=n)).strip()

    texts = [prose(rng.randint(12, 160)) for _ in range(40)]
    passage = prose(70)
    texts += [f"{prose(30)}\n{passage}\n{prose(25)}" for _ in range(6)]
    for i in range(12):
        near = texts[3].split(" ")
        near[rng.randrange(len(near))] = f"new{i}"
        texts.append(" ".join(near))
    texts += [texts[1], texts[1].replace(" ", "  "), texts[1].upper(), "Common line\n" + texts[2], "a", "a b c", "...",
              "x" * 700, "x" * 450, "one two " * 300, prose(6_000), " \t\n", "", None, None, "𝒳é" * 120]
    texts += ["  common LINE \n" + prose(8) for _ in range(10)]
    rows = [(i, t, rng.choice(["en", "fr", None]), rng.choice(["a", "b", None]), "clash", 1) for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[5], (None, texts[4], "en", "a", "clash", 1), (None, None, None, None, None, None)]


def documents(spark, rows=None):
    return spark.createDataFrame(made_up_documents() if rows is None else rows, SCHEMA)
