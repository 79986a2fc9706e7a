"""Tokens, languages, quality, chat formatting and packing on made-up texts."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpora import WORDS, documents, made_up_documents
from pyspark.sql import functions as F

from batchmind.llm import balanced_packing, bpe, chat_format, language, packing, quality, queries, remembered, text_ids, token_counts

ROWS = [(r[0], r[1] or "") for r in made_up_documents()]
TRICKY = ["ΑΣ ΟΔΟΣ", "İstanbul don't", "<|endoftext|>a b<|END", "á ́x", "日本語😀 ４５", "a  b \n c", "▁a ▁", " ", "~ a~b"]


def test_bpe_matches_the_library_and_decodes(spark):
    from tokenizers import Tokenizer

    path = bpe.tokenizer_path("word_bpe_49k.json")
    library, codec = Tokenizer.from_file(path), bpe.BpeColumns(spark, path)
    docs = documents(spark, [(i, t, None, None, None, None) for i, t in enumerate([*TRICKY, *(t for _, t in ROWS)])])
    for r in docs.select("text", codec.encode("text").alias("ids")).withColumn("back", codec.decode("ids")).collect():
        ids = library.encode(r.text, add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.back == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("most_bytes", [30_000, 48 << 20])
def test_packed_ids_match_the_library(monkeypatch, name, most_bytes):
    from tokenizers import Tokenizer

    monkeypatch.setattr(text_ids, "MOST_BYTES", most_bytes)
    path = bpe.tokenizer_path(name)
    library, ids = Tokenizer.from_file(path), text_ids.TextIds(open(path, "rb").read())
    rng = random.Random(6)
    parts = [*TRICKY, "Hello", "hello", "HELLO,", "don't", "'s", "we'll", " ", "  ", "   ", "\n", "\n\n", "\t", "\r\n", "\xa0", "\u3000",
             "123", "x=1;", "é", "e\u0301", "Σ", "ΑΣ", "\x00", "😀", "日本語の文", "~", "<|startoftext|>", "<s>", "\u200b", "İ", "ǅ"]
    texts = [*parts, *(t for _, t in ROWS), " " * 3_000 + "a" + " \n" * 2_000,
             *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4_000))]
    for text in texts:
        assert np.frombuffer(ids.of(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text[:80]
        assert ids.known_bytes <= most_bytes and all(len(p) <= remembered.LONGEST for p in ids.known)


def test_remembered_pieces_have_a_limit(monkeypatch):
    monkeypatch.setattr(remembered, "MOST_BYTES", 5_000)
    known = remembered.Remembered(len)
    for i in range(1_000):
        assert known[f"piece {i}"] == len(f"piece {i}") and known["日" * 500] == 500
        assert known.bytes <= 5_000 and "日" * 500 not in known


def test_token_counts_match_the_library(spark):
    import sentencepiece

    path = bpe.tokenizer_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = documents(spark, [(i, t, None, None, None, None) for i, t in enumerate([None, *TRICKY, *(t for _, t in ROWS)])])
    for r in docs.select("text", token_counts.count_tokens(docs, path).alias("n")).collect():
        assert r.n == len(library.encode(r.text or ""))


def test_languages_are_learnt(spark):
    rng = random.Random(3)
    kinds = {"xx": "abc dé", "yy": "uvw ß"}  # two made-up languages with letters of their own
    rows = [(i, "".join(rng.choices(letters, k=80)), lang, None, None, None)
            for i, (lang, letters) in enumerate(list(kinds.items()) * 60)]
    docs = documents(spark, [*rows, (900, None, "xx", None, None, None), (901, "123 !", None, None, None, None)])
    model = language.train_language_model(docs, F.col("doc_id") % 4 != 2)
    got = {r.doc_id: r.p for r in docs.select("doc_id", language.identify_language(docs, model).alias("p")).collect()}
    assert all(got[i]["lang_pred"] == lang and got[i]["score"] > 0.5 for i, _, lang, *_ in rows)
    assert got[900] == got[901] == ("und", 0.0)
    nothing = documents(spark, [(1, "abc", None, None, None, None)])
    assert language.train_language_model(nothing) is None
    assert nothing.select(language.identify_language(nothing, None)["lang_pred"]).first()[0] == "und"


def test_kernel_is_the_cosine_of_shared_ngrams():
    texts = ["Eins, zwei!", "zwei eins", "uno dos", "x", "日本"]

    def grams(text):
        plain = [b + 32 if 65 <= b < 91 else b if b > 127 or chr(b).isalpha() else 32 for b in text.encode()]
        return {tuple(plain[i:i + n]) for n in (1, 2, 3) for i in range(len(plain) - n + 1)}

    found = language.presence([t.encode() for t in texts])
    want = [[len(grams(a) & grams(b)) / (len(grams(a)) * len(grams(b))) ** 0.5 for b in texts] for a in texts]
    assert np.allclose(found @ found.T, want, atol=0.05)  # n-grams may share a bucket


def test_held_out_labels_are_never_learnt(spark, tmp_path):
    rows = [(i, random.Random(i).choice(["abc def ", "uvw xyz "]) * 9, "en", None, None, None) for i in range(80)]
    rows = [(i, t, "secret" if zlib.crc32(str(i).encode()) % 4 == 2 else "en" if t < "b" else "fr", *rest) for i, t, _, *rest in rows]
    documents(spark, rows).withColumn("n_chars", F.lit(1).cast("long")).write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.document_languages(spark, str(tmp_path)).collect()
    labels = {i: lang for i, _, lang, *_ in rows}
    assert {r.doc_id for r in got if r.held_out} == {i for i, lang in labels.items() if lang == "secret"}
    assert {r.lang_pred for r in got} == {"en", "fr"}
    assert all(r.held_out or r.lang_pred == labels[r.doc_id] for r in got)


def test_null_and_repeated_ids_do_not_crowd_the_sample(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(language.KernelClassifier, "fit", lambda texts, langs: sizes.append((len(texts), len(set(texts)))))
    rows = [(None if i % 2 else 7, f"text {'abcdefghij'[i % 10]} {i}", "en", None, None, None) for i in range(6_000)]
    language.train_language_model(documents(spark, [*rows, *rows[:2_000]]))
    language.train_language_model(documents(spark, [rows[0]] * 3_000))
    assert 200 < sizes[0][0] < 600 and sizes[0][0] == sizes[0][1] and all(n <= 1 for n, _ in sizes[1:])


def test_quality_counts_match_brute_force(spark):
    want = Counter()
    for doc_id, text in ROWS:
        words = WORDS.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        want[doc_id, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated),
             len(words) < 10 or 100 * len(repeated) > 20 * len(words)] += 1
    got = quality.judge_quality(documents(spark)).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got) == want
    assert not any(r.kept and r.base_failed for r in got)
    assert quality.judge_quality(documents(spark, [])).collect() == []


def test_junk_does_not_set_the_limits(spark):
    # Made-up texts, some spoilt with symbols for this test: a seventh of source a, and all of b and c.
    texts = [(i, " ".join(f"w{i}x{k}" for k in range(30)), "a") for i in range(60)]
    texts += [(100 + i, " ".join(f"#$%&{i}x{k}" for k in range(30)), "a" if i < 10 else "b") for i in range(14)]
    texts.append((200, " ".join(f"|<>{k}" for k in range(30)), "c"))
    got = quality.judge_quality(documents(spark, [(i, t, "en", source, None, None) for i, t, source in texts])).collect()
    assert {r.doc_id for r in got if r.kept} == set(range(60))
    assert not any(r.base_failed for r in got)


def test_chats_read_back(spark):
    # Made-up turns that hold the format's own control strings, escaped and not.
    turns = [(1, 0, "user", "a</s>"), (1, 1, "user", "<\\s> <s/>"), (1, 2, "assistant", "x<\\\\/s>"),
             (1, 3, "assistant", "\n"), (1, 3, "assistant", "\n"), (2, 0, None, None), (3, 5, "assistant", "<s>user<s/>")]
    made = chat_format.format_conversations(spark.createDataFrame(
        turns, "conv_id long, turn int, role string, text string"))
    got = {r.conv_id: r for r in made.select("conv_id", chat_format.read_turns("formatted").alias("turns"),
                                              chat_format.learned_text("segments").alias("learned")).collect()}
    by_chat = defaultdict(list)
    for chat, _, role, text in turns:
        by_chat[chat].append((role or "", text or ""))
    assert {c: [tuple(t) for t in r.turns] for c, r in got.items()} == by_chat
    assert {c: r.learned for c, r in got.items()} == {1: "x<\\\\/s>\n\n", 2: "", 3: "<s>user<s/>"}


def test_packing_is_whole_and_dense(spark):
    docs = documents(spark).repartition(5)
    pieces = packing.token_pieces(docs, bpe.tokenizer_path("word_bpe_49k.json"))
    got = packing.pack_sequences(pieces).collect()
    assert Counter((r.doc_id, r.piece, r.length) for r in got) == Counter(
        (r.doc_id, r.piece, r.length) for r in pieces.collect())
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1].tolist()] and ends[-1] <= 2048
    assert len(sequences) <= sum(r.length for r in got) // 2048 + 2
    assert packing.pack_sequences(packing.token_pieces(documents(spark, []), bpe.tokenizer_path(
        "word_bpe_49k.json"))).collect() == []


def test_balanced_packing_is_whole_and_even(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(balanced_packing, "LOT_TOKENS", 9_000)
    path = bpe.tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = balanced_packing.pack_balanced(documents(spark).repartition(3), path).collect()
    texts = {text: np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4") for _, text in ROWS}
    # Each text's ids are cut into pieces without a gap; rows with one doc_id are told apart by their length.
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id, r.doc_tokens].append((r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id, r.sequence_tokens].append((r.offset, r.length))
    found = Counter((doc_id, len(texts[text])) for doc_id, text in ROWS)
    assert {k: sum(length for _, length, _ in v) for k, v in pieces.items()} == {k: k[1] * n for k, n in found.items()}
    for doc_id, text in ROWS:
        if found[doc_id, len(texts[text])] == 1:
            for start, length, crc in pieces[doc_id, len(texts[text])]:
                assert zlib.crc32(texts[text][start:start + length].tobytes()) == crc
    for (_, size), parts in sequences.items():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1].tolist()] and ends[-1] == size
        assert size == 2048 or size < 2048 and size & (size - 1) == 0
    assert balanced_packing.pack_balanced(documents(spark, []), path).collect() == []


def test_the_cheapest_sequence_comes_first():
    placed, left = balanced_packing.balance([(0, 0, 6), (1, 0, 5), (2, 0, 3), (3, 0, 2), (4, 0, 1)], [8, 8])
    assert {(text, s) for text, *_, s, _ in placed} == {(0, 0), (1, 1), (2, 1), (3, 0)} and left == [(4, 0, 1)]
