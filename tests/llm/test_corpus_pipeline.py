"""Each stage of the corpus pipeline on made-up documents."""

import os
import random

import pytest
from corpora import documents, made_up_documents
from pyspark.sql import functions as F

import corpus_pipeline
from batchmind.llm.repeats import as_text
from batchmind.llm.rows import only_rows, stored, stored_alone
from batchmind.session import remove_run_dir, shared_dir


def as_documents(spark, rows):
    """Rows of (doc_id, text, lang, ...) with the columns of documents and one more."""
    return documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))


def prose(rng, letters, n=60):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def test_unreadable_texts_go(spark):
    rng = random.Random(1)
    alphabets = {"xx": "abcde", "yy": "uvwxyß"}
    rows = [(i, prose(rng, alphabets[lang]), lang if i % 10 else None, "s", None, None)
            for i, lang in enumerate(["xx", "yy"] * 150)]
    # Made up for this test: texts in no language, and short or null ones.
    rows += [(900, "123 !" * 50, "xx", "s", None, None), (901, None, "xx", "s", None, None), (902, "", None, "s", None, None),
             (903, prose(rng, "KLMNOPQR"), None, "s", None, None), (904, "mnop", None, "s", None, None)]
    docs = as_documents(spark, rows)
    kept = corpus_pipeline.readable(spark, docs, "")
    assert kept.columns == corpus_pipeline.COLUMNS
    got = {r.doc_id: r.lang for r in kept.collect()}
    assert set(got) == {*range(300), 904}
    assert all(got[i] == ["xx", "yy"][i % 2] for i in range(300))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.readable(spark, unlabelled, "").collect()} == {*range(300), 903, 904}


def test_copies_and_passages_go(spark):
    rng = random.Random(2)
    texts = [prose(rng, "abcdefgh") for _ in range(6)]
    passage = prose(rng, "klmnop", 80)
    near = texts[1].split(" ")
    near[30] = "changed"
    rows = [*enumerate(texts), (10, texts[0].replace(" ", "\n")), (11, " ".join(near)), (12, f"{texts[2]} {passage}"),
            (13, f"{texts[3]}é {passage}"), (14, None), (15, ""), (15, "")]
    docs = as_documents(spark, [(i, t, None, None, None, None) for i, t in rows])
    unique = corpus_pipeline.without_copies(spark, docs, "")
    assert sorted(r.doc_id for r in unique.collect()) == [0, 1, 2, 3, 4, 5, 11, 12, 13, 14]
    different = corpus_pipeline.without_near_copies(spark, unique, "")
    assert sorted(r.doc_id for r in different.collect()) == [0, 1, 2, 3, 4, 5, 12, 13, 14]
    whole = {r.doc_id: r for r in corpus_pipeline.without_repeated_passages(spark, different, "").collect()}
    assert len(whole) == 9 and passage[:200] not in whole[12].text + whole[13].text
    assert whole[4].text == texts[4] and whole[14].text == "" and whole[4].n_chars == len(texts[4])
    packed = corpus_pipeline.packed(spark, docs, "").collect()
    assert {r.doc_id for r in packed} == {i for i, _ in rows}


def test_one_of_the_rows_that_repeat_is_kept(spark):
    docs = documents(spark)
    keys = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("_row_id"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("_row_hash"))
    got = only_rows(docs, keys).collect()
    assert len(got) == len({(r[0], r[1] or "") for r in made_up_documents()})


def test_cut_characters_leave_no_trace():
    assert as_text("é".encode()[1:] + b"ab" + "日".encode()[:2]) == "ab" and as_text(b"") == ""


def test_each_text_is_classified_once(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(corpus_pipeline, "stored", lambda df, job: plans.append(df) or df)
    rows = [(i, "abc" * 9, "xx", None, None, None) for i in range(40)]
    corpus_pipeline.readable(spark, as_documents(spark, rows), "")
    assert len(plans) == 1 and plans[0].filter("found.score > 0")._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def tables(spark):
    return {d for d, _, names in os.walk(shared_dir(spark)) if "_SUCCESS" in names}


def test_stages_leave_no_table_but_their_result(spark, tmp_path):
    docs = as_documents(spark, made_up_documents()).select(corpus_pipeline.COLUMNS)
    for stage in (corpus_pipeline.without_copies, corpus_pipeline.without_near_copies, corpus_pipeline.without_repeated_passages):
        before = tables(spark)
        left = stage(spark, docs, "")
        assert len(tables(spark) - before) == 1
        assert left.count() > 0
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    before = tables(spark)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert len(tables(spark) - before) == 1 and packed.count() > 0


def test_tables_of_a_failed_step_go_and_no_others(spark, tmp_path):
    before = tables(spark)
    kept = stored(spark.range(3), "kept")

    def fail():
        stored(spark.range(3), "step")
        raise ValueError

    with pytest.raises(ValueError):
        stored_alone("step", fail)
    assert len(tables(spark) - before) == 1 and kept.count() == 3
    with pytest.raises(KeyError):
        remove_run_dir(spark, str(tmp_path))
    assert tmp_path.exists()


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_an_empty_table(spark, name, stage):
    assert stage(spark, as_documents(spark, []), "").collect() == []
