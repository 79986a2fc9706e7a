"""Feedback ingestion, upserts and incremental enrichment on made-up deliveries."""

import datetime as dt

from pyspark.sql import functions as F

from batchmind.plans import feedback_reports as fr
from batchmind.plans import feedback_text as ft
from batchmind.sources.tables import FEEDBACK

T0 = dt.datetime(2025, 3, 1, 12, 0)
DAY = dt.timedelta(days=1)


def delivery(fid, rev, text, submitted=T0, received=T0 + dt.timedelta(hours=1), customer="C1"):
    return (fid, rev, customer, "S1", text, "en", 4, submitted, received)


def test_ingest_quarantines_blank_and_undated_rows_and_flags_lateness(spark, tmp_path):
    # Made-up deliveries: blank texts, a missing arrival time, an exact repeat, lateness at the 24-hour edge.
    rows = [
        delivery(1, 1, "fine"), delivery(1, 1, "fine"),
        delivery(2, 1, "　\t "), delivery(3, 1, None), delivery(4, 1, "ok", received=None),
        delivery(5, 1, "edge", received=T0 + DAY), delivery(6, 1, "late", received=T0 + DAY + dt.timedelta(microseconds=1)),
        delivery(7, 1, "no submit time", submitted=None),
    ]
    clean = fr.ingest_feedback(spark, spark.createDataFrame(rows, FEEDBACK), str(tmp_path / "fb"))
    got = {r.feedback_id: r.is_late for r in clean.collect()}
    assert got == {1: False, 5: False, 6: True, 7: False}
    q = spark.read.parquet(str(tmp_path / "fb")).filter(F.col("part") == "quarantine")
    assert {r.feedback_id: r.reason for r in q.collect()} == {2: "empty_text", 3: "empty_text", 4: "no_received_at"}


def test_upserts_are_idempotent_and_order_free(spark, tmp_path):
    a = [delivery(1, 2, "second", received=T0 + 2 * DAY), delivery(2, 1, "only")]
    b = [delivery(1, 1, "first, delivered late", received=T0 + 5 * DAY), delivery(1, 2, "second", received=T0 + 2 * DAY)]

    def run(target, *batches):
        for batch in batches:
            out = fr.upsert_latest(spark, spark.createDataFrame(batch, FEEDBACK), target)
        return sorted((r.feedback_id, r.revision, r.feedback_text) for r in out.collect())

    want = [(1, 2, "second"), (2, 1, "only")]
    assert run(str(tmp_path / "ab"), a, b) == want
    assert run(str(tmp_path / "ba"), b, a) == want
    assert run(str(tmp_path / "aab"), a, a, b) == want
    assert sorted((r.feedback_id, r.revision) for r in fr.read_current(spark, str(tmp_path / "ab")).collect()) == [(1, 2), (2, 1)]


def test_incremental_runs_call_only_for_new_revisions_and_reruns_call_nothing(spark, tmp_path):
    target = str(tmp_path / "enriched")
    calls = spark.sparkContext.accumulator(0)
    first = [delivery(1, 1, "good"), delivery(2, 1, "bad"), delivery(3, 1, None)]
    second = [delivery(1, 1, "good"), delivery(2, 2, "worse", received=T0 + DAY), delivery(4, 1, "new")]
    ft.analyse_new_feedback(spark, spark.createDataFrame(first, FEEDBACK), target, "r1", calls=calls)
    assert calls.value == 2
    out = ft.analyse_new_feedback(spark, spark.createDataFrame(second, FEEDBACK), target, "r2", calls=calls)
    assert calls.value == 4
    ft.analyse_new_feedback(spark, spark.createDataFrame(second, FEEDBACK), target, "r2", calls=calls)
    assert calls.value == 4
    got = {r.feedback_id: r.feedback_text for r in ft.enriched_view(out).collect()}
    assert got == {1: "good", 2: "worse", 3: None, 4: "new"}


def test_incremental_rerun_after_a_crash_reuses_committed_replies(spark, tmp_path):
    import os

    from batchmind import storage

    target = str(tmp_path / "enriched")
    calls = spark.sparkContext.accumulator(0)
    first = [delivery(1, 1, "good"), delivery(2, 1, "bad")]
    second = [delivery(2, 2, "worse", received=T0 + DAY), delivery(3, 1, "new")]
    ft.analyse_new_feedback(spark, spark.createDataFrame(first, FEEDBACK), target, "r1", calls=calls)
    ft.analyse_new_feedback(spark, spark.createDataFrame(second, FEEDBACK), target, "r2", calls=calls)
    assert calls.value == 4
    # Undo what commits run r2 after its replies were written: its version and its run marker.
    version = storage.current_version(spark, target)
    os.remove(os.path.join(version, "_SUCCESS"))
    os.remove(os.path.join(target, "_runs", "r2.done"))
    out = ft.analyse_new_feedback(spark, spark.createDataFrame(second, FEEDBACK), target, "r2", calls=calls)
    assert calls.value == 4
    assert {r.feedback_id: r.feedback_text for r in ft.enriched_view(out).collect()} == {1: "good", 2: "worse", 3: "new"}
    # The first run is repeated last: its older revision of item 2 must not come back.
    os.remove(os.path.join(target, "_runs", "r1.done"))
    out = ft.analyse_new_feedback(spark, spark.createDataFrame(first, FEEDBACK), target, "r1", calls=calls)
    assert {r.feedback_id: r.feedback_text for r in ft.enriched_view(out).collect()} == {1: "good", 2: "worse", 3: "new"}
