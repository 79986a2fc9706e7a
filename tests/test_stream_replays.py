"""Streams survive a replayed micro-batch: no repeated model calls, exact counts."""

import datetime as dt
import os

from batchmind.sources.tables import FEEDBACK
from batchmind.streaming import jobs

T0 = dt.datetime(2025, 4, 1, 9, 0)


def delivery(fid, rev, text):
    return (fid, rev, "C1", "S1", text, "en", 5, T0, T0 + dt.timedelta(hours=rev))


def test_replayed_batch_reuses_its_replies(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / n) for n in ("landing", "replies", "checkpoint"))
    # Made-up deliveries landing in two files; item 1's second revision arrives later with a repeat.
    spark.createDataFrame([delivery(1, 1, "first"), delivery(2, 1, "other")], FEEDBACK).coalesce(1).write.parquet(
        os.path.join(source, "part_a"))
    calls = spark.sparkContext.accumulator(0)
    glob = os.path.join(source, "part_*")
    jobs.enrich_feedback_stream(spark, glob, table, checkpoint, calls=calls)
    assert calls.value == 2

    spark.createDataFrame([delivery(1, 2, "second"), delivery(1, 2, "second")], FEEDBACK).coalesce(1).write.parquet(
        os.path.join(source, "part_b"))
    jobs.enrich_feedback_stream(spark, glob, table, checkpoint, calls=calls)
    assert calls.value == 3

    drop_last_commit(checkpoint)
    jobs.enrich_feedback_stream(spark, glob, table, checkpoint, calls=calls)
    assert calls.value == 3

    got = {r.feedback_id: r.feedback_text for r in jobs.enriched_feedback(spark, table).collect()}
    assert got == {1: "second", 2: "other"}


def drop_last_commit(checkpoint):
    """Forget that the last micro-batch committed, as a crash just before its commit would."""
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_replayed_window_batch_keeps_daily_counts_exact(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / n) for n in ("landing", "counts", "checkpoint"))
    glob = os.path.join(source, "part_*")
    # Made-up deliveries over two days, one exact repeat, and a late revision for the first day.
    day2 = T0 + dt.timedelta(days=1)
    first = [delivery(1, 1, "a"), delivery(2, 1, "b"), (3, 1, "C2", "S1", "c", "en", 3, day2, day2)]
    second = [delivery(1, 2, "a2"), delivery(1, 2, "a2"), delivery(4, 1, "d")]
    spark.createDataFrame(first, FEEDBACK).coalesce(1).write.parquet(os.path.join(source, "part_a"))
    jobs.count_feedback_daily(spark, glob, table, checkpoint)
    spark.createDataFrame(second, FEEDBACK).coalesce(1).write.parquet(os.path.join(source, "part_b"))
    jobs.count_feedback_daily(spark, glob, table, checkpoint)
    drop_last_commit(checkpoint)
    jobs.count_feedback_daily(spark, glob, table, checkpoint)
    got = {(r.shop_code, str(r.day)): (r.n_rows, r.n_feedback) for r in jobs.daily_feedback_counts(spark, table).collect()}
    assert got == {("S1", "2025-04-01"): (4, 3), ("S1", "2025-04-02"): (1, 1)}
