"""Monthly digests against a plain loop over the same feedback."""

import datetime as dt
import hashlib
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from batchmind.plans.digests import shop_feedback_digests
from batchmind.sources.tables import FEEDBACK, read_table

BLANK = " \t\r\n　"


def plain_digests(rows, limit):
    newest, months = {}, defaultdict(list)
    for r in rows:
        rank = (r["revision"], r["received_at"])
        if r["feedback_id"] not in newest or rank > newest[r["feedback_id"]][0]:
            newest[r["feedback_id"]] = (rank, r)
    for _, r in newest.values():
        if r["feedback_text"] is not None and r["feedback_text"].strip(BLANK):
            month = r["submitted_at"].date().replace(day=1)
            months[r["shop_code"], month].append((r["submitted_at"], r["feedback_id"], r["feedback_text"]))
    out = set()
    for key, items in months.items():
        texts, n_calls = [t for _, _, t in sorted(items)], 0
        while n_calls == 0 or len(texts) > 1:
            parts = []
            for text in (t[i:i + limit] for t in texts for i in range(0, len(t), limit)):
                if parts and len(parts[-1]) + 1 + len(text) <= limit:
                    parts[-1] += "\n" + text
                else:
                    parts.append(text)
            n_calls += len(parts)
            texts = [hashlib.md5(f"Summarise: {p}".encode()).hexdigest()[:16] for p in parts]
        out.add((*key, len(items), n_calls, texts[0]))
    return out


@pytest.mark.parametrize("tables,limit", [("odd", 60), ("sf0001", 4000)])
def test_digests_match_a_plain_loop(spark, request, tables, limit):
    folder = request.getfixturevalue(tables)
    rows = pq.read_table(os.path.join(folder, "feedback.parquet")).to_pylist()
    out = shop_feedback_digests(spark, read_table(spark, folder, "feedback"), limit=limit)
    assert {tuple(r) for r in out.collect()} == plain_digests(rows, limit)


def test_no_feedback_gives_no_digest(spark):
    assert shop_feedback_digests(spark, spark.createDataFrame([], FEEDBACK)).count() == 0


def test_summaries_that_stay_long_are_an_error(spark):
    day = dt.datetime(2024, 5, 1, 12)
    rows = [(i, 1, "c", "s", "made-up text", "en", 3, day, day) for i in range(4)]
    with pytest.raises(RuntimeError, match="too long"):
        shop_feedback_digests(spark, spark.createDataFrame(rows, FEEDBACK), limit=12)
