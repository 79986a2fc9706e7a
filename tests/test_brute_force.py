"""Jobs without a SQL statement, checked against plain pandas versions at sf0.01.

Each expected result is computed here from the definitions, row by row, with
no code from the library.
"""

import hashlib
import json
import math
import os

import numpy as np
import pandas as pd
import pytest

from batchmind.plans import detections, feedback_reports, feedback_text, products

LABELS = ("positive", "negative", "neutral")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    """The sf0.01 tables, and the small tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def expected_reply(prompt):
    h = int(hashlib.md5(prompt.encode("utf-8")).hexdigest()[:4], 16)
    if h % 17 == 0:
        return None
    return {"sentiment": LABELS[h % 3], "summary": prompt[-40:]}


def newest(fb):
    fb = fb.sort_values(["feedback_id", "revision", "received_at"])
    return fb.groupby("feedback_id", as_index=False).tail(1)


def test_llm_query_against_row_by_row_replies(spark, tables):
    got = feedback_text.llm_query_job(spark, tables).toPandas()
    fb = table(tables, "feedback")
    assert len(got) == len(fb)
    for text, reply in zip(fb.sort_values(["feedback_id", "revision"]).feedback_text,
                           got.sort_values(["feedback_id", "revision"]).reply):
        if text is None:
            assert reply is None
            continue
        want = expected_reply("Classify: " + text)
        assert (reply == "no answer") if want is None else (json.loads(reply) == want)


def test_retry_until_parsed_against_rounds(spark, tables):
    got = feedback_text.llm_retry_until_parsed_job(spark, tables).toPandas().set_index("feedback_id")
    cur = newest(table(tables, "feedback"))
    cur = cur[cur.feedback_text.notna()]
    assert len(got) == len(cur) and got.index.is_unique
    for fid, text in zip(cur.feedback_id, cur.feedback_text):
        for r in (1, 2, 3):
            want = expected_reply(f"Classify: {text} #{r}")
            if want is not None:
                break
        row = got.loc[fid]
        assert row.rounds == r
        assert (row.sentiment, row.summary) == ((None, None) if want is None else (want["sentiment"], want["summary"]))


def unpack(body, status):
    """(ok, boxes, confidence) of a response, from the definition."""
    if status != 200 or body is None:
        return False, [], []
    try:
        doc = json.loads(body)
    except ValueError:
        return False, [], []
    preds = doc.get("predictions") if isinstance(doc, dict) else None
    if not isinstance(preds, list) or not preds or not isinstance(preds[0], dict):
        return False, [], []
    boxes, conf = preds[0].get("boxes"), preds[0].get("confidence")
    if not isinstance(boxes, list) or not isinstance(conf, list):
        return False, [], []
    return True, boxes, conf


def test_endpoint_error_rate_against_json_module(spark, tables):
    log = table(tables, "endpoint_log")
    u = [unpack(b, s) for b, s in zip(log.response_json, log.status_code)]
    log["ok"] = [x[0] for x in u]
    log["empty"] = [x[0] and len(x[1]) == 0 for x in u]
    log["day"] = log.sent_at.dt.date
    log["http_error"] = log.status_code != 200
    log["unusable"] = (log.status_code == 200) & ~log.ok
    want = log.groupby(["endpoint_name", "day"]).agg(
        n_requests=("ok", "size"), n_http_error=("http_error", "sum"), n_unusable=("unusable", "sum"),
        n_empty=("empty", "sum")).reset_index()
    got = detections.endpoint_error_rate_daily_job(spark, tables).toPandas()
    m = want.merge(got, on=["endpoint_name", "day"], suffixes=("", "_got"))
    assert len(m) == len(want) == len(got)
    for c in ("n_requests", "n_http_error", "n_unusable", "n_empty"):
        assert (m[c] == m[f"{c}_got"]).all(), c
    rate = (m.n_http_error + m.n_unusable) / m.n_requests
    assert np.allclose(rate, m.error_rate)


def test_response_unpack_against_json_module(spark, tables):
    log = table(tables, "endpoint_log").set_index("request_id")
    got = detections.response_unpack_job(spark, tables).toPandas().set_index("request_id")
    assert len(got) == len(log)
    for rid, row in got.iterrows():
        ok, boxes, conf = unpack(log.at[rid, "response_json"], log.at[rid, "status_code"])
        assert row.ok == ok, rid
        same = [[float(v) for v in b] for b in boxes] == [list(b) for b in row.boxes] or any(
            any(isinstance(v, float) and math.isnan(v) for v in b) for b in boxes)
        assert same and [float(c) for c in conf] == list(row.confidence), rid


def test_endpoint_vs_local_agreement_against_pandas(spark, tables):
    log = table(tables, "endpoint_log").sort_values(["image_id", "sent_at", "request_id"]).groupby("image_id").tail(1)
    got = detections.endpoint_vs_local_agreement_job(spark, tables).toPandas().set_index("image_id")
    latest = detections.detections_latest_per_image_job(spark, tables).toPandas().set_index("image_id")
    want = {}
    for _, r in log.iterrows():
        if r.image_id not in latest.index:
            continue
        ok, _, conf = unpack(r.response_json, r.status_code)
        t = r.conf_threshold
        n_remote = sum(1 for c in conf if c is not None and not (isinstance(c, float) and math.isnan(c)) and c > t)
        loc = latest.loc[r.image_id]
        boxes = [] if loc.boxes is None else list(loc.boxes)
        scores = [] if loc.confidence is None else list(loc.confidence)
        n_local = sum(1 for i in range(len(boxes))
                      if i < len(scores) and scores[i] is not None and not math.isnan(scores[i]) and scores[i] > t)
        want[r.image_id] = (ok, n_remote, n_local, n_remote - n_local)
    assert set(want) == set(got.index)
    for k, v in want.items():
        row = got.loc[k]
        assert (bool(row.remote_ok), row.n_remote, row.n_local, row["diff"]) == v, k


@pytest.mark.parametrize("job,table_name,status,when,size_col,n_col", [
    (feedback_reports.llm_latency_percentiles_job, "llm_calls", "ok", "day", "latency_ms", "n_calls"),
    (detections.endpoint_latency_percentiles_job, "endpoint_log", None, "week", "elapsed_ms", "n_requests"),
])
def test_latency_percentiles_within_rank_error(spark, tables, job, table_name, status, when, size_col, n_col):
    t = table(tables, table_name)
    ts = t.requested_at if table_name == "llm_calls" else t.sent_at
    if status:
        keep = t.status == status
        t, ts = t[keep], ts[keep]
    period = ts.dt.normalize() if when == "day" else (ts.dt.normalize() - pd.to_timedelta(ts.dt.weekday, unit="D"))
    t = t.assign(period=period.dt.date)
    got = job(spark, tables).toPandas().set_index(["endpoint_name", when])
    groups = t.groupby(["endpoint_name", "period"])
    assert len(got) == len(groups)
    for (ep, p), g in groups:
        vals = np.sort(g[size_col].to_numpy())
        n = len(vals)
        row = got.loc[(ep, p)]
        assert row[n_col] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms")):
            exact = math.ceil(q * n)
            ranks = np.nonzero(vals == row[col])[0] + 1
            assert len(ranks) and min(abs(r - exact) for r in ranks) <= slack, (ep, p, q)


def test_distinct_customers_within_error(spark, tables):
    fb = table(tables, "feedback")
    fb["month"] = fb.submitted_at.dt.to_period("M").dt.start_time.dt.date
    exact = fb.groupby(["shop_code", "month"]).agg(n_rows=("customer_id", "size"), n_exact=("customer_id", "nunique"))
    got = feedback_reports.distinct_customers_approx_job(spark, tables).toPandas().set_index(["shop_code", "month"])
    m = exact.join(got, rsuffix="_got", how="outer")
    assert not m.isna().any().any()
    assert (m.n_rows == m.n_rows_got).all() and (m.n_customers <= m.n_rows).all()
    close = (m.n_customers - m.n_exact).abs() <= 0.05 * m.n_exact
    assert close.mean() >= 0.95


def test_product_master_survives_the_csv_round_trip(spark, tables):
    got = products.product_master_load_job(spark, tables).toPandas().sort_values("entry_id").reset_index(drop=True)
    want = table(tables, "product_master").sort_values("entry_id").reset_index(drop=True)
    want = want.assign(jan_code=want.jan_code.replace("", None), name=want.name.replace("", None))
    assert got.entry_id.tolist() == want.entry_id.tolist()
    for c in ("jan_code", "name"):
        assert [None if pd.isna(v) else v for v in got[c]] == [None if pd.isna(v) else v for v in want[c]], c
