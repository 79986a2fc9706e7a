"""Hosted-model jobs without a host, endpoint envelopes, and versioned tables."""

import base64
import json
import os

import pandas as pd
from pyspark.sql import functions as F

from batchmind import storage
from batchmind.functions.envelopes import encode_request, unpack_response
from batchmind.plans import live
from batchmind.sources.tables import read_table


def test_live_feedback_job_without_host_makes_no_call(spark, sf0001):
    spark.conf.unset(live.SERVING_URL_CONF)
    out = live.llm_query_live_job(spark, sf0001)
    fb = read_table(spark, sf0001, "feedback")
    assert out.count() == fb.select("feedback_id").distinct().count()
    assert out.filter("reply IS NOT NULL").count() == 0
    with_text = out.filter("prompt IS NOT NULL")
    assert with_text.count() > 0
    assert with_text.filter(F.col("error") != live.NOT_CONFIGURED).count() == 0
    assert out.filter("prompt IS NULL AND error IS NOT NULL").count() == 0


def test_live_detection_job_without_host_gives_empty_lists(spark, sf0001):
    spark.conf.unset(live.SERVING_URL_CONF)
    out = live.detect_objects_live_job(spark, sf0001)
    rows = out.collect()
    assert len(rows) == read_table(spark, sf0001, "receipt_images").count()
    assert all(r.boxes == [] and r.confidence == [] for r in rows)
    assert {r.error for r in rows} == {live.NOT_CONFIGURED, "no_bytes"}
    assert all(0 <= r.threshold for r in rows)


def test_live_replies_ask_for_every_prompt(spark):
    # In-process stand-ins for a hosted model, made up for the test.
    class DeadHost:
        def create(self):
            return self

        def chat(self, requests):
            raise ConnectionError("host down")

    class PickyHost(DeadHost):
        def chat(self, requests):
            if not requests[0]["messages"][0]["content"].startswith("text 3"):
                raise ValueError("rejected")
            return ["ok"]

    class EchoHost:
        def create(self):
            return self

        def chat(self, requests):
            r = requests[0]
            return [json.dumps({"model": r["model"], "max_tokens": r["max_tokens"], "text": r["messages"][0]["content"]})]

    prompts = [(i, None if i == 3 else f"text {i}") for i in range(40)]
    df = spark.createDataFrame(prompts, "k int, prompt string").repartition(1).sortWithinPartitions("k")
    args = (F.lit("chat-x"), F.col("prompt"), F.lit(64))
    dead = {r.k: r.r for r in df.select("k", live.live_reply_column(DeadHost())(*args).alias("r")).collect()}
    assert [dead[k].error for k in range(40)] == [None if k == 3 else "call_failed" for k in range(40)]
    picky = {r.k: r.r for r in df.select("k", live.live_reply_column(PickyHost())(*args).alias("r")).collect()}
    assert [k for k in range(40) if picky[k].reply] == list(range(30, 40))
    ok = {r.k: r.r for r in df.select("k", live.live_reply_column(EchoHost())(*args).alias("r")).collect()}
    assert ok[3].reply is None and ok[3].error is None
    assert json.loads(ok[7].reply) == {"model": "chat-x", "max_tokens": 64, "text": "text 7"}


def test_request_envelope_round_trips_the_bytes(spark):
    data = bytes(range(256)) * 3
    df = spark.createDataFrame([(data, 0.25)], "data binary, t double")
    req = json.loads(df.select(encode_request(F.col("data"), F.col("t")).alias("r")).first().r)
    rec = req["dataframe_records"]
    assert len(rec) == 1 and rec[0]["conf_threshold"] == 0.25
    assert "\n" not in rec[0]["image_data"] and "\r" not in rec[0]["image_data"]
    assert base64.b64decode(rec[0]["image_data"], validate=True) == data


def test_response_unpack_takes_only_a_complete_first_prediction(spark):
    # Endpoint responses made up for the test, broken ones on purpose.
    ok_body = '{"predictions": [{"boxes": [[1.5, 2, 3, 4]], "confidence": [0.75]}, {"boxes": [], "confidence": []}]}'
    cases = {
        1: (ok_body, 200, True),
        2: (ok_body, 500, False),
        3: ('{"predictions": []}', 200, False),
        4: ('{"predictions": [{"boxes": [[1, 2, 3, 4]]}]}', 200, False),
        5: ('{"predictions": [{"boxes": [[1, 2, 3, 4]], "confid', 200, False),
        6: (None, 504, False),
        7: ('{"error_code": "BAD_REQUEST"}', 400, False),
        8: (ok_body + " trailing", 200, False),
        9: ('```json\n' + ok_body + '\n```', 200, False),
    }
    df = spark.createDataFrame([(k, b, s) for k, (b, s, _) in cases.items()], "k int, body string, status int")
    got = {r.k: r.u for r in df.select("k", unpack_response(F.col("body"), F.col("status")).alias("u")).collect()}
    for k, (_, _, ok) in cases.items():
        assert got[k].ok is ok, k
        if not ok:
            assert got[k].boxes == [] and got[k].confidence == [], k
    assert got[1].boxes == [[1.5, 2.0, 3.0, 4.0]] and got[1].confidence == [0.75]


def test_versions_skip_uncommitted_folders(spark, tmp_path):
    root = str(tmp_path / "table")
    assert storage.current_version(spark, root) is None
    first = storage.next_version(spark, root)
    spark.createDataFrame(pd.DataFrame({"x": [1, 2]})).write.parquet(first)
    assert storage.current_version(spark, root) == first
    broken = storage.next_version(spark, root)
    os.makedirs(broken)
    assert storage.current_version(spark, root) == first
    third = storage.next_version(spark, root)
    assert third > broken > first
    spark.createDataFrame(pd.DataFrame({"x": [3]})).write.parquet(third)
    assert storage.current_version(spark, root) == third
    marker = os.path.join(root, "_runs", "r1.done")
    assert not storage.exists(spark, marker)
    storage.write_text(spark, marker, third)
    assert storage.exists(spark, marker) and "r1.done" in storage.list_names(spark, os.path.join(root, "_runs"))


def test_endpoint_posts_retry_rate_limits_and_server_errors_only():
    from batchmind.operators.remote import post_with_retries

    class Scripted:
        """A made-up transport answering with a fixed sequence of statuses."""

        def __init__(self, answers):
            self.answers = list(answers)
            self.calls = 0

        def post(self, endpoint, body):
            self.calls += 1
            answer = self.answers.pop(0)
            if isinstance(answer, Exception):
                raise answer
            return answer, "{}"

    t = Scripted([429, 503, TimeoutError("slow"), 200])
    assert post_with_retries(t, "e", "{}", retries=3, backoff_s=0.0) == (200, "{}", False) and t.calls == 4
    t = Scripted([400, 200])
    assert post_with_retries(t, "e", "{}", retries=3, backoff_s=0.0) == (400, "{}", False) and t.calls == 1
    t = Scripted([500, 500, 500])
    assert post_with_retries(t, "e", "{}", retries=2, backoff_s=0.0) == (500, "{}", True) and t.calls == 3


def test_calls_in_waves_keep_order_and_bound_what_is_in_flight():
    import threading
    import time

    from batchmind.operators.calls import call_in_waves

    lock, live_now, peak = threading.Lock(), [0], [0]

    def slow_square(x):
        with lock:
            live_now[0] += 1
            peak[0] = max(peak[0], live_now[0])
        time.sleep(0.01)
        with lock:
            live_now[0] -= 1
        return x * x, x % 10 == 9

    out = call_in_waves(list(range(30)), slow_square, concurrency=3)
    assert [v for v, _ in out] == [x * x for x in range(30)] and peak[0] == 3


def test_retry_chains_stop_at_the_first_usable_response(spark):
    import datetime as dt

    from batchmind.plans.detections import endpoint_retry_chains
    from batchmind.sources.tables import ENDPOINT_LOG

    ok = '{"predictions": [{"boxes": [[1, 2, 3, 4]], "confidence": [0.9]}]}'
    t = [dt.datetime(2025, 6, 1, 10, m) for m in range(6)]
    # Made-up request log: image 1 succeeds on its third try, image 2 never does,
    # image 3 sends two requests at the same moment and the lower request id counts first.
    rows = [
        (11, 1, "e", 0.2, 504, None, t[0], 100), (12, 1, "e", 0.2, 400, '{"error_code": "x"}', t[1], 10),
        (13, 1, "e", 0.2, 200, ok, t[2], 30), (14, 1, "e", 0.2, 200, ok, t[3], 40),
        (21, 2, "e", 0.2, 200, '{"predictions": []}', t[0], 5), (22, 2, "e", 0.2, 500, None, t[1], 6),
        (32, 3, "e", 0.2, 200, ok, t[4], 7), (31, 3, "e", 0.2, 200, ok, t[4], 8),
    ]
    out = {r.image_id: r for r in endpoint_retry_chains(spark.createDataFrame(rows, ENDPOINT_LOG)).collect()}
    assert (out[1].n_requests, out[1].n_until_usable, out[1].first_usable_request_id,
            out[1].elapsed_ms_until_usable, out[1].usable) == (4, 3, 13, 140, True)
    assert (out[2].n_requests, out[2].n_until_usable, out[2].first_usable_request_id,
            out[2].elapsed_ms_until_usable, out[2].usable) == (2, 2, None, 11, False)
    assert (out[3].n_until_usable, out[3].first_usable_request_id, out[3].elapsed_ms_until_usable) == (1, 31, 8)


def test_live_detection_sends_path_named_images_too(spark, tmp_path):
    import datetime as dt

    from batchmind.sources.tables import MODEL_ENDPOINTS, RECEIPT_IMAGES

    spark.conf.unset(live.SERVING_URL_CONF)
    (tmp_path / "a.png").write_bytes(b"\x89PNG\r\n\x1a\n made-up bytes")
    t = dt.datetime(2025, 1, 1)
    # Made-up uploads: inline bytes, a path to an existing file, a missing file, no source.
    images = spark.createDataFrame([
        (1, "S", None, b"P6\n1 1\n255\nabc", None, None, t),
        (2, "S", str(tmp_path / "a.png"), None, None, 0.5, t),
        (3, "S", str(tmp_path / "gone.png"), None, None, None, t),
        (4, "S", None, None, None, None, t),
    ], RECEIPT_IMAGES)
    endpoints = spark.createDataFrame([("receipt-detector-a", "detection", "m", None, None, None, 0.3, True)],
                                      MODEL_ENDPOINTS)
    out = {r.image_id: r for r in live.detect_objects_live(spark, images, endpoints).collect()}
    assert (out[1].threshold, out[2].threshold) == (0.3, 0.5)
    assert {k: r.error for k, r in out.items()} == {
        1: live.NOT_CONFIGURED, 2: live.NOT_CONFIGURED, 3: "no_bytes", 4: "no_bytes"}


def test_endpoint_retries_wait_as_long_as_the_endpoint_asks(monkeypatch):
    from batchmind.backends.detectors import RateLimited
    from batchmind.operators import remote

    waits = []
    monkeypatch.setattr(remote.time, "sleep", waits.append)

    class Limited:
        """A made-up transport: rate limited twice (once asking for 3 s), then an answer."""

        answers = [RateLimited(3.0), RateLimited(None), (200, "{}")]

        def post(self, endpoint, body):
            answer = self.answers.pop(0)
            if isinstance(answer, Exception):
                raise answer
            return answer

    assert remote.post_with_retries(Limited(), "e", "{}", retries=3, backoff_s=0.5) == (200, "{}", False)
    assert waits == [3.0, 1.0]
