"""Scoring images on a remote endpoint through request and response envelopes.

Requests are built natively (base64 + JSON); only the network call runs in
Python, with one client per task, a bounded number of retries and a timeout
owned by the transport. Responses are unpacked natively again.
"""

from __future__ import annotations

import time

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from batchmind.backends import cached
from batchmind.operators.calls import DEFAULT_CONCURRENCY, call_in_waves
from batchmind.functions.envelopes import encode_request, unpack_response
from batchmind.session import ship_package

REPLY = T.StructType([
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("failed", T.BooleanType()),
])


def post_with_retries(transport, endpoint: str, body: str, retries: int, backoff_s: float):
    """(status, body, failed): retries on exceptions, rate limits (429) and 5xx answers, then gives up."""
    status, text = None, None
    for attempt in range(retries + 1):
        wait = backoff_s * (2 ** attempt)
        try:
            status, text = transport.post(endpoint, body)
            if status < 500 and status != 429:
                return status, text, False
        except Exception as exc:
            status, text = None, None
            # A transport may say how long the endpoint asked it to wait.
            asked = getattr(exc, "retry_after", None)
            if asked is not None:
                wait = asked
        if attempt < retries:
            time.sleep(wait)
    return status, text, True


def call_endpoint(spec, endpoint: str, retries: int = 2, backoff_s: float = 0.01,
                  concurrency: int = DEFAULT_CONCURRENCY):
    """A column function ``request_json -> struct(status, body, failed)``.

    Up to ``concurrency`` requests per task are in flight at once. Every request
    that is not NULL is sent; a failed one marks only its own row.
    """
    ship_package()

    @pandas_udf(REPLY)
    def call(requests: pd.Series) -> pd.DataFrame:
        transport = cached(spec)

        def send(body):
            return post_with_retries(transport, endpoint, body, retries, backoff_s)

        rows = [(None, None, False)] * len(requests)
        todo = [i for i, body in enumerate(requests) if isinstance(body, str)]
        for i, answer in zip(todo, call_in_waves([requests.iat[i] for i in todo], send, concurrency)):
            rows[i] = answer
        return pd.DataFrame(rows, columns=["status", "body", "failed"])

    return call.asNondeterministic()


def score_remote(rows: DataFrame, spec, endpoint: str, retries: int = 2,
                 backoff_s: float = 0.01,
                 keep: tuple[str, ...] = ("image_id",)) -> DataFrame:
    """Boxes and scores per image from a remote endpoint; failures give empty lists.

    ``rows`` has image_id, data (image bytes) and threshold. ``error`` is
    'endpoint_failed' when no usable answer came back, 'decode_failed' when the
    endpoint rejected the image as unreadable (HTTP 400), 'no_bytes' for a row
    without data, which is not sent, else NULL.
    """
    request = F.when(F.col("data").isNotNull(), encode_request(F.col("data"), F.col("threshold")))
    req = rows.select(*keep, request.alias("request"))
    caller = call_endpoint(spec, endpoint, retries, backoff_s)
    called = req.select(*keep, F.col("request").isNotNull().alias("sent"), caller(F.col("request")).alias("r"))
    u = unpack_response(F.col("r.body"), F.col("r.status"))
    error = (F.when(~F.col("sent"), F.lit("no_bytes"))
             .when(F.col("r.failed"), F.lit("endpoint_failed"))
             .when(F.col("r.status") == 400, F.lit("decode_failed"))
             .when(~u["ok"], F.lit("endpoint_failed")))
    return called.select(*keep, u["boxes"].alias("boxes"), u["confidence"].alias("confidence"),
                         error.alias("error"))
