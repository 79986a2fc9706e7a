"""Jobs that call hosted models: feedback replies and receipt detection.

The serving host is named by the session setting ``spark.batchmind.serving.url``
(chat completions under ``{url}/chat/completions``, detectors under
``{url}/{endpoint}/invocations``); the credential is read on the executors from
the environment variable ``MODEL_API_KEY``, so it never enters a column or a
plan. Without the setting no call is made and every row says so in ``error``.
Every row is sent, and a failed call stays on its own row.

Replies are written once and read back: a hosted call costs money and is not
reproducible, so nothing downstream may trigger it again.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from batchmind.backends import cached
from batchmind.backends.detectors import HttpEndpointSpec
from batchmind.backends.text import HttpChatSpec
from batchmind.functions.boxes import REMOTE_DEFAULT_THRESHOLD
from batchmind.operators import images as im
from batchmind.operators.calls import DEFAULT_CONCURRENCY, call_in_waves
from batchmind.operators.dedupe import newest_revisions
from batchmind.operators.joins import broadcast_if_small
from batchmind.operators.persist import materialize
from batchmind.operators.remote import score_remote
from batchmind.session import ship_package
from batchmind.sources.tables import read_table

SERVING_URL_CONF = "spark.batchmind.serving.url"
KEY_ENV = "MODEL_API_KEY"
NOT_CONFIGURED = "endpoint_not_configured"

# The instruction put before each feedback text for a hosted model.
LIVE_INSTRUCTION = (
    "Read the customer feedback below. Answer with one JSON object and nothing else, "
    'with the keys "sentiment" (one of positive, negative, neutral) and "summary" '
    "(one short sentence).\n\nFeedback: "
)

REPLY_OR_ERROR = T.StructType([T.StructField("reply", T.StringType()), T.StructField("error", T.StringType())])


def serving_url(spark: SparkSession) -> str | None:
    """The serving host named by the session, or None."""
    url = spark.conf.get(SERVING_URL_CONF, None)
    return url or None


def live_reply_column(spec: HttpChatSpec | None, concurrency: int = DEFAULT_CONCURRENCY):
    """A column function ``(endpoint, prompt, max_tokens) -> struct(reply, error)``.

    NULL prompts make no call. ``spec`` None means no host is configured. Up
    to ``concurrency`` requests per task are in flight at once.
    """
    ship_package()

    @pandas_udf(REPLY_OR_ERROR)
    def call(endpoints: pd.Series, prompts: pd.Series, limits: pd.Series) -> pd.DataFrame:
        n = len(prompts)
        replies, errors = [None] * n, [None] * n
        todo = [i for i in range(n) if isinstance(prompts.iat[i], str)]
        if spec is None:
            for i in todo:
                errors[i] = NOT_CONFIGURED
            return pd.DataFrame({"reply": replies, "error": errors})
        client = cached(spec)

        def ask(i):
            limit = limits.iat[i]
            request = {"model": endpoints.iat[i], "messages": [{"role": "user", "content": prompts.iat[i]}],
                       "max_tokens": None if pd.isna(limit) else int(limit)}
            try:
                return client.chat([request])[0], False
            except Exception:
                return None, True

        for i, result in zip(todo, call_in_waves(todo, ask, concurrency)):
            replies[i] = result[0]
            errors[i] = "call_failed" if result[1] else None
        return pd.DataFrame({"reply": replies, "error": errors})

    return call.asNondeterministic()


def _endpoints(spark: SparkSession, tables_dir: str, task: str) -> DataFrame:
    eps = read_table(spark, tables_dir, "model_endpoints").filter(F.col("task") == task)
    return broadcast_if_small(eps)


def llm_query_live(spark: SparkSession, feedback: DataFrame, endpoints: DataFrame,
                   endpoint: str = "chat-general-v3") -> DataFrame:
    """(feedback_id, revision, endpoint_name, prompt, reply, error) for current feedback."""
    current = newest_revisions(feedback, ["feedback_text"]).select("feedback_id", "revision", "feedback_text")
    rows = current.withColumn("endpoint_name", F.lit(endpoint)).join(
        endpoints.select("endpoint_name", "max_tokens"), "endpoint_name", "left")
    url = serving_url(spark)
    spec = HttpChatSpec(url.rstrip("/"), KEY_ENV) if url else None
    prompt = F.concat(F.lit(LIVE_INSTRUCTION), F.col("feedback_text"))
    called = rows.select("feedback_id", "revision", "endpoint_name", prompt.alias("prompt"),
                         live_reply_column(spec)(F.col("endpoint_name"), prompt, F.col("max_tokens")).alias("r"))
    out = called.select("feedback_id", "revision", "endpoint_name", "prompt", "r.reply", "r.error")
    return materialize(out, spark, "llm_query_live")


def llm_query_live_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current feedback sent to the hosted chat endpoint; replies and errors written."""
    return llm_query_live(spark, read_table(spark, tables_dir, "feedback"),
                          _endpoints(spark, tables_dir, "chat"))


def detect_objects_live(spark: SparkSession, images: DataFrame, endpoints: DataFrame,
                        endpoint: str = "receipt-detector-a") -> DataFrame:
    """(image_id, endpoint_name, threshold, boxes, confidence, error) per upload.

    The threshold is the image's own, else the endpoint's configured default,
    else 0.2. Images named by a path are read on the executors; images without
    usable bytes (no source, bad base64, a missing file) are not sent and say
    'no_bytes' in ``error``.
    """
    r = im.resolved(images)
    from_path = F.when(F.col("src.source_kind") == "path", im.path_bytes_column(F.col("src.path")))
    data = F.coalesce(F.col("src.data"), from_path)
    rows = r.select("image_id", data.alias("data"), "conf_threshold").withColumn(
        "endpoint_name", F.lit(endpoint)).join(
        endpoints.select("endpoint_name", "default_threshold"), "endpoint_name", "left")
    own = F.when(~F.isnan(F.col("conf_threshold")), F.col("conf_threshold"))
    threshold = F.coalesce(own, F.col("default_threshold"), F.lit(REMOTE_DEFAULT_THRESHOLD))
    rows = rows.select("image_id", "endpoint_name", "data", threshold.alias("threshold"))
    url = serving_url(spark)
    if url:
        out = score_remote(rows, HttpEndpointSpec(url.rstrip("/"), KEY_ENV), endpoint, retries=2,
                           backoff_s=1.0,
                           keep=("image_id", "endpoint_name", "threshold"))
    else:
        empty_boxes = F.array().cast("array<array<double>>")
        out = rows.select("image_id", "endpoint_name", "threshold", empty_boxes.alias("boxes"),
                          F.array().cast("array<double>").alias("confidence"),
                          F.when(F.col("data").isNull(), F.lit("no_bytes")).otherwise(F.lit(NOT_CONFIGURED)).alias("error"))
    return materialize(out, spark, "detect_objects_live")


def detect_objects_live_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads scored on the hosted receipt detector; boxes, scores and errors written."""
    return detect_objects_live(spark, read_table(spark, tables_dir, "receipt_images"),
                               _endpoints(spark, tables_dir, "detection"))
