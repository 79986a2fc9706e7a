"""Schemas of the input tables and a schema-checked Parquet reader."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Event times are stored as UTC times without a zone marker. Read as TIMESTAMP,
# Spark takes each stored value as the UTC instant; dates are then taken from
# the epoch day (functions.text.utc_date), so no result depends on the session
# time zone.
TS = T.TimestampType()

FEEDBACK = T.StructType([
    T.StructField("feedback_id", T.LongType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("shop_code", T.StringType()),
    T.StructField("feedback_text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("submitted_at", TS),
    T.StructField("received_at", TS),
])

LLM_CALLS = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("feedback_id", T.LongType()),
    T.StructField("endpoint_name", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("reply", T.StringType()),
    T.StructField("requested_at", TS),
    T.StructField("latency_ms", T.IntegerType()),
    T.StructField("input_tokens", T.IntegerType()),
    T.StructField("output_tokens", T.IntegerType()),
])

CHAT_TURNS = T.StructType([
    T.StructField("chat_id", T.LongType()),
    T.StructField("turn", T.IntegerType()),
    T.StructField("role", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("endpoint_name", T.StringType()),
    T.StructField("max_tokens", T.IntegerType()),
    T.StructField("thinking_budget", T.IntegerType()),
    T.StructField("sent_at", TS),
])

RECEIPT_IMAGES = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("shop_code", T.StringType()),
    T.StructField("image_path", T.StringType()),
    T.StructField("image_data", T.BinaryType()),
    T.StructField("image_b64", T.StringType()),
    T.StructField("conf_threshold", T.DoubleType()),
    T.StructField("uploaded_at", TS),
])

BOXES = T.ArrayType(T.ArrayType(T.DoubleType()))
SCORES = T.ArrayType(T.DoubleType())

DETECTIONS = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("endpoint_name", T.StringType()),
    T.StructField("boxes", BOXES),
    T.StructField("confidence", SCORES),
    T.StructField("scored_at", TS),
])

ENDPOINT_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("image_id", T.LongType()),
    T.StructField("endpoint_name", T.StringType()),
    T.StructField("conf_threshold", T.DoubleType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("response_json", T.StringType()),
    T.StructField("sent_at", TS),
    T.StructField("elapsed_ms", T.IntegerType()),
])

PRODUCT_MASTER = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("jan_code", T.StringType()),
    T.StructField("name", T.StringType()),
])

MODEL_ENDPOINTS = T.StructType([
    T.StructField("endpoint_name", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("max_tokens", T.IntegerType()),
    T.StructField("thinking_type", T.StringType()),
    T.StructField("thinking_budget", T.IntegerType()),
    T.StructField("default_threshold", T.DoubleType()),
    T.StructField("scale_to_zero", T.BooleanType()),
])

CHAT_CALLS = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("chat_id", T.LongType()),
    T.StructField("endpoint_name", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("sent_max_tokens", T.IntegerType()),
    T.StructField("sent_thinking_budget", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("requested_at", TS),
    T.StructField("latency_ms", T.IntegerType()),
    T.StructField("input_tokens", T.IntegerType()),
    T.StructField("output_tokens", T.IntegerType()),
])

ENDPOINT_PRICES = T.StructType([
    T.StructField("price_id", T.LongType()),
    T.StructField("endpoint_name", T.StringType()),
    T.StructField("valid_from", TS),
    T.StructField("input_price", T.DoubleType()),
    T.StructField("output_price", T.DoubleType()),
])

RECEIPT_PHOTOS = T.StructType([
    T.StructField("photo_id", T.LongType()),
    T.StructField("shop_code", T.StringType()),
    T.StructField("photo", T.BinaryType()),
    T.StructField("uploaded_at", TS),
])

RECEIPT_CLAIMS = T.StructType([
    T.StructField("claim_id", T.LongType()),
    T.StructField("shop_code", T.StringType()),
    T.StructField("receipt", T.BinaryType()),
    T.StructField("claimed_at", TS),
])

SHOP_LISTINGS = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("shop_code", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("listed_at", TS),
])

SCHEMAS = {
    "feedback": FEEDBACK,
    "llm_calls": LLM_CALLS,
    "chat_turns": CHAT_TURNS,
    "receipt_images": RECEIPT_IMAGES,
    "detections": DETECTIONS,
    "shadow_detections": DETECTIONS,
    "endpoint_log": ENDPOINT_LOG,
    "chat_calls": CHAT_CALLS,
    "endpoint_prices": ENDPOINT_PRICES,
    "receipt_photos": RECEIPT_PHOTOS,
    "receipt_claims": RECEIPT_CLAIMS,
    "shop_listings": SHOP_LISTINGS,
    "product_master": PRODUCT_MASTER,
    "model_endpoints": MODEL_ENDPOINTS,
}


class SchemaMismatch(ValueError):
    """Raised when a table's stored schema differs from the expected one."""


def _compatible(stored: T.DataType, expected: T.DataType) -> bool:
    # A wall-clock (NTZ) column may be read as TIMESTAMP; Parquet allows it.
    if isinstance(expected, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    return stored == expected


def check_schema(actual: T.StructType, expected: T.StructType, table: str) -> None:
    """Fail unless every expected column is present with the expected type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif not _compatible(have[field.name], field.dataType):
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``name`` from ``base_dir`` with its declared schema.

    The stored schema is checked first (a footer read, no data scan), so a
    renamed or retyped column fails the job up front instead of surfacing as
    NULLs. Tables without a declared schema are read as stored.
    """
    path = table_path(base_dir, name)
    expected = SCHEMAS.get(name)
    if expected is None:
        return spark.read.parquet(path)
    stored = spark.read.parquet(path).schema
    check_schema(stored, expected, name)
    return spark.read.schema(expected).parquet(path)
