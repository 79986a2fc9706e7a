"""Scoring-endpoint envelopes: records in, predictions out, as native JSON functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchmind.functions.images import base64_one_line

PREDICTION = T.StructType([
    T.StructField("boxes", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("confidence", T.ArrayType(T.DoubleType())),
])
RESPONSE = T.StructType([T.StructField("predictions", T.ArrayType(PREDICTION))])


def request_json(image_b64: Column, threshold: Column) -> Column:
    """``{"dataframe_records": [{"image_data": b64, "conf_threshold": t}]}``."""
    record = F.struct(image_b64.alias("image_data"), threshold.alias("conf_threshold"))
    return F.to_json(F.struct(F.array(record).alias("dataframe_records")))


def encode_request(image_data: Column, threshold: Column) -> Column:
    return request_json(base64_one_line(image_data), threshold)


def unpack_response(body: Column, status: Column | None = None) -> Column:
    """``struct(ok, boxes, confidence)`` from the first prediction of a response.

    The body must be exactly one JSON document (it is parsed inside brackets
    so trailing text is caught); its ``predictions`` must be a non-empty array
    whose first element carries both lists. Anything else, or a non-200
    status, gives ``ok = false`` and empty lists. ``NaN`` is read as a number.
    """
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(RESPONSE),
                         {"allowSingleQuotes": "false"})
    one = F.when(F.size(parsed) == 1, F.try_element_at(parsed, F.lit(1)))
    first = F.try_element_at(one["predictions"], F.lit(1))
    ok = first["boxes"].isNotNull() & first["confidence"].isNotNull()
    if status is not None:
        ok = ok & (status == 200)
    ok = F.coalesce(ok, F.lit(False))
    empty_boxes = F.array().cast(T.ArrayType(T.ArrayType(T.DoubleType())))
    empty_scores = F.array().cast(T.ArrayType(T.DoubleType()))
    return F.struct(
        ok.alias("ok"),
        F.when(ok, first["boxes"]).otherwise(empty_boxes).alias("boxes"),
        F.when(ok, first["confidence"]).otherwise(empty_scores).alias("confidence"),
    )
