"""Turning raw model replies into columns.

A reply counts as structured only when the whole text, without surrounding
white space, is exactly one JSON object. Spark's JSON readers stop after the
first value and ignore trailing text, so the reply is wrapped in brackets and
must parse, with an empty object after it, as an array of exactly two elements:
any text after the reply's object then makes the parse fail or changes their number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchmind.functions.text import strip_space

# Canonical sentiment labels and the spellings a model may reply with.
SENTIMENT_SPELLINGS = {
    "positive": ("positive", "ポジティブ"),
    "negative": ("negative", "ネガティブ"),
    "neutral": ("neutral", "ニュートラル"),
}
KNOWN_LABELS = tuple(SENTIMENT_SPELLINGS)


# A number in the place of a value, with everything before it since the last such number.
_NEXT_NUMBER = (r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)'
                r'(?=\s*+[,}\]])')
# Spark's reader takes more than JSON unless told otherwise.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_fields(reply: Column, *fields: str) -> list[Column]:
    """Top-level ``fields`` of a one-object JSON reply, as text, from one parse of it.

    Strings come back decoded and unchanged, numbers and booleans as their JSON
    text, nested values as JSON; of a repeated key the last value counts. JSON
    null, a missing key (keys match exactly), and any reply that is not one JSON
    object give NULL.
    """
    body = strip_space(reply)
    rows = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in fields]))

    def parsed(text: Column) -> Column:
        return F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), rows, _STRICT)

    # Spark writes numbers anew (0.50 as 0.5), so those are read again as quoted text.
    objects, quoted = parsed(body), parsed(F.regexp_replace(body, _NEXT_NUMBER, '$1"$2"'))
    one = body.startswith("{") & (F.size(objects) == 2)
    out = []
    for field in fields:
        value = objects[0][field]
        out.append(F.when(one, F.when(value.rlike(r"\A-?[0-9]"), quoted[0][field]).otherwise(value)))
    return out


def json_field(reply: Column, field: str) -> Column:
    """One top-level field of a one-object JSON reply, as ``json_fields`` gives it."""
    return json_fields(reply, field)[0]


def normalize_sentiment(raw: Column) -> Column:
    """Canonical label for a sentiment in Japanese or English, any case or padding.

    Unknown non-NULL values give ``'other'``; NULL stays NULL.
    """
    key = F.lower(strip_space(raw))
    expr = F.when(raw.isNull(), F.lit(None).cast("string"))
    for label, spellings in SENTIMENT_SPELLINGS.items():
        expr = expr.when(key.isin(*spellings), F.lit(label))
    return expr.otherwise(F.lit("other"))
