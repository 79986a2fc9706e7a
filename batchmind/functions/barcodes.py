"""Barcode (JAN / EAN-13) checks as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_13_digits(code: Column) -> Column:
    return code.rlike("\\A[0-9]{13}\\z")


def ean13_check_ok(code: Column) -> Column:
    """True when the 13th digit matches the weighted sum of the first twelve.

    Weights are 1, 3, 1, 3, ... from the left; the check digit is
    ``(10 - s mod 10) mod 10``. Only meaningful on 13-digit codes.
    """
    s = F.aggregate(
        F.sequence(F.lit(1), F.lit(12)),
        F.lit(0),
        lambda acc, i: acc + F.substr(code, i, F.lit(1)).cast("int") * F.when(i % 2 == 1, 1).otherwise(3),
    )
    return F.substring(code, 13, 1).cast("int") == (10 - s % 10) % 10
