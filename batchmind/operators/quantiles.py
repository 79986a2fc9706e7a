"""Exact quantiles of groups too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, percents: dict[str, int],
                    width: float) -> DataFrame:
    """Per group, the value at position ceil(percent * n / 100) of its n values in ascending order.

    ``percents`` maps output columns to percents. Values are first counted in
    ranges of ``width``; only the ranges that hold a wanted position are then
    looked at value by value, so no task sorts a whole group. ``rows`` is read
    twice. Keys must not be NULL; NULL values are left out, and a group without
    any other value gives no row.
    """
    ranged = rows.filter(F.col(value).isNotNull()).select(
        *keys, F.col(value).alias("_value"), F.floor(F.col(value) / width).alias("_range"))
    group = Window.partitionBy(*keys)
    counted = ranged.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("n")).select(
        *keys, "_range", "n", F.sum("n").over(group.orderBy("_range")).alias("upto"), F.sum("n").over(group).alias("total"))
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.expr(f"({percent} * total + 99) div 100").alias("at"))
                                 for name, percent in percents.items()]))
    places = counted.select(*keys, "_range", "upto", "n", wanted.alias("w")).filter(
        (F.col("w.at") <= F.col("upto")) & (F.col("w.at") > F.col("upto") - F.col("n"))).select(
        *keys, "_range", F.col("w.name").alias("name"), (F.col("w.at") - F.col("upto") + F.col("n")).alias("at"))
    near = ranged.join(places, [*keys, "_range"]).groupBy(*keys, "name", "at", "_value").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*keys, "name").orderBy("_value"))
    reached = near.withColumn("upto", upto).filter(F.col("upto") >= F.col("at"))
    return reached.groupBy(*keys).agg(
        *[F.min(F.when(F.col("name") == name, F.col("_value"))).alias(name) for name in percents])
