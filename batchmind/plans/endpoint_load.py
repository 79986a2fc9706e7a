"""How many requests the endpoints had in flight at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchmind.functions.text import utc_date
from batchmind.sources.tables import read_table

DAY = 86_400_000_000
#: Microseconds of time that one task goes through for an endpoint; a day holds a whole number of them.
RANGE = 600_000_000


def peak_load(requests: DataFrame) -> DataFrame:
    """Requests started, the most in flight at once, when that was first so, and the busy seconds per endpoint and UTC day.

    ``requests`` has endpoint_name, started_at and elapsed_ms. Each counts from
    its start up to, but not including, its end, for one millisecond at least.

    An endpoint's time is cut into ranges. Each range adds up to one row, from
    which follows how many requests it starts with, so the ranges are then gone
    through on their own, however busy one endpoint is.
    """
    start = F.unix_micros("started_at")
    spans = requests.select("endpoint_name", start.alias("start"), (start + F.greatest("elapsed_ms", F.lit(1)).cast("long") * 1000).alias("end"))
    midnights = F.sequence(F.floor(F.col("start") / DAY) + 1, F.greatest(F.floor((F.col("end") - 1) / DAY), F.floor(F.col("start") / DAY) + 1))
    within = F.filter(F.transform(midnights, lambda day: day * DAY), lambda at: at < F.col("end"))

    def change(at, by: int, started: int):
        return F.struct(at.alias("at"), F.lit(by).alias("by"), F.lit(started).alias("started"))

    # A request that runs past midnight changes nothing then, but is there on the new day.
    changes = F.concat(F.array(change(F.col("start"), 1, 1), change(F.col("end"), -1, 0)),
                       F.transform(within, lambda at: change(at, 0, 0)))
    moments = spans.select("endpoint_name", F.explode(changes).alias("c")).groupBy("endpoint_name", F.col("c.at").alias("at")).agg(
        F.sum("c.by").alias("by"), F.sum("c.started").alias("started")).withColumn("range", F.floor(F.col("at") / RANGE))
    in_order = Window.partitionBy("endpoint_name").orderBy("range")
    ranges = moments.groupBy("endpoint_name", "range").agg(F.sum("by").alias("by"), F.min("at").alias("first")).select(
        "endpoint_name", "range", F.lead("first").over(in_order).alias("next_range"),
        (F.sum("by").over(in_order) - F.col("by")).alias("carried"))
    here = Window.partitionBy("endpoint_name", "range").orderBy("at")
    levels = moments.join(ranges, ["endpoint_name", "range"]).select(
        "endpoint_name", "at", "started", (F.col("carried") + F.sum("by").over(here)).alias("level"),
        F.coalesce(F.lead("at").over(here), "next_range").alias("until"))
    busy = F.when(F.col("level") > 0, F.col("until") - F.col("at")).otherwise(0)
    days = levels.groupBy("endpoint_name", utc_date(F.timestamp_micros("at")).alias("day")).agg(
        F.sum("started").alias("n_started"), F.max(F.struct("level", (-F.col("at")).alias("before"))).alias("top"),
        (F.sum(busy) / 1e6).alias("busy_s"))
    return days.filter("top.level > 0").select(
        "endpoint_name", "day", "n_started", F.col("top.level").alias("peak"), F.timestamp_micros(-F.col("top.before")).alias("peak_at"), "busy_s")


def endpoint_peak_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak and busy time of every model and detection endpoint per day, from all logged requests."""
    logs = [("endpoint_log", "sent_at", "elapsed_ms"), ("llm_calls", "requested_at", "latency_ms"), ("chat_calls", "requested_at", "latency_ms")]
    return peak_load(reduce(DataFrame.unionByName, (read_table(spark, tables_dir, table).select(
        "endpoint_name", F.col(at).alias("started_at"), F.col(elapsed).alias("elapsed_ms")) for table, at, elapsed in logs)))
