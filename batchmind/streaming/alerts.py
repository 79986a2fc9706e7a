"""Streams that tell when something went wrong: chats without a reply, and endpoints whose failures pile up.

Rows may arrive in any order and at any time, and none is dropped for it. So the
streams keep the few columns that matter, exactly once, and a late row changes
what is read from them afterwards. Run them again after a stop, and they go on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchmind.functions.envelopes import unpack_response
from batchmind.sources.tables import CHAT_CALLS, CHAT_TURNS, ENDPOINT_LOG
from batchmind.streaming.common import epoch_sink, latest_by_key, read_stream, run_until_caught_up

# ---- chats without a reply in time ------------------------------------------

MINUTES_TO_REPLY = 15
CALL = "chat_id long, call_id long, status string, requested_at timestamp, replied_at timestamp"


def follow_chats(spark: SparkSession, turns: str, calls: str, base: str) -> None:
    """Keep when and where each chat asked for its reply, and the calls made for chats, under ``base``."""
    asked = read_stream(spark, turns, CHAT_TURNS).groupBy("chat_id").agg(
        F.max("sent_at").alias("asked_at"), F.min_by("endpoint_name", "turn").alias("endpoint_name"))
    run_until_caught_up(asked.writeStream.outputMode("update").foreachBatch(epoch_sink(os.path.join(base, "asked")))
                        .option("checkpointLocation", os.path.join(base, "asked_checkpoint")))
    replied_at = F.timestamp_micros(F.unix_micros("requested_at") + F.col("latency_ms").cast("long") * 1000)
    made = read_stream(spark, calls, CHAT_CALLS).select(
        "chat_id", "call_id", "status", "requested_at", replied_at.alias("replied_at"))
    run_until_caught_up(made.writeStream.format("parquet").option("path", os.path.join(base, "calls"))
                        .option("checkpointLocation", os.path.join(base, "calls_checkpoint")))


def unanswered_chats(spark: SparkSession, base: str) -> DataFrame:
    """The chats that got no reply in time, with the calls made in that time and how the last of them ended."""
    asked = latest_by_key(spark, os.path.join(base, "asked"), ["chat_id"], "chat_id long, asked_at timestamp, endpoint_name string")
    calls = spark.read.schema(CALL).parquet(os.path.join(base, "calls"))
    limit = F.col("asked_at") + F.make_dt_interval(mins=F.lit(MINUTES_TO_REPLY))
    in_time = F.col("requested_at").between(F.col("asked_at"), limit)
    chats = asked.join(calls, "chat_id", "left").groupBy("chat_id", "endpoint_name", "asked_at").agg(
        F.count_if(in_time).alias("n_calls"),
        F.max_by("status", F.when(in_time, F.struct("requested_at", "call_id"))).alias("last_status"),
        F.count_if(in_time & (F.col("status") == "ok") & (F.col("replied_at") <= limit)).alias("n_replies"))
    return chats.filter("n_replies = 0").select("chat_id", "endpoint_name", "asked_at", "n_calls", "last_status")


# ---- endpoints whose failures pile up ----------------------------------------

#: An incident opens at OPENS failures among the last RECENT requests, and closes at CLOSES or fewer.
RECENT, OPENS, CLOSES = 20, 5, 1
#: Microseconds of log in which requests are numbered by one task, and requests that one task goes through.
RANGE, BLOCK = 3_600_000_000, 100_000
OUTCOME = "endpoint_name string, request_id long, sent_at timestamp, failed boolean"


def follow_requests(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Append for each logged request whether it failed."""
    ok = unpack_response(F.col("response_json"), F.col("status_code"))["ok"]
    outcomes = read_stream(spark, source, ENDPOINT_LOG).select("endpoint_name", "request_id", "sent_at", (~ok).alias("failed"))
    run_until_caught_up(outcomes.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint))


def numbered(outcomes: DataFrame) -> DataFrame:
    """Each request with its ``place`` (from 0) among those of its endpoint, by sent_at and request_id."""
    ranged = outcomes.withColumn("range", F.floor(F.unix_micros("sent_at") / RANGE))
    ranges = ranged.groupBy("endpoint_name", "range").agg(F.count("*").alias("n"))
    earlier = ranges.select("endpoint_name", "range", (F.sum("n").over(
        Window.partitionBy("endpoint_name").orderBy("range")) - F.col("n")).alias("earlier"))
    here = Window.partitionBy("endpoint_name", "range").orderBy("sent_at", "request_id")
    return ranged.join(earlier, ["endpoint_name", "range"]).withColumn(
        "place", F.col("earlier") + F.row_number().over(here) - 1).drop("range", "earlier")


def carried(blocks: DataFrame, value) -> DataFrame:
    """endpoint_name, block and ``before``: ``value`` over all earlier blocks of the endpoint."""
    earlier = Window.partitionBy("endpoint_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select("endpoint_name", "block", value.over(earlier).alias("before"))


def incidents(outcomes: DataFrame) -> DataFrame:
    """One row per incident: where it began and ended (NULL: still open), with its requests and failures.

    Requests are numbered and cut into blocks, which know the few requests
    before them. What one block hands on to the next, whether an incident is open
    and how many there were, comes from one row per block.
    """
    keys = ["endpoint_name", "block"]
    first = F.floor(F.col("place") / BLOCK)
    # The last requests of a block are seen by the next one too.
    blocks = numbered(outcomes).withColumn("block", F.explode(F.array_distinct(F.array(
        first, F.floor((F.col("place") + RECENT - 1) / BLOCK)))))
    order = Window.partitionBy(*keys).orderBy("place")
    failures = F.count_if("failed").over(order.rowsBetween(1 - RECENT, 0))
    marked = blocks.withColumn("failures", failures).filter(F.col("block") == first).withColumn(
        "opens", F.when(F.col("failures") >= OPENS, True).when(F.col("failures") <= CLOSES, False))
    last = marked.groupBy(*keys).agg(F.max_by("opens", F.when(F.col("opens").isNotNull(), F.col("place"))).alias("opens"))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    state = marked.join(carried(last, F.last("opens", ignorenulls=True)), keys).withColumn(
        "before", F.coalesce("before", F.lit(False))).withColumn(
        "open", F.coalesce(F.last("opens", ignorenulls=True).over(so_far), "before"))
    changes = state.withColumn("was_open", F.coalesce(F.lag("open").over(order), "before")).drop("before").withColumn(
        "begins", F.col("open") & ~F.col("was_open"))
    begun = changes.groupBy(*keys).agg(F.count_if("begins").alias("n"))
    number = F.coalesce("before", F.lit(0)) + F.count_if("begins").over(so_far)
    inside = changes.join(carried(begun, F.sum("n")), keys).withColumn("number", number).filter("open or was_open")
    return inside.groupBy("endpoint_name", "number").agg(
        F.min_by(F.struct("request_id", "sent_at"), "place").alias("first"), F.max(F.when(~F.col("open"), F.col("sent_at"))).alias("ended_at"),
        F.count("*").alias("n_requests"), F.count_if("failed").alias("n_failed")).select(
        "endpoint_name", F.col("first.request_id").alias("first_request_id"), F.col("first.sent_at").alias("started_at"),
        "ended_at", "n_requests", "n_failed")


def endpoint_incidents(spark: SparkSession, sink: str) -> DataFrame:
    """The incidents in all requests that the stream has read so far."""
    return incidents(spark.read.schema(OUTCOME).parquet(sink))
