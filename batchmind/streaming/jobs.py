"""Streaming jobs over feedback, the call log, the endpoint log and uploads.

Each job reads a folder of Parquet files as a stream, keeps its progress in
``checkpoint``, and runs until it has caught up with the files present; run
it again after more files arrive, or after a stop, and it continues. The
``*_result`` functions read what a job has produced so far.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmind import storage
from batchmind.backends.detectors import HashingDetectorSpec
from batchmind.backends.text import HashingTextSpec
from batchmind.functions.envelopes import unpack_response
from batchmind.functions.replies import json_fields, normalize_sentiment
from batchmind.sources.tables import ENDPOINT_LOG, FEEDBACK, LLM_CALLS, RECEIPT_IMAGES
from batchmind.streaming.common import (
    NO_DROP_DELAY,
    epoch_sink,
    latest_by_key,
    read_stream,
    run_until_caught_up,
    utc_day_of_instant,
)

def replay_without_output(batch: DataFrame) -> None:
    """Run a replayed micro-batch whose output is already written, discarding its rows.

    The batch must still run so that the stateful steps before it (such as
    deduplication) commit their state for this batch again; its model calls
    or detections are not repeated, because nothing downstream is computed.
    """
    batch.write.format("noop").mode("overwrite").save()


# ---- feedback ingestion: each distinct delivery exactly once ----------------------


# DuckDB statement of what the ingested table holds once every file is consumed.
DISTINCT_FEEDBACK_SQL = "SELECT DISTINCT * FROM feedback"


def ingest_feedback(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Append each distinct (feedback_id, revision) row to a Parquet table once.

    Deduplication state holds every key seen (no watermark, so late rows are
    never dropped); the file sink commits each micro-batch exactly once.
    """
    rows = read_stream(spark, source, FEEDBACK).dropDuplicates(["feedback_id", "revision"])
    run_until_caught_up(rows.writeStream.format("parquet").outputMode("append")
                        .option("path", sink).option("checkpointLocation", checkpoint))


def ingested_feedback(spark: SparkSession, sink: str) -> DataFrame:
    """The rows the ingestion stream has committed so far."""
    return spark.read.schema(FEEDBACK).parquet(sink)


# ---- daily counts with event-time windows --------------------------------------


def count_feedback_daily(spark: SparkSession, source: str, table: str, checkpoint: str) -> None:
    """Per (shop, day, feedback item) counts of distinct revisions, kept current.

    Windows are one UTC day of submitted_at. The watermark's delay exceeds any
    data span, so no window closes on late data; state is checkpointed.
    """
    rows = read_stream(spark, source, FEEDBACK).withColumn("event_time", F.col("submitted_at"))
    rows = rows.withWatermark("event_time", NO_DROP_DELAY).dropDuplicates(["feedback_id", "revision", "event_time"])
    counts = rows.groupBy(F.window("event_time", "1 day"), "shop_code", "feedback_id").agg(F.count(F.lit(1)).alias("n"))
    out = counts.select("shop_code", utc_day_of_instant(F.col("window.start")).alias("day"), "feedback_id", "n")
    run_until_caught_up(out.writeStream.outputMode("update").foreachBatch(epoch_sink(table))
                        .option("checkpointLocation", checkpoint))


def daily_feedback_counts(spark: SparkSession, table: str) -> DataFrame:
    """Rows and distinct items per shop and day from the stream's latest counts."""
    per = latest_by_key(spark, table, ["shop_code", "day", "feedback_id"],
                        "shop_code string, day date, feedback_id long, n long")
    return per.groupBy("shop_code", "day").agg(F.sum("n").cast("long").alias("n_rows"),
                                               F.count(F.lit(1)).alias("n_feedback"))


# ---- call log parsing --------------------------------------------------------


def parse_call_log(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Append one parsed row per call: reply fields and canonical label."""
    calls = read_stream(spark, source, LLM_CALLS)
    s, m = json_fields(F.col("reply"), "sentiment", "summary")
    out = calls.select("call_id", "feedback_id", s.alias("sentiment"), m.alias("summary")).withColumn(
        "label", normalize_sentiment(F.col("sentiment")))
    run_until_caught_up(out.writeStream.format("parquet").outputMode("append")
                        .option("path", sink).option("checkpointLocation", checkpoint))


# ---- endpoint health in hourly windows ------------------------------------------


def track_endpoint_health(spark: SparkSession, source: str, table: str, checkpoint: str) -> None:
    """Requests and failures per endpoint in hourly event-time windows, kept current."""
    log = read_stream(spark, source, ENDPOINT_LOG).withColumn("event_time", F.col("sent_at"))
    u = unpack_response(F.col("response_json"), F.col("status_code"))
    failed = (F.col("status_code") != 200) | ~u["ok"]
    agg = (log.withWatermark("event_time", NO_DROP_DELAY)
           .groupBy(F.window("event_time", "1 hour"), "endpoint_name")
           .agg(F.count(F.lit(1)).alias("n_requests"), F.count_if(failed).alias("n_failed")))
    out = agg.select("endpoint_name", F.col("window.start").alias("window_start"),
                     "n_requests", "n_failed")
    run_until_caught_up(out.writeStream.outputMode("update").foreachBatch(epoch_sink(table))
                        .option("checkpointLocation", checkpoint))


def endpoint_health(spark: SparkSession, table: str) -> DataFrame:
    """Each endpoint's latest hourly counts with the failure share."""
    cur = latest_by_key(spark, table, ["endpoint_name", "window_start"],
                        "endpoint_name string, window_start timestamp, n_requests long, n_failed long")
    return cur.withColumn("p_failed", F.col("n_failed") / F.col("n_requests"))


# ---- enrichment as feedback streams in ------------------------------------------


def enrich_feedback_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                           spec=HashingTextSpec(), calls=None) -> None:
    """Call the model once per distinct delivered revision and keep the replies.

    Repeats are removed by checkpointed deduplication state before the model
    sees them. A micro-batch writes its replies to its own epoch folder; when a
    batch is replayed after a failure and its folder is complete, the stored
    replies are reused instead of calling the model again.
    """
    from batchmind.plans.feedback_text import DEFAULT_ENDPOINT, extract_reply_fields, with_prompt
    from batchmind.operators.llm import llm_query

    rows = read_stream(spark, source, FEEDBACK).dropDuplicates(["feedback_id", "revision"])

    def process(batch: DataFrame, epoch_id: int) -> None:
        path = os.path.join(table, f"epoch={epoch_id}")
        if storage.committed(spark, path):
            replay_without_output(batch)
            return
        asked = llm_query(with_prompt(batch.select("feedback_id", "revision", "received_at", "customer_id",
                                                   "feedback_text")), spec, DEFAULT_ENDPOINT, calls=calls)
        extract_reply_fields(asked.drop("prompt")).drop("reply").write.mode("overwrite").parquet(path)

    run_until_caught_up(rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))


def enriched_feedback(spark: SparkSession, table: str) -> DataFrame:
    """The upsert view: per feedback_id the highest revision, then the latest delivery."""
    rows = spark.read.parquet(table)
    best = rows.groupBy("feedback_id").agg(F.max_by(
        F.struct("customer_id", "feedback_text", "sentiment", "summary"),
        F.struct("revision", "received_at")).alias("b"))
    return best.select("feedback_id", "b.*")


# ---- receipt extraction as images are uploaded -----------------------------------


def extract_uploads_stream(spark: SparkSession, source: str, table: str, archive_dir: str,
                           checkpoint: str, spec=HashingDetectorSpec()) -> None:
    """Run receipt extraction once per uploaded image, writing manifests and archives.

    Deduplication state on image_id makes each image belong to one micro-batch;
    a replayed batch rewrites its own manifest folder and the same archive
    files (atomic renames), so restarts leave no duplicates.
    """
    from batchmind.operators.extraction import extract_receipts
    from batchmind.plans.images import MANIFEST_COLUMNS, detection_requests

    rows = read_stream(spark, source, RECEIPT_IMAGES).dropDuplicates(["image_id"])

    def process(batch: DataFrame, epoch_id: int) -> None:
        path = os.path.join(table, f"epoch={epoch_id}")
        if storage.committed(spark, path):
            replay_without_output(batch)
            return
        out = extract_receipts(detection_requests(batch), spec, archive_dir)
        out.select(*MANIFEST_COLUMNS, "archive_path").write.mode("overwrite").parquet(path)

    run_until_caught_up(rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))


def extraction_manifest(spark: SparkSession, table: str) -> DataFrame:
    """The manifest rows the extraction stream has written so far."""
    from batchmind.plans.images import MANIFEST_COLUMNS
    return spark.read.parquet(table).select(*MANIFEST_COLUMNS)


def parsed_calls(spark: SparkSession, sink: str) -> DataFrame:
    """The parsed calls the stream has appended so far."""
    return spark.read.parquet(sink)

