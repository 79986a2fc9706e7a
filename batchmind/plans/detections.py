"""Jobs over detector output: filtering, exploding, geometry, labels and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmind.functions.boxes import REMOTE_DEFAULT_THRESHOLD
from batchmind.functions.envelopes import encode_request, unpack_response
from batchmind.functions.images import base64_one_line
from batchmind.functions.text import utc_date, utc_monday
from batchmind.operators import detections as det
from batchmind.sources.tables import read_table


def _tables(spark, tables_dir, *names):
    return [read_table(spark, tables_dir, n) for n in names]


def confidence_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct scoring's detections above its image's threshold, as aligned lists."""
    d, i = _tables(spark, tables_dir, "detections", "receipt_images")
    return det.confidence_filter(d, i)


def detections_explode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per box position of each distinct scoring; scorings without boxes keep one empty row."""
    (d,) = _tables(spark, tables_dir, "detections")
    return det.detections_explode(d)


def detections_collect_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept detections gathered back into ordered, aligned lists per scoring."""
    return det.collect_detections(det.kept_detections(confidence_filter_job(spark, tables_dir)))


def detection_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept detections per scoring and a summary sentence when there are any."""
    return det.detection_count(confidence_filter_job(spark, tables_dir))


def box_corners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer, clipped corners of every box, with image sizes read from the upload headers."""
    d, i = _tables(spark, tables_dir, "detections", "receipt_images")
    return det.corners_of_exploded(det.detections_explode(d), det.image_sizes(i))


def box_label_job(spark: SparkSession, tables_dir: str, class_name: str | None = None) -> DataFrame:
    """Two-decimal score text and display label of every box."""
    (d,) = _tables(spark, tables_dir, "detections")
    return det.labels_of_exploded(det.detections_explode(d), class_name)


def detection_threshold_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boxes and scorings that would be kept at each threshold k/20, per endpoint."""
    (d,) = _tables(spark, tables_dir, "detections")
    return det.threshold_sweep(d)


def detections_latest_per_image_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest distinct scoring of each image, with the number of scorings."""
    (d,) = _tables(spark, tables_dir, "detections")
    return det.latest_per_image(d)


def box_geometry_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed detector output per endpoint: NULL or misaligned lists, NaN, empty and unsized boxes."""
    d, i = _tables(spark, tables_dir, "detections", "receipt_images")
    return det.geometry_quality(d, det.image_sizes(i))


def receipts_per_shop_daily(images: DataFrame, detections: DataFrame) -> DataFrame:
    """Images, scored images and kept receipts per shop and UTC upload day."""
    latest = det.latest_per_image(detections).join(det.image_thresholds(images), "image_id", "left")
    kept = det.kept_pairs(F.col("boxes"), F.col("confidence"),
                          F.coalesce(F.col("threshold"), F.lit(det.DEFAULT_THRESHOLD)))
    per_image = latest.select("image_id", F.size(kept).alias("n_kept"))
    rows = images.select("image_id", "shop_code", utc_date(F.col("uploaded_at")).alias("day")).join(
        per_image, "image_id", "left")
    return rows.groupBy("shop_code", "day").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.count("n_kept").alias("n_scored"),
        F.coalesce(F.sum("n_kept"), F.lit(0)).cast("long").alias("n_receipts"),
        F.count_if(F.col("n_kept") > 0).alias("n_with_receipt"),
    )


def receipts_per_shop_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images and detected receipts per shop and upload day, from each image's latest scoring."""
    i, d = _tables(spark, tables_dir, "receipt_images", "detections")
    return receipts_per_shop_daily(i, d)


def unpacked_log(log: DataFrame) -> DataFrame:
    """The endpoint log with its response unpacked into ``u`` (ok, boxes, confidence)."""
    u = unpack_response(F.col("response_json"), F.col("status_code"))
    return log.withColumn("u", u)


def response_unpack_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boxes and scores of each logged endpoint response; anything unusable gives empty lists."""
    (log,) = _tables(spark, tables_dir, "endpoint_log")
    return unpacked_log(log).select("request_id", "image_id", "u.ok", "u.boxes", "u.confidence")


def request_encode(images: DataFrame) -> DataFrame:
    """One scoring request per image with inline bytes: one-line base64 in a records envelope."""
    rows = images.filter(F.col("image_data").isNotNull())
    t = F.coalesce(F.col("conf_threshold"), F.lit(REMOTE_DEFAULT_THRESHOLD))
    return rows.select("image_id", base64_one_line(F.col("image_data")).alias("b64"), t.alias("threshold"),
                       encode_request(F.col("image_data"), t).alias("request_json"))


def request_encode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests for every upload that carries inline bytes."""
    (i,) = _tables(spark, tables_dir, "receipt_images")
    return request_encode(i)


def endpoint_error_rate_daily(log: DataFrame) -> DataFrame:
    """HTTP errors, unusable responses and empty answers per endpoint and UTC day."""
    u = unpacked_log(log)
    return u.groupBy("endpoint_name", utc_date(F.col("sent_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status_code") != 200).alias("n_http_error"),
        F.count_if((F.col("status_code") == 200) & ~F.col("u.ok")).alias("n_unusable"),
        F.count_if(F.col("u.ok") & (F.size("u.boxes") == 0)).alias("n_empty"),
    ).withColumn("error_rate", (F.col("n_http_error") + F.col("n_unusable")) / F.col("n_requests"))


def endpoint_error_rate_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoint failure rates per endpoint and day, unusable responses counted as failures."""
    (log,) = _tables(spark, tables_dir, "endpoint_log")
    return endpoint_error_rate_daily(log)


def endpoint_retry_chains(log: DataFrame) -> DataFrame:
    """Per image: the requests it took to get the first usable endpoint response.

    Requests are ordered by (sent_at, request_id); a response is usable when
    its status is 200 and its first prediction unpacks. The first usable
    request is found by one aggregate and the requests up to it are counted by
    a second, after a join on image_id, so no image's requests are gathered
    into one list and a much-retried image is combined before each shuffle.
    """
    u = unpacked_log(log).select("image_id", "request_id", "sent_at", "elapsed_ms",
                                 F.col("u.ok").alias("usable"))
    order = F.struct("sent_at", "request_id")
    first = u.filter("usable").groupBy("image_id").agg(F.min(order).alias("first"))
    j = u.join(first, "image_id", "left")
    upto = F.col("first").isNull() | (order <= F.col("first"))
    return j.groupBy("image_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(upto).alias("n_until_usable"),
        F.max(F.col("first.request_id")).alias("first_usable_request_id"),
        F.sum(F.when(upto, F.col("elapsed_ms"))).cast("long").alias("elapsed_ms_until_usable"),
        F.max(F.col("usable")).alias("usable"),
    )


def endpoint_retry_chains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per image, the endpoint requests it took to get a first usable response."""
    (log,) = _tables(spark, tables_dir, "endpoint_log")
    return endpoint_retry_chains(log)


def endpoint_latency_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th-percentile endpoint latency per endpoint and ISO week."""
    (log,) = _tables(spark, tables_dir, "endpoint_log")
    return log.groupBy("endpoint_name", utc_monday(F.col("sent_at")).alias("week")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.percentile_approx("elapsed_ms", 0.5, 10000).cast("int").alias("p50_ms"),
        F.percentile_approx("elapsed_ms", 0.95, 10000).cast("int").alias("p95_ms"),
    )


def endpoint_vs_local_agreement(log: DataFrame, detections: DataFrame) -> DataFrame:
    """Remote counts from each image's latest request against its latest local scoring."""
    order = F.struct(F.col("sent_at"), F.col("request_id"))
    latest = log.groupBy("image_id").agg(
        F.max_by(F.struct("conf_threshold", "status_code", "response_json"), order).alias("r"))
    u = unpack_response(F.col("r.response_json"), F.col("r.status_code"))
    remote = latest.select("image_id", F.col("r.conf_threshold").alias("t"), u.alias("u"))
    remote = remote.select("image_id", "t", F.col("u.ok").alias("remote_ok"),
                           F.size(det.kept_pairs(F.col("u.boxes"), F.col("u.confidence"), F.col("t"))).alias("n_remote"))
    local = det.latest_per_image(detections).select("image_id", "boxes", "confidence")
    both = remote.join(local, "image_id")
    n_local = F.size(det.kept_pairs(F.col("boxes"), F.col("confidence"), F.col("t")))
    return both.select("image_id", "remote_ok", "n_remote", n_local.alias("n_local")).withColumn(
        "diff", F.col("n_remote") - F.col("n_local"))


def endpoint_vs_local_agreement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection counts of each image's latest endpoint request against its latest local scoring."""
    log, d = _tables(spark, tables_dir, "endpoint_log", "detections")
    return endpoint_vs_local_agreement(log, d)
