"""Jobs over receipt uploads: sources, decoding, crops, archives, detection, extraction."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmind.backends.detectors import HashingDetectorSpec, HashingEndpointSpec
from batchmind.functions.boxes import DEFAULT_THRESHOLD, REMOTE_DEFAULT_THRESHOLD, box_label, threshold_or_default
from batchmind.functions.images import image_format
from batchmind.operators import detections as det
from batchmind.operators import extraction as ex
from batchmind.operators import images as im
from batchmind.operators.persist import materialize, write_table
from batchmind.operators.remote import score_remote
from batchmind.session import run_dir
from batchmind.sources.named_files import write_named_files
from batchmind.sources.tables import read_table


def _images(spark, tables_dir):
    return read_table(spark, tables_dir, "receipt_images")


def image_source_resolve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each upload's resolved source: kind, inline bytes, path and error."""
    return im.resolved(_images(spark, tables_dir)).select("image_id", "src.*")


def classify_sources(images: DataFrame) -> DataFrame:
    """Source kind, threshold and 'no_source' error per upload, without decoding."""
    kind = (F.when(F.col("image_data").isNotNull(), F.lit("bytes"))
            .when(F.col("image_b64").isNotNull(), F.lit("base64"))
            .when(F.col("image_path").isNotNull(), F.lit("path")))
    return images.select(
        "image_id", "shop_code", kind.alias("source_kind"),
        threshold_or_default(F.col("conf_threshold")).alias("threshold"),
        F.when(kind.isNull(), F.lit("no_source")).alias("error"), "uploaded_at")


def image_ingest(spark: SparkSession, images: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Write the image source table and a quarantine of uploads without a source."""
    out = classify_sources(images)
    write_table(out, target)
    table = spark.read.parquet(target)
    write_table(table.filter(F.col("error").isNotNull()), quarantine)
    return table


def image_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload source kinds and thresholds written, with a quarantine of uploads without a source."""
    base = run_dir(spark, "image_ingest")
    return image_ingest(spark, _images(spark, tables_dir), os.path.join(base, "sources"),
                        os.path.join(base, "quarantine"))


def image_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BGR pixels, size and checksum of every upload with inline bytes, or 'decode_failed'."""
    return im.decode_images(_images(spark, tables_dir))


def image_channel_swap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable upload's pixels in red-green-blue order."""
    return im.swapped_images(_images(spark, tables_dir))


def image_encode_job(spark: SparkSession, tables_dir: str, fmt: str = "png") -> DataFrame:
    """Every decodable upload re-encoded (PNG by default) with its one-line base64."""
    return im.encoded_images(_images(spark, tables_dir), fmt)


def boxes_per_image(detections: DataFrame, images: DataFrame, with_labels: bool = False) -> DataFrame:
    """Per image: the kept boxes of all its scorings, as one small sorted array.

    ``items`` holds struct(endpoint_name, scored_at, box_index, box[, label])
    ordered by scoring and then box position. Corners are left to the pixel
    task, which knows each image's decoded size, so the image bytes are read
    once, joined once per image, and decoded once for all its scorings.
    """
    kept = det.kept_detections(det.confidence_filter(detections, images)).filter(F.col("box_index").isNotNull())
    fields = [F.col("endpoint_name"), F.col("scored_at"), F.col("box_index"), F.col("box")]
    if with_labels:
        fields.append(box_label(F.col("score")).alias("label"))
    return kept.groupBy("image_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("items"))


def with_bytes(per_image: DataFrame, images: DataFrame) -> DataFrame:
    """Per-image box lists joined to the images' resolved inline bytes."""
    data = im.resolved(images).select("image_id", F.col("src.data").alias("data")).filter(F.col("data").isNotNull())
    return per_image.join(data, "image_id")


def image_crop_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One crop per kept box with area, with its size and pixel checksum."""
    i = _images(spark, tables_dir)
    d = read_table(spark, tables_dir, "detections")
    return ex.crops_from_table(with_bytes(boxes_per_image(d, i), i))


def crop_archives(detections: DataFrame, images: DataFrame) -> DataFrame:
    """One ZIP of crops per scoring that has any, built next to the pixels."""
    return ex.crops_from_table(with_bytes(boxes_per_image(detections, images), images), archive=True)


def crop_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scoring, a deterministic ZIP of its crops in box order."""
    return crop_archives(read_table(spark, tables_dir, "detections"), _images(spark, tables_dir))


def archive_file_name(image_id: Column, endpoint_name: Column, scored_at: Column) -> Column:
    """File name of a scoring's archive, another one for every key: the time counts microseconds since 1970 (UTC)."""
    return F.concat_ws("_", image_id, F.url_encode(endpoint_name), F.concat(F.unix_micros(scored_at), F.lit(".zip")))


def write_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Write each archive as one file in ``folder``; rows of key, path and size.

    Either all files appear, each complete, or the job fails and leaves none. A
    rerun replaces them. ``archives`` is read twice, so it should be a written table.
    """
    name = archive_file_name(F.col("image_id"), F.col("endpoint_name"), F.col("scored_at"))
    write_named_files(archives.select(name.alias("name"), F.col("archive").alias("content")), folder)
    return archives.select("image_id", "endpoint_name", "scored_at", F.concat(F.lit(folder.rstrip("/") + "/"), name).alias("path"),
                           F.col("archive_size").alias("size"))


def archive_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scoring's crop archive written as one file, with the written paths and sizes."""
    archives = crop_archive_job(spark, tables_dir).withColumn("archive_size", F.octet_length("archive").cast("long"))
    return write_archives(materialize(archives, spark, "archive_sink"), os.path.join(run_dir(spark, "archive_sink"), "archives"))


def image_annotate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A copy of each decodable image per scoring with its kept boxes outlined, and label placements."""
    i = _images(spark, tables_dir)
    d = read_table(spark, tables_dir, "detections")
    return ex.annotate_from_table(with_bytes(boxes_per_image(d, i, with_labels=True), i))


def detection_requests(images: DataFrame, default: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per upload: source kind, inline bytes, path, threshold (default when NULL or NaN) and resolve error."""
    r = im.resolved(images)
    return r.select("image_id", F.col("src.source_kind").alias("kind"), F.col("src.data").alias("data"),
                    F.col("src.path").alias("path"),
                    threshold_or_default(F.col("conf_threshold"), default).alias("threshold"),
                    F.col("src.error").alias("resolve_error"))


def detect_objects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload scored by the test detector, loaded once per worker."""
    return ex.detect(detection_requests(_images(spark, tables_dir)), HashingDetectorSpec())


def detect_objects_remote_job(spark: SparkSession, tables_dir: str,
                              endpoint: str = "receipt-detector-a") -> DataFrame:
    """Every upload with inline bytes scored on a remote endpoint through the test transport."""
    r = im.resolved(_images(spark, tables_dir)).filter(F.col("src.data").isNotNull())
    t = F.coalesce(F.col("conf_threshold"), F.lit(REMOTE_DEFAULT_THRESHOLD))
    rows = r.select("image_id", F.col("src.data").alias("data"), t.alias("threshold"))
    return score_remote(rows, HashingEndpointSpec(), endpoint)


def receipt_extraction(spark: SparkSession, images: DataFrame, target: str, archive_dir: str,
                       spec=HashingDetectorSpec()) -> DataFrame:
    """Full extraction per image, written once to ``target`` with archives in ``archive_dir``."""
    out = ex.extract_receipts(detection_requests(images), spec, archive_dir)
    write_table(out, target)
    return spark.read.parquet(target)


def receipt_extraction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full receipt extraction per upload: count, summary, annotated image, crops and archive."""
    base = run_dir(spark, "receipt_extraction")
    return receipt_extraction(spark, _images(spark, tables_dir), os.path.join(base, "results"),
                              os.path.join(base, "archives"))


MANIFEST_COLUMNS = ["image_id", "error", "n_receipts", "summary", "n_crops", "crop_checksum_sum", "entry_names"]


def receipt_extraction_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt extraction per upload without the drawn image: counts, checksums and entries."""
    return receipt_extraction_job(spark, tables_dir).select(*MANIFEST_COLUMNS)


def image_content_dedupe(images: DataFrame) -> DataFrame:
    """Groups of uploads with identical resolved bytes (at least two per group).

    The bytes are read twice. The first pass writes a small table of digests
    and lengths, which is grouped to find candidate duplicates; the second
    reads only the candidates' bytes, and grouping on the bytes themselves
    keeps the comparison exact. Map-side combining folds hot groups before
    each shuffle.
    """
    data = im.resolved(images).select("image_id", F.col("src.data").alias("data")).filter(F.col("data").isNotNull())
    keyed = materialize(
        data.select("image_id", F.sha2(F.col("data"), 256).alias("digest"), F.length("data").alias("length")),
        images.sparkSession, "image_digests")
    dup = keyed.groupBy("digest", "length").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
    cand = keyed.join(dup.select("digest", "length"), ["digest", "length"], "left_semi").select("image_id")
    rows = data.join(cand, "image_id", "left_semi")
    g = rows.groupBy("data").agg(F.count(F.lit(1)).alias("n_images"), F.min("image_id").alias("first_image_id"),
                                 F.sort_array(F.collect_list("image_id")).alias("image_ids"))
    return g.filter(F.col("n_images") >= 2).select(
        "first_image_id", "n_images", "image_ids", F.length("data").cast("long").alias("length"))


def image_content_dedupe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of uploads whose resolved bytes are identical."""
    return image_content_dedupe(_images(spark, tables_dir))


def image_dimension_profile(images: DataFrame) -> DataFrame:
    """Per shop and format: uploads, decode failures and decoded sizes (no pixels leave the workers)."""
    r = im.resolved(images)
    dec = im.inspect_column(F.col("src.data"))
    rows = r.select("shop_code", image_format(F.col("src.data")).alias("format"),
                    F.when(F.col("src.data").isNotNull(), dec).alias("d"))
    ok = F.col("d.error").isNull() & F.col("d").isNotNull()
    return rows.groupBy("shop_code", "format").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.count_if(F.col("d.error").isNotNull()).alias("n_failed"),
        F.min(F.when(ok, F.col("d.width"))).alias("min_width"),
        F.max(F.when(ok, F.col("d.width"))).alias("max_width"),
        F.min(F.when(ok, F.col("d.height"))).alias("min_height"),
        F.max(F.when(ok, F.col("d.height"))).alias("max_height"),
        F.avg(F.when(ok, F.col("d.width") * F.col("d.height"))).alias("avg_pixels"),
    )


def image_dimension_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload formats, decode failures and sizes per shop."""
    return image_dimension_profile(_images(spark, tables_dir))


def image_file_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inline uploads written as image files and scanned back with a file-name filter."""
    from batchmind.sources.image_files import export_image_files, scan_image_files

    folder = os.path.join(run_dir(spark, "image_files"), "images")
    export_image_files(spark, _images(spark, tables_dir), folder)
    return scan_image_files(spark, folder)
