"""Reports that follow a receipt detector over time and compare it with another one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchmind.functions.text import utc_monday
from batchmind.operators import detections as det
from batchmind.operators.quantiles import exact_quantiles
from batchmind.sources.tables import read_table

SCORE_RANGE = 1e-4
#: Share of their union that two boxes must have in common to count as the same receipt.
SAME_BOX_OVERLAP = 0.5


def detection_score_drift_weekly(detections: DataFrame, images: DataFrame) -> DataFrame:
    """Kept boxes per scoring and score quantiles per endpoint and week, with the change from the week before.

    Weeks start on Monday (UTC). A change is NULL where the calendar week before has no scoring.
    """
    keys, quantiles = ["endpoint_name", "week"], {"p10": 10, "p50": 50, "p90": 90}
    kept = det.confidence_filter(detections, images).select(
        "endpoint_name", utc_monday(F.col("scored_at")).alias("week"), "confidence")
    counts = kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_scored"),
                                     F.sum(F.size("confidence")).cast("long").alias("n_kept"))
    scores = kept.select(*keys, F.explode("confidence").alias("score"))
    weekly = counts.withColumn("boxes_per_image", F.col("n_kept") / F.col("n_scored")).join(
        exact_quantiles(scores, keys, "score", quantiles, SCORE_RANGE), keys, "left")
    before = Window.partitionBy("endpoint_name").orderBy("week")
    follows = F.lag("week").over(before) == F.date_sub("week", 7)
    measures = ["boxes_per_image", *quantiles]
    return weekly.select(*keys, "n_scored", "n_kept", *measures, *[
        F.when(follows, F.col(m) - F.lag(m).over(before)).alias(f"{m}_change") for m in measures])


def detection_score_drift_weekly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly drift of each detector's kept boxes and scores."""
    return detection_score_drift_weekly(read_table(spark, tables_dir, "detections"),
                                        read_table(spark, tables_dir, "receipt_images"))


def usable_box(box: Column) -> Column:
    """Whether a box has four finite numbers and an area."""
    sides = [F.try_element_at(box, F.lit(i)) for i in range(1, 5)]
    usable = (sides[2] > 0) & (sides[3] > 0)
    for side in sides:
        usable = usable & ~F.isnan(side) & (F.abs(side) < float("inf"))
    return F.coalesce(usable, F.lit(False))


def same_receipt(a: Column, b: Column) -> Column:
    """Whether two usable centre-size boxes share at least half of the area of their union."""
    def shared(centre: int, size: int) -> Column:
        ends = [(box[centre] - box[size] / 2, box[centre] + box[size] / 2) for box in (a, b)]
        return F.greatest(F.least(ends[0][1], ends[1][1]) - F.greatest(ends[0][0], ends[1][0]), F.lit(0.0))

    common = shared(0, 2) * shared(1, 3)
    return common >= SAME_BOX_OVERLAP * (a[2] * a[3] + b[2] * b[3] - common)


def detector_switch_comparison(serving: DataFrame, candidate: DataFrame, images: DataFrame) -> DataFrame:
    """Receipts found by the endpoint in service against those of a candidate, per pair of endpoints.

    Compares each image's latest serving scoring with the candidate's latest
    one, both above the image's threshold. Boxes meet only those of their own
    image, within one row.
    """
    trial = candidate.groupBy("image_id", F.col("endpoint_name").alias("candidate_name")).agg(
        F.max_by(F.struct("boxes", "confidence"), "scored_at").alias("candidate"))
    both = det.latest_per_image(serving).join(trial, "image_id").join(det.image_thresholds(images), "image_id", "left")
    threshold = F.coalesce("threshold", F.lit(det.DEFAULT_THRESHOLD))

    def kept(boxes: str, scores: str) -> Column:
        return F.transform(det.kept_pairs(F.col(boxes), F.col(scores), threshold), lambda p: p["box"])

    rows = both.select("endpoint_name", "candidate_name", kept("boxes", "confidence").alias("old"),
                       kept("candidate.boxes", "candidate.confidence").alias("new"))
    rows = rows.withColumns({"good_old": F.filter("old", usable_box), "good_new": F.filter("new", usable_box)})
    found = F.size(F.filter("good_old", lambda a: F.exists("good_new", lambda b: same_receipt(a, b))))
    known = F.size(F.filter("good_new", lambda b: F.exists("good_old", lambda a: same_receipt(a, b))))
    return rows.groupBy("endpoint_name", "candidate_name").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.count_if(F.size("old") == F.size("new")).alias("n_same_count"),
        F.sum(F.size("old")).cast("long").alias("n_boxes"),
        F.sum(F.size("new")).cast("long").alias("n_candidate_boxes"),
        F.sum(found).cast("long").alias("n_found"),
        F.sum(F.size("new") - known).cast("long").alias("n_new"))


def detector_switch_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a detection endpoint on trial finds, against the endpoint in service."""
    return detector_switch_comparison(*(read_table(spark, tables_dir, name)
                                        for name in ("detections", "shadow_detections", "receipt_images")))
