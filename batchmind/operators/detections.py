"""Detection-table operators, all native: higher-order array functions, no Python.

A scoring is one detector run on one image, keyed by (image_id,
endpoint_name, scored_at). Its ``boxes`` and ``confidence`` lists are paired
by box position: a box without a score at its position has no score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchmind.functions.boxes import (
    DEFAULT_THRESHOLD,
    box_corners,
    box_label,
    score_text,
    threshold_or_default,
)
from batchmind.functions.images import header_size, resolve_source

SCORING_KEY = ["image_id", "endpoint_name", "scored_at"]


def _empty(col: Column) -> Column:
    return F.coalesce(col, F.array())


def scored_pairs(boxes: Column, scores: Column) -> Column:
    """array<struct<box, score>> over box positions; missing scores are NULL."""
    return F.transform(_empty(boxes), lambda b, i: F.struct(
        b.alias("box"), F.try_element_at(scores, i + 1).alias("score")))


def kept_pairs(boxes: Column, scores: Column, threshold: Column) -> Column:
    """Pairs whose score is a number strictly above the threshold, in order."""
    return F.filter(scored_pairs(boxes, scores), lambda p: p["score"].isNotNull()
                    & ~F.isnan(p["score"]) & (p["score"] > threshold))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP."""
    return F.unix_micros(ts)


def image_thresholds(images: DataFrame, default: float = DEFAULT_THRESHOLD) -> DataFrame:
    """(image_id, threshold) with the default for NULL or NaN thresholds."""
    return images.select("image_id", threshold_or_default(F.col("conf_threshold"), default).alias("threshold"))


def image_sizes(images: DataFrame) -> DataFrame:
    """(image_id, width, height) read from the header of each upload's inline bytes.

    Only the header is read, and only three narrow columns leave the scan,
    so joining sizes onto detections never moves image bytes.
    """
    src = resolve_source(F.col("image_data"), F.col("image_b64"), F.col("image_path"))
    size = header_size(src["data"])
    return images.select("image_id", size["width"].alias("width"), size["height"].alias("height"))


def confidence_filter(detections: DataFrame, images: DataFrame) -> DataFrame:
    """Per scoring: the threshold and the kept boxes and scores, as aligned lists."""
    dets = detections.distinct()
    t = image_thresholds(images)
    joined = dets.join(t, "image_id", "left").withColumn(
        "threshold", F.coalesce(F.col("threshold"), F.lit(DEFAULT_THRESHOLD)))
    kept = kept_pairs(F.col("boxes"), F.col("confidence"), F.col("threshold"))
    return joined.select(
        *SCORING_KEY, "threshold",
        F.transform(kept, lambda p: p["box"]).alias("boxes"),
        F.transform(kept, lambda p: p["score"]).alias("confidence"),
        F.size(_empty(F.col("boxes"))).alias("n_in"),
    )


def explode_detections(scorings: DataFrame) -> DataFrame:
    """One row per position up to the longer list; one all-NULL row when empty."""
    n = F.greatest(F.size(_empty(F.col("boxes"))), F.size(_empty(F.col("confidence"))))
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1))
    rows = scorings.select(*SCORING_KEY, "boxes", "confidence", F.explode_outer(idx).alias("box_index"))
    box = F.try_element_at(F.col("boxes"), F.col("box_index") + 1)
    return rows.select(
        *SCORING_KEY,
        F.col("box_index").cast("int").alias("box_index"),
        *[F.try_element_at(box, F.lit(k + 1)).alias(name) for k, name in enumerate(("xc", "yc", "w", "h"))],
        F.try_element_at(F.col("confidence"), F.col("box_index") + 1).alias("confidence"),
    )


def detections_explode(detections: DataFrame) -> DataFrame:
    return explode_detections(detections.distinct())


def kept_detections(filtered: DataFrame) -> DataFrame:
    """One row per kept pair with box_index its position among kept pairs."""
    rows = filtered.select(*SCORING_KEY, F.posexplode_outer(F.arrays_zip(
        F.col("boxes").alias("box"), F.col("confidence").alias("score"))).alias("box_index", "pair"))
    return rows.select(*SCORING_KEY, F.col("box_index").cast("int").alias("box_index"),
                       F.col("pair.box").alias("box"), F.col("pair.score").alias("score"))


def collect_detections(kept: DataFrame) -> DataFrame:
    """Gather kept pairs back into aligned lists ordered by box_index; empty lists if none."""
    item = F.when(F.col("box_index").isNotNull(), F.struct("box_index", "box", "score"))
    grouped = kept.groupBy(*SCORING_KEY).agg(F.sort_array(F.collect_list(item)).alias("items"))
    return grouped.select(
        *SCORING_KEY,
        F.transform("items", lambda p: p["box"]).alias("boxes"),
        F.transform("items", lambda p: p["score"]).alias("confidence"),
    )


def summary_text(n: Column) -> Column:
    """A short sentence with the count; NULL when nothing was found."""
    return F.when(n > 0, F.format_string("Detected %d receipt(s).", n))


def detection_count(filtered: DataFrame) -> DataFrame:
    n = F.size(F.col("confidence"))
    return filtered.select(*SCORING_KEY, n.alias("n_receipts"), summary_text(n).alias("summary"))


def corners_of_exploded(exploded: DataFrame, sizes: DataFrame) -> DataFrame:
    """Integer corners for each exploded box, clipped to its image's size."""
    rows = exploded.filter(F.col("box_index").isNotNull()).join(sizes, "image_id", "left")
    c = box_corners(F.col("xc"), F.col("yc"), F.col("w"), F.col("h"), F.col("width"), F.col("height"))
    return rows.select(*SCORING_KEY, "box_index", c["x1"].alias("x1"), c["y1"].alias("y1"),
                       c["x2"].alias("x2"), c["y2"].alias("y2"))


def labels_of_exploded(exploded: DataFrame, class_name: str | None = None) -> DataFrame:
    rows = exploded.filter(F.col("box_index").isNotNull())
    cls = None if class_name is None else F.lit(class_name)
    return rows.select(*SCORING_KEY, "box_index", score_text(F.col("confidence")).alias("score_text"),
                       box_label(F.col("confidence"), cls).alias("label"))


SWEEP_STEPS = 20


def threshold_sweep(detections: DataFrame, steps: int = SWEEP_STEPS) -> DataFrame:
    """Boxes and scorings kept at thresholds k/steps, per endpoint, in one pass.

    Each scoring computes its kept count at every threshold as an array; the
    per-endpoint sums are plain aggregates with map-side combine, and the grid
    is unpivoted only after the shuffle.
    """
    dets = detections.distinct()
    pairs = F.filter(scored_pairs(F.col("boxes"), F.col("confidence")),
                     lambda p: p["score"].isNotNull() & ~F.isnan(p["score"]))
    thresholds = [k / steps for k in range(steps)]
    def above(t):
        return lambda p: p["score"] > F.lit(t)

    counts = dets.select("endpoint_name", F.array(*[F.size(F.filter(pairs, above(t))) for t in thresholds]).alias("c"))
    aggs = []
    for k in range(steps):
        aggs.append(F.sum(F.col("c")[k]).alias(f"b{k}"))
        aggs.append(F.count_if(F.col("c")[k] > 0).alias(f"s{k}"))
    per = counts.groupBy("endpoint_name").agg(F.count(F.lit(1)).alias("n_scorings"), *aggs)
    grid = F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"b{k}").cast("long").alias("n_boxes"),
                              F.col(f"s{k}").cast("long").alias("n_scorings_with_box"))
                     for k, t in enumerate(thresholds)])
    return per.select("endpoint_name", "n_scorings", F.explode(grid).alias("g")).select(
        "endpoint_name", "g.threshold", "g.n_boxes", "g.n_scorings_with_box", "n_scorings")


def latest_per_image(detections: DataFrame) -> DataFrame:
    """The newest scoring of each image (ties: endpoint_name ascending).

    One aggregate both picks the row and counts distinct scorings; repeats do
    not need a separate de-duplication pass.
    """
    order = F.struct((-epoch_micros(F.col("scored_at"))).alias("t"), F.col("endpoint_name").alias("e"))
    best = F.min_by(F.struct("endpoint_name", "scored_at", "boxes", "confidence"), order)
    out = detections.groupBy("image_id").agg(
        best.alias("b"),
        F.count_distinct(F.struct("endpoint_name", "scored_at", "boxes", "confidence")).cast("int").alias("n_scorings"))
    return out.select("image_id", "b.endpoint_name", "b.scored_at", "b.boxes", "b.confidence", "n_scorings")


def geometry_quality(detections: DataFrame, sizes: DataFrame) -> DataFrame:
    """Malformed detector output per endpoint, counted per scoring or per box."""
    d = detections.distinct().join(sizes, "image_id", "left")
    boxes = _empty(F.col("boxes"))

    def corners(b):
        return box_corners(F.try_element_at(b, F.lit(1)), F.try_element_at(b, F.lit(2)),
                           F.try_element_at(b, F.lit(3)), F.try_element_at(b, F.lit(4)),
                           F.col("width"), F.col("height"))

    def count(pred):
        return F.aggregate(boxes, F.lit(0), lambda acc, b: acc + F.when(pred(b), 1).otherwise(0))

    has_nan = lambda b: F.exists(b, lambda x: F.isnan(x))
    no_area = lambda b: (corners(b)["x1"].isNotNull()
                         & ((corners(b)["x2"] <= corners(b)["x1"]) | (corners(b)["y2"] <= corners(b)["y1"])))
    unknown = F.col("width").isNull() | F.col("height").isNull()
    per = d.select(
        "endpoint_name",
        (F.col("boxes").isNull() | F.col("confidence").isNull()).alias("null_lists"),
        (F.col("boxes").isNotNull() & F.col("confidence").isNotNull()
         & (F.size("boxes") != F.size("confidence"))).alias("misaligned"),
        F.size(boxes).alias("n_boxes"),
        count(has_nan).alias("n_nan"),
        count(no_area).alias("n_no_area"),
        F.when(unknown, F.size(boxes)).otherwise(0).alias("n_unknown"),
    )
    return per.groupBy("endpoint_name").agg(
        F.count(F.lit(1)).alias("n_scorings"),
        F.count_if("null_lists").alias("n_null_lists"),
        F.count_if("misaligned").alias("n_misaligned"),
        F.sum("n_boxes").cast("long").alias("n_boxes"),
        F.sum("n_nan").cast("long").alias("n_nan"),
        F.sum("n_no_area").cast("long").alias("n_no_area"),
        F.sum("n_unknown").cast("long").alias("n_unknown_size"),
    )
