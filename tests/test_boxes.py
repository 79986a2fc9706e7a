"""Box geometry, score labels and the confidence filter on small made-up rows."""

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchmind.functions.boxes import box_corners, score_text
from batchmind.operators import detections as det
from batchmind.sources.tables import DETECTIONS, RECEIPT_IMAGES, read_table

NAN = float("nan")


def test_box_corners_follow_truncate_then_clip(spark):
    # (xc, yc, w, h, image width, image height) -> (x1, y1, x2, y2); None means all four NULL.
    cases = [
        ((50.0, 40.0, 20.0, 10.0, 100, 80), (40, 35, 60, 45)),
        ((10.9, 10.9, 5.9, 5.9, 100, 80), (7, 7, 12, 12)),
        ((2.0, 2.0, 9.0, 9.0, 100, 80), (0, 0, 6, 6)),
        ((95.0, 75.0, 20.0, 20.0, 100, 80), (85, 65, 100, 80)),
        ((50.0, 40.0, 0.9, 10.0, 100, 80), (50, 35, 50, 45)),
        ((150.0, 40.0, 20.0, 10.0, 100, 80), (140, 35, 100, 45)),
        ((-20.0, 40.0, 10.0, 10.0, 100, 80), (0, 35, -15, 45)),
        ((-3.7, -2.2, 3.0, 3.0, 100, 80), (0, 0, -1, 0)),
        ((NAN, 40.0, 10.0, 10.0, 100, 80), None),
        ((None, 40.0, 10.0, 10.0, 100, 80), None),
        ((50.0, 40.0, 10.0, 10.0, None, None), None),
    ]
    schema = "k int, xc double, yc double, w double, h double, img_w int, img_h int"
    df = spark.createDataFrame([(i, *args) for i, (args, _) in enumerate(cases)], schema)
    c = box_corners(*(F.col(n) for n in ("xc", "yc", "w", "h", "img_w", "img_h")))
    got = {r.k: (r.x1, r.y1, r.x2, r.y2) for r in df.select("k", c.alias("c")).select("k", "c.*").collect()}
    for i, (_, want) in enumerate(cases):
        assert got[i] == (want or (None, None, None, None)), (i, got[i], want)


def test_score_text_rounds_exact_value_half_even(spark):
    fixed = {0.125: "0.12", 0.375: "0.38", 0.1: "0.10", 0.165: "0.17", 0.0: "0.00", 1.0: "1.00",
             0.995: "0.99", 0.005: "0.01"}
    rng = random.Random(7)
    values = list(fixed) + [rng.random() for _ in range(3000)] + [k / 1000 for k in range(1001)]
    values += [k / 64 for k in range(65)] + [k / 200 for k in range(201)]
    df = spark.createDataFrame([(v,) for v in values] + [(NAN,), (None,)], "s double")
    got = {(r.s if r.s is None or not math.isnan(r.s) else "nan"): r.t
           for r in df.select("s", score_text(F.col("s")).alias("t")).collect()}
    for v in values:
        # Python's %-formatting rounds the exact binary value, ties to even.
        assert got[v] == "%.2f" % v, (v, got[v])
    for v, text in fixed.items():
        assert got[v] == text
    assert got["nan"] is None and got[None] is None


def _ts(minute):
    return dt.datetime(2025, 3, 1, 12, minute)


def _images(spark, thresholds):
    rows = [(i, "S1", None, None, None, t, _ts(0)) for i, t in thresholds.items()]
    return spark.createDataFrame(rows, RECEIPT_IMAGES)


def test_confidence_filter_edge_rows(spark):
    box = [1.0, 2.0, 3.0, 4.0]
    rows = [
        (1, "e", [box, box, box], [0.9, 0.2], _ts(1)),          # one score fewer than boxes
        (2, "e", [box, box], [0.1, 0.100001], _ts(1)),          # a score exactly at the default threshold
        (3, "e", None, None, _ts(1)),                           # both lists NULL
        (4, "e", [], [], _ts(1)),                               # empty lists
        (5, "e", [box, box], [NAN, 0.7], _ts(1)),               # NaN score
        (6, "e", [box], [0.5], _ts(1)),                         # threshold of its own
        (6, "e", [box], [0.5], _ts(1)),                         # exact repeat
    ]
    dets = spark.createDataFrame(rows, DETECTIONS)
    images = _images(spark, {1: None, 2: None, 3: 0.3, 4: 0.3, 5: NAN, 6: 0.5})
    out = {r.image_id: r for r in det.confidence_filter(dets, images).collect()}
    assert len(out) == 6
    assert out[1].threshold == 0.1 and out[1].confidence == [0.9, 0.2] and len(out[1].boxes) == 2
    assert out[1].n_in == 3
    assert out[2].confidence == [0.100001]
    assert out[3].boxes == [] and out[3].confidence == [] and out[3].n_in == 0
    assert out[4].boxes == [] and out[4].n_in == 0
    assert out[5].threshold == 0.1 and out[5].confidence == [0.7]
    assert out[6].threshold == 0.5 and out[6].confidence == []


def test_collect_undoes_explode_and_keeps_empty_scorings(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    dets = read_table(spark, tables, "detections")
    images = read_table(spark, tables, "receipt_images")
    filtered = det.confidence_filter(dets, images).select(*det.SCORING_KEY, "boxes", "confidence")
    again = det.collect_detections(det.kept_detections(filtered))
    assert filtered.count() == again.count()
    assert filtered.exceptAll(again).count() == 0 and again.exceptAll(filtered).count() == 0
    assert again.filter(F.size("boxes") == 0).count() > 0


def test_detection_count_has_no_summary_at_zero(spark):
    box = [1.0, 2.0, 3.0, 4.0]
    dets = spark.createDataFrame([(1, "e", [box, box], [0.9, 0.95], _ts(1)),
                                  (2, "e", [box], [0.05], _ts(1))], DETECTIONS)
    filtered = det.confidence_filter(dets, _images(spark, {1: None, 2: None}))
    out = {r.image_id: r for r in det.detection_count(filtered).collect()}
    assert out[1].n_receipts == 2 and "2" in out[1].summary
    assert out[2].n_receipts == 0 and out[2].summary is None


def test_filter_and_box_math_stay_native(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    dets = read_table(spark, tables, "detections")
    images = read_table(spark, tables, "receipt_images")
    exploded = det.detections_explode(det.confidence_filter(dets, images))
    plans = [det.confidence_filter(dets, images), det.corners_of_exploded(exploded, det.image_sizes(images)),
             det.labels_of_exploded(exploded)]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in text and "ArrowEval" not in text, text


def test_corner_schema_is_integer(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0, 1.0, 5, 5)], "xc double, yc double, w double, h double, img_w int, img_h int")
    c = df.select(box_corners(*(F.col(n) for n in ("xc", "yc", "w", "h", "img_w", "img_h"))).alias("c")).schema["c"]
    assert all(f.dataType == T.IntegerType() for f in c.dataType.fields)
