"""Image jobs at sf0.01 against a plain Python version built here from the definitions.

The decoder below is written for this test only (zlib and NumPy), so the
library's codec is checked against an independent reading of PNG and PPM.
"""

import base64
import binascii
import math
import os
import re
import struct
import zlib

import numpy as np
import pandas as pd
import pytest

from batchmind.operators.images import draw_score
from batchmind.plans import detections as det_jobs
from batchmind.plans import images as img_jobs

B64_SPACE = re.compile(r"[ \t\n\r\f\v]+")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    """The sf0.01 tables, and the small tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def resolve(data, b64, path):
    """(kind, bytes) with inline data first, strict base64 next, then the path."""
    if data is not None:
        return "bytes", bytes(data)
    if b64 is not None:
        compact = B64_SPACE.sub("", b64)
        if len(compact) % 4 or not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", compact):
            return "base64", None
        try:
            return "base64", base64.b64decode(compact, validate=True)
        except binascii.Error:
            return "base64", None
    if path is not None:
        return "path", None
    return None, None


def paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def decode_png(buf):
    if buf[:8] != b"\x89PNG\r\n\x1a\n":
        return None
    pos, idat, head = 8, b"", None
    while True:
        if pos + 8 > len(buf):
            return None
        n, kind = struct.unpack(">I4s", buf[pos:pos + 8])
        body = buf[pos + 8:pos + 8 + n]
        crc = buf[pos + 8 + n:pos + 12 + n]
        if len(body) < n or len(crc) < 4 or zlib.crc32(kind + body) != struct.unpack(">I", crc)[0]:
            return None
        if kind == b"IHDR":
            head = struct.unpack(">IIBBBBB", body)
        elif kind == b"IDAT":
            idat += body
        elif kind == b"IEND":
            break
        pos += 12 + n
    if head is None:
        return None
    w, h, depth, color, _, _, interlace = head
    if depth != 8 or color != 2 or interlace != 0:
        return None
    try:
        raw = zlib.decompress(idat)
    except zlib.error:
        return None
    stride = 3 * w
    if len(raw) != h * (stride + 1):
        return None
    out = bytearray(h * stride)
    prev = bytearray(stride)
    for y in range(h):
        ftype = raw[y * (stride + 1)]
        line = bytearray(raw[y * (stride + 1) + 1:(y + 1) * (stride + 1)])
        for x in range(stride):
            a = line[x - 3] if x >= 3 else 0
            b = prev[x]
            c = prev[x - 3] if x >= 3 else 0
            add = {0: 0, 1: a, 2: b, 3: (a + b) // 2, 4: paeth(a, b, c)}.get(ftype)
            if add is None:
                return None
            line[x] = (line[x] + add) & 0xFF
        out[y * stride:(y + 1) * stride] = line
        prev = line
    return h, w, bytes(np.frombuffer(bytes(out), np.uint8).reshape(h, w, 3)[:, :, ::-1].tobytes())


def decode_ppm(buf):
    m = re.match(rb"P6\s+(\d+)\s+(\d+)\s+(\d+)\s", buf)
    if not m or int(m.group(3)) != 255:
        return None
    w, h = int(m.group(1)), int(m.group(2))
    body = buf[m.end():]
    if len(body) != w * h * 3:
        return None
    return h, w, np.frombuffer(body, np.uint8).reshape(h, w, 3)[:, :, ::-1].tobytes()


def decode(buf):
    if buf is None:
        return None
    return decode_png(buf) if buf[:4] == b"\x89PNG" else (decode_ppm(buf) if buf[:2] == b"P6" else None)


def checksum(pixels):
    a = np.frombuffer(pixels, np.uint8).astype(np.int64)
    return int((a * np.arange(1, len(a) + 1, dtype=np.int64)).sum())


def header_size(buf):
    if buf is None:
        return None
    if buf[:8] == b"\x89PNG\r\n\x1a\n" and len(buf) >= 24:
        return struct.unpack(">II", buf[16:24])
    m = re.match(rb"P6(?:\s+|#[^\n]*\n)+(\d+)(?:\s+|#[^\n]*\n)+(\d+)\s", buf[:128])
    return (int(m.group(1)), int(m.group(2))) if m else None


def detector(h, w, pixels, t):
    """The deterministic test detector, from its definition."""
    b = sum(pixels) % 256
    boxes, scores = [], []
    for k in range((b + w + h) % 5):
        s = ((5 * b + 29 * k) % 64) / 64
        if s > t:
            boxes.append([float((7 * b + 13 * k) % (w + 16) - 8 + k / 4), float((11 * b + 5 * k) % (h + 8) - 3.5),
                          float((b + 3 * k) % 23 + 0.75), float((3 * b + k) % 19 + 0.5)])
            scores.append(s)
    return boxes, scores


def corners(box, w, h):
    if w is None or any(v is None or math.isnan(v) for v in box):
        return None
    xc, yc, bw, bh = (math.trunc(v) for v in box)
    return (max(0, math.trunc(xc - bw / 2)), max(0, math.trunc(yc - bh / 2)),
            min(w, math.trunc(xc + bw / 2)), min(h, math.trunc(yc + bh / 2)))


def threshold(t):
    return 0.1 if t is None or (isinstance(t, float) and math.isnan(t)) else t


@pytest.fixture(scope="module")
def uploads(tables):
    imgs = table(tables, "receipt_images")
    rows = {}
    for r in imgs.itertuples():
        kind, data = resolve(r.image_data, r.image_b64, r.image_path)
        if kind == "path" and os.path.isfile(r.image_path):
            with open(r.image_path, "rb") as fh:
                file_bytes = fh.read()
        else:
            file_bytes = None
        rows[r.image_id] = dict(kind=kind, data=data, file=file_bytes, t=r.conf_threshold,
                                decoded=decode(data), size=header_size(data))
    return rows


def test_decode_matches_independent_decoder(spark, tables, uploads):
    got = img_jobs.image_decode_job(spark, tables).toPandas().set_index("image_id")
    want = {k: u for k, u in uploads.items() if u["data"] is not None}
    assert set(got.index) == set(want)
    n_ok = 0
    for k, u in want.items():
        row = got.loc[k]
        if u["decoded"] is None:
            assert row.error == "decode_failed" and pd.isna(row.height), k
        else:
            h, w, px = u["decoded"]
            assert row.error is None and (row.height, row.width, row["mode"], row.n_channels) == (h, w, "BGR", 3), k
            assert bytes(row.data) == px and row.checksum == checksum(px), k
            n_ok += 1
    assert n_ok > 0


def test_detect_objects_matches_definition(spark, tables, uploads):
    got = img_jobs.detect_objects_job(spark, tables).toPandas().set_index("image_id")
    assert set(got.index) == set(uploads)
    for k, u in uploads.items():
        row = got.loc[k]
        src = u["data"] if u["kind"] != "path" else u["file"]
        d = decode(src)
        if u["kind"] is None:
            assert row.error == "no_source" and len(row.boxes) == 0, k
        elif d is None:
            assert row.error == "decode_failed" and len(row.boxes) == 0, k
        else:
            boxes, scores = detector(d[0], d[1], d[2], threshold(u["t"]))
            assert row.error is None, k
            assert [list(b) for b in row.boxes] == boxes and list(row.confidence) == scores, k


def kept_detections(tables, uploads):
    """(key, box_index, box, score) of kept pairs per distinct scoring."""
    dets = table(tables, "detections")
    seen, out = set(), []
    for r in dets.itertuples():
        key = (r.image_id, r.endpoint_name, r.scored_at)
        boxes = [] if r.boxes is None else [list(b) for b in r.boxes]
        scores = [] if r.confidence is None else list(r.confidence)
        sig = (key, repr(boxes), repr(scores))
        if sig in seen:
            continue
        seen.add(sig)
        u = uploads.get(r.image_id)
        t = threshold(u["t"]) if u else 0.1
        kept = [(b, scores[i]) for i, b in enumerate(boxes)
                if i < len(scores) and scores[i] is not None and not math.isnan(scores[i]) and scores[i] > t]
        out.extend((key, i, b, s) for i, (b, s) in enumerate(kept))
    return out


def test_corners_and_crops_match_definition(spark, tables, uploads):
    got_c = det_jobs.box_corners_job(spark, tables).toPandas()
    got_crops = img_jobs.image_crop_job(spark, tables).toPandas()
    c_index = {(r.image_id, r.endpoint_name, pd.Timestamp(r.scored_at), r.box_index): r for r in got_c.itertuples()}
    crop_index = {(r.image_id, r.endpoint_name, pd.Timestamp(r.scored_at), r.box_index): r for r in got_crops.itertuples()}
    dets = table(tables, "detections").drop_duplicates(subset=["image_id", "endpoint_name", "scored_at"])
    n_boxes = sum(max(len(b) if b is not None else 0, len(c) if c is not None else 0)
                  for b, c in zip(dets.boxes, dets.confidence))
    assert len(got_c) == n_boxes
    want_crops = 0
    for r in dets.itertuples():
        u = uploads.get(r.image_id)
        size = u["size"] if u else None
        boxes = [] if r.boxes is None else [list(b) + [None] * (4 - len(b)) for b in r.boxes]
        for i, box in enumerate(boxes):
            c = corners(box, *(size or (None, None)))
            row = c_index[(r.image_id, r.endpoint_name, pd.Timestamp(r.scored_at), i)]
            got = (row.x1, row.y1, row.x2, row.y2)
            assert got == (c or (None,) * 4) or (c is None and all(pd.isna(v) for v in got)), (r.image_id, i)
    for key, i, box, _ in kept_detections(tables, uploads):
        u = uploads.get(key[0])
        if not u or u["decoded"] is None:
            continue
        h, w, px = u["decoded"]
        c = corners(box, w, h)
        if c is None or c[2] <= c[0] or c[3] <= c[1]:
            assert (key[0], key[1], pd.Timestamp(key[2]), i) not in crop_index
            continue
        a = np.frombuffer(px, np.uint8).reshape(h, w, 3)[c[1]:c[3], c[0]:c[2]]
        row = crop_index[(key[0], key[1], pd.Timestamp(key[2]), i)]
        assert (row.width, row.height, row.checksum) == (c[2] - c[0], c[3] - c[1], checksum(a.tobytes())), key
        want_crops += 1
    assert want_crops == len(got_crops) and want_crops > 0


def test_extraction_manifest_matches_definition(spark, tables, uploads):
    got = img_jobs.receipt_extraction_manifest_job(spark, tables).toPandas().set_index("image_id")
    assert set(got.index) == set(uploads)
    for k, u in uploads.items():
        row = got.loc[k]
        d = decode(u["data"] if u["kind"] != "path" else u["file"])
        if u["kind"] is None or d is None:
            assert row.error is not None and row.n_receipts == 0 and row.n_crops == 0, k
            assert row.summary is None and len(row.entry_names) == 0, k
            continue
        h, w, px = d
        boxes, _ = detector(h, w, px, threshold(u["t"]))
        a = np.frombuffer(px, np.uint8).reshape(h, w, 3)
        crops = []
        for i, b in enumerate(boxes):
            c = corners(b, w, h)
            if c is not None and c[2] > c[0] and c[3] > c[1]:
                crops.append((i, checksum(a[c[1]:c[3], c[0]:c[2]].tobytes())))
        assert row.error is None and row.n_receipts == len(boxes), k
        assert (row.summary is None) == (len(boxes) == 0) and (not boxes or str(len(boxes)) in row.summary), k
        assert row.n_crops == len(crops) and row.crop_checksum_sum == sum(c for _, c in crops), k
        assert list(row.entry_names) == [f"receipt_{i + 1}.png" for i, _ in crops], k


def test_content_dedupe_groups_identical_bytes(spark, tables, uploads):
    groups = {}
    for k, u in uploads.items():
        if u["data"] is not None:
            groups.setdefault(u["data"], []).append(k)
    want = {min(ids): (len(ids), sorted(ids), len(data)) for data, ids in groups.items() if len(ids) >= 2}
    got = img_jobs.image_content_dedupe_job(spark, tables).toPandas().set_index("first_image_id")
    assert set(got.index) == set(want)
    for k, (n, ids, length) in want.items():
        row = got.loc[k]
        assert (row.n_images, list(row.image_ids), row.length) == (n, ids, length), k


def test_remote_scoring_matches_definition(spark, tables, uploads):
    got = img_jobs.detect_objects_remote_job(spark, tables).toPandas().set_index("image_id")
    want = {k: u for k, u in uploads.items() if u["data"] is not None}
    assert set(got.index) == set(want)
    n_failed = 0
    for k, u in want.items():
        row = got.loc[k]
        d = u["decoded"]
        if d is None:
            assert row.error == "decode_failed" and len(row.boxes) == 0, k
            continue
        h, w, px = d
        if (sum(px) % 256) % 13 == 0:
            assert row.error == "endpoint_failed" and len(row.boxes) == 0 and len(row.confidence) == 0, k
            n_failed += 1
            continue
        # pandas reads a NULL threshold as NaN; the tables hold no NaN thresholds.
        t = u["t"]
        boxes, scores = detector(h, w, px, 0.2 if t is None or math.isnan(t) else t)
        assert row.error is None, k
        assert [list(b) for b in row.boxes] == boxes and list(row.confidence) == scores, k


def test_geometry_quality_matches_definition(spark, tables, uploads):
    dets = table(tables, "detections")
    seen, rows = set(), []
    for r in dets.itertuples():
        boxes = None if r.boxes is None else [list(b) for b in r.boxes]
        conf = None if r.confidence is None else list(r.confidence)
        sig = (r.image_id, r.endpoint_name, r.scored_at, repr(boxes), repr(conf))
        if sig not in seen:
            seen.add(sig)
            rows.append((r.image_id, r.endpoint_name, boxes, conf))
    want = {}
    for image_id, ep, boxes, conf in rows:
        u = uploads.get(image_id)
        size = u["size"] if u else None
        c = want.setdefault(ep, dict(n_scorings=0, n_null_lists=0, n_misaligned=0, n_boxes=0, n_nan=0,
                                     n_no_area=0, n_unknown_size=0))
        c["n_scorings"] += 1
        c["n_null_lists"] += boxes is None or conf is None
        c["n_misaligned"] += boxes is not None and conf is not None and len(boxes) != len(conf)
        for b in boxes or []:
            c["n_boxes"] += 1
            c["n_nan"] += any(v is not None and math.isnan(v) for v in b)
            if size is None:
                c["n_unknown_size"] += 1
                continue
            k = corners((list(b) + [None] * 4)[:4], *size)
            c["n_no_area"] += k is not None and (k[2] <= k[0] or k[3] <= k[1])
    got = det_jobs.box_geometry_quality_job(spark, tables).toPandas().set_index("endpoint_name")
    assert set(got.index) == set(want)
    for ep, c in want.items():
        assert {k: int(got.loc[ep, k]) for k in c} == c, ep


def test_dimension_profile_matches_definition(spark, tables, uploads):
    imgs = table(tables, "receipt_images").set_index("image_id")
    want = {}
    for k, u in uploads.items():
        data = u["data"]
        fmt = "none" if data is None else ("png" if data[:8] == b"\x89PNG\r\n\x1a\n" else
                                           ("ppm" if data[:2] == b"P6" else "unknown"))
        g = want.setdefault((imgs.at[k, "shop_code"], fmt), dict(n=0, failed=0, dims=[]))
        g["n"] += 1
        if data is not None:
            if u["decoded"] is None:
                g["failed"] += 1
            else:
                g["dims"].append((u["decoded"][1], u["decoded"][0]))
    got = img_jobs.image_dimension_profile_job(spark, tables).toPandas().set_index(["shop_code", "format"])
    assert set(got.index) == set(want)
    for key, g in want.items():
        row = got.loc[key]
        assert (row.n_images, row.n_failed) == (g["n"], g["failed"]), key
        if g["dims"]:
            ws, hs = [d[0] for d in g["dims"]], [d[1] for d in g["dims"]]
            assert (row.min_width, row.max_width, row.min_height, row.max_height) == (min(ws), max(ws), min(hs), max(hs))
            assert abs(row.avg_pixels - sum(a * b for a, b in g["dims"]) / len(g["dims"])) < 1e-9
        else:
            assert pd.isna(row.avg_pixels) and pd.isna(row.min_width), key


def test_encoded_images_decode_back_to_their_pixels(spark, tables, uploads):
    got = img_jobs.image_encode_job(spark, tables).toPandas().set_index("image_id")
    want = {k: u["decoded"] for k, u in uploads.items() if u["data"] is not None and u["decoded"] is not None}
    assert set(got.index) == set(want)
    for k, d in want.items():
        row = got.loc[k]
        assert row.format == "png" and decode(bytes(row.bytes)) == d, k
        assert base64.b64decode(row.b64, validate=True) == bytes(row.bytes), k


def test_crop_archives_hold_the_crops_and_the_sink_writes_them(spark, tables, uploads):
    import io
    import zipfile

    crops = img_jobs.image_crop_job(spark, tables).toPandas()
    by_scoring = {}
    for r in crops.itertuples():
        by_scoring.setdefault((r.image_id, r.endpoint_name, pd.Timestamp(r.scored_at)), []).append(r)
    archives = img_jobs.crop_archive_job(spark, tables).toPandas()
    assert len(archives) == len(by_scoring)
    for r in archives.itertuples():
        want = sorted(by_scoring[(r.image_id, r.endpoint_name, pd.Timestamp(r.scored_at))], key=lambda c: c.box_index)
        with zipfile.ZipFile(io.BytesIO(bytes(r.archive))) as zf:
            names = zf.namelist()
            assert names == list(r.entry_names) == [f"receipt_{c.box_index + 1}.png" for c in want]
            for name, c in zip(names, want):
                h, w, px = decode(zf.read(name))
                assert (w, h, checksum(px)) == (c.width, c.height, c.checksum)
    sink = img_jobs.archive_sink_job(spark, tables).toPandas()
    assert len(sink) == len(archives) and sink.path.is_unique
    stored = {(r.image_id, r.endpoint_name, pd.Timestamp(r.scored_at)): bytes(r.archive) for r in archives.itertuples()}
    for r in sink.itertuples():
        with open(r.path, "rb") as fh:
            data = fh.read()
        assert data == stored[(r.image_id, r.endpoint_name, pd.Timestamp(r.scored_at))] and r.size == len(data)
    folder = os.path.dirname(sink.path.iloc[0]) if len(sink) else None
    if folder:
        assert sorted(os.listdir(folder)) == sorted(os.path.basename(p) for p in sink.path)


def test_image_files_scan_back_unchanged(spark, tables):
    imgs = table(tables, "receipt_images")
    want = {r.image_id: bytes(r.image_data) for r in imgs.itertuples() if r.image_data is not None}
    got = img_jobs.image_file_scan_job(spark, tables).toPandas().set_index("image_id")
    assert set(got.index) == set(want)
    for k, data in want.items():
        row = got.loc[k]
        assert bytes(row.content) == data and row.length == len(data), k
        assert row.ext == ("png" if data[:8] == b"\x89PNG\r\n\x1a\n" else "ppm"), k


def outlined(px, boxes):
    """The pixels with a green band two pixels wide inside each box's clipped rectangle, and its score above."""
    a = np.frombuffer(px, np.uint8).reshape(-1, 3).copy()
    h, w = boxes[0][0], boxes[0][1]
    img = a.reshape(h, w, 3)
    for _, _, (x1, y1, x2, y2) in boxes[1:]:
        xa, xb, ya, yb = max(0, min(x1, x2)), min(w, max(x1, x2)), max(0, min(y1, y2)), min(h, max(y1, y2))
        for y in range(ya, yb):
            for x in range(xa, xb):
                if min(x - xa, xb - 1 - x, y - ya, yb - 1 - y) < 2:
                    img[y, x] = (0, 255, 0)
    for _, score, (x1, y1, _, _) in boxes[1:]:
        draw_score(img, "%.2f" % score, x1, y1 - 10)
    return img.tobytes()


def test_annotations_outline_kept_boxes_and_place_labels(spark, tables, uploads):
    got = img_jobs.image_annotate_job(spark, tables).toPandas()
    per = {}
    for key, i, box, score in kept_detections(tables, uploads):
        per.setdefault(key, []).append((i, box, score))
    n = 0
    for r in got.itertuples():
        key = (r.image_id, r.endpoint_name, pd.Timestamp(r.scored_at))
        items = sorted(next(v for k, v in per.items() if (k[0], k[1], pd.Timestamp(k[2])) == key))
        h, w, px = uploads[r.image_id]["decoded"]
        boxes = [(h, w)]
        labels = []
        for i, box, score in items:
            c = corners(box, w, h)
            if c is not None:
                boxes.append((i, score, c))
                labels.append(("%.2f" % score, c[0], c[1] - 10))
        assert (r.height, r.width, r.mode, r.n_boxes) == (h, w, "BGR", len(items)), key
        assert bytes(r.data) == outlined(px, boxes), key
        assert [(lab["text"], lab["x"], lab["y"]) for lab in r.labels] == labels, key
        n += 1
    decodable = {k for k, u in uploads.items() if u["decoded"] is not None}
    assert n == len({k for k in per if k[0] in decodable})


def test_receipt_extraction_outputs_match_definition(spark, tables, uploads):
    import io
    import zipfile

    got = img_jobs.receipt_extraction_job(spark, tables).toPandas().set_index("image_id")
    assert set(got.index) == set(uploads)
    for k, u in uploads.items():
        row = got.loc[k]
        d = decode(u["data"] if u["kind"] != "path" else u["file"])
        if u["kind"] is None or d is None:
            assert row.annotated is None and len(row.crops) == 0 and row.archive is None, k
            continue
        h, w, px = d
        boxes, scores = detector(h, w, px, threshold(u["t"]))
        drawn = [(h, w)] + [(i, s, c) for i, (b, s) in enumerate(zip(boxes, scores))
                            if (c := corners(b, w, h)) is not None]
        ann = row.annotated
        assert (ann["height"], ann["width"], ann["mode"]) == (h, w, "RGB"), k
        assert decode(bytes(ann["png"])) == (h, w, outlined(px, drawn)), k
        a = np.frombuffer(px, np.uint8).reshape(h, w, 3)
        want = [(i, c) for i, b in enumerate(boxes) if (c := corners(b, w, h)) and c[2] > c[0] and c[3] > c[1]]
        assert [c["box_index"] for c in row.crops] == [i for i, _ in want], k
        for crop_row, (i, c) in zip(row.crops, want):
            assert decode(bytes(crop_row["png"])) == (c[3] - c[1], c[2] - c[0], a[c[1]:c[3], c[0]:c[2]].tobytes()), k
        if not want:
            assert row.archive is None and row.archive_path is None, k
            continue
        with zipfile.ZipFile(io.BytesIO(bytes(row.archive))) as zf:
            assert zf.namelist() == [f"receipt_{i + 1}.png" for i, _ in want], k
        with open(row.archive_path, "rb") as fh:
            assert fh.read() == bytes(row.archive), k


def test_fused_swap_and_encode_equal_their_composed_forms(spark, tables):
    from comparing import rows_of

    from batchmind.operators import images as im

    images = img_jobs.read_table(spark, tables, "receipt_images")
    decoded = im.decode_images(images)
    assert rows_of(im.swapped_images(images)) == rows_of(im.channel_swap(decoded))
    assert rows_of(im.encoded_images(images)) == rows_of(im.encode_images(decoded))
