"""Pixel work in Arrow-batched Python workers: decode, swap, encode, crop, draw.

Images travel between stages encoded (as uploaded); they are decoded inside
the task that needs their pixels, and decoded pixels are never shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from batchmind.codecs import raster
from batchmind.functions.images import base64_one_line, decode_compact_base64, resolve_source, without_space
from batchmind.session import ship_package

DECODED = T.StructType([
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("checksum", T.LongType()),
    T.StructField("error", T.StringType()),
])


def read_path(path: str | None) -> bytes | None:
    """Bytes of a file on a filesystem every executor can see; None if absent."""
    if path is None or not os.path.isfile(path):
        return None
    with open(path, "rb") as fh:
        return fh.read()


#: Bytes of output after which a Python task hands its rows on.
OUTPUT_BYTES = 64 << 20


def _weight(value) -> int:
    if isinstance(value, (list, tuple)):
        return sum(map(_weight, value))
    return len(value) if isinstance(value, bytes) else 0


def frames(rows: Iterable[tuple], columns: list[str], size: int = OUTPUT_BYTES) -> Iterator[pd.DataFrame]:
    """All ``rows`` as data frames, a new one whenever the last has reached ``size`` bytes of binary values.

    Small uploads can hold large pictures, so a batch of input may decode to
    more than memory, or one Arrow column, can hold.
    """
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += _weight(row)
        if weight >= size:
            yield pd.DataFrame(held, columns=columns)
            held, weight = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns)


def decoded_pixels(images: DataFrame, swap: bool = False) -> DataFrame:
    """image_id and DECODED of each upload with inline bytes, in BGR or, with ``swap``, in RGB order."""
    ship_package()

    def decode(image_id, data):
        d = raster.try_decode(data)
        if d is None:
            return image_id, None, None, None, None, "decode_failed"
        pixels = raster.swap_channels(d[2]) if swap else d[2]
        return image_id, d[0], d[1], pixels, raster.checksum(pixels), None

    def run(batches):
        for pdf in batches:
            yield from frames(map(decode, pdf["image_id"], pdf["data"]), ["image_id", *DECODED.names])

    sources = resolved(images).filter(F.col("src.data").isNotNull()).select("image_id", "src.data")
    return sources.mapInPandas(run, T.StructType([T.StructField("image_id", T.LongType()), *DECODED]))


INSPECTED = T.StructType([
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("error", T.StringType()),
])


def inspect_column(data: Column) -> Column:
    """struct(height, width, error) of PNG or PPM bytes: whether and at what size they decode.

    Makes every check decoding makes but returns no pixels, so profiling an
    image table never moves decoded images out of the Python workers.
    """
    ship_package()

    @pandas_udf(INSPECTED)
    def inspect(b: pd.Series) -> pd.DataFrame:
        rows = []
        for value in b:
            size = raster.inspect(value) if value is not None else None
            rows.append((None, None, "decode_failed") if size is None else (size[0], size[1], None))
        return pd.DataFrame(rows, columns=["height", "width", "error"])

    return inspect(data)


def path_bytes_column(path: Column) -> Column:
    """Bytes of the file each path names, read on the executors; NULL for a NULL path or a missing file."""
    ship_package()

    @pandas_udf(T.BinaryType())
    def read(paths: pd.Series) -> pd.Series:
        return pd.Series([read_path(p) if isinstance(p, str) else None for p in paths], dtype=object)

    return read(path)


def resolved(images: DataFrame) -> DataFrame:
    """Uploads with their resolved source: struct ``src`` of kind, data, path and error.

    Base64 text is decoded in columns of its own, since an expression is worked out again wherever another uses it.
    """
    text = F.when(F.col("image_data").isNull(), F.col("image_b64"))
    decoded = images.withColumn("compact_b64", without_space(text)).withColumn(
        "decoded_b64", decode_compact_base64(F.col("compact_b64")))
    source = resolve_source(F.col("image_data"), F.col("image_b64"), F.col("image_path"), F.col("decoded_b64"))
    return decoded.withColumn("src", source).drop("compact_b64", "decoded_b64")


def decode_images(images: DataFrame) -> DataFrame:
    """One row per upload with resolved inline bytes: decoded BGR pixels or 'decode_failed'."""
    return decoded_pixels(images).select(
        "image_id", "height", "width", F.lit(3).alias("n_channels"),
        F.when(F.col("error").isNull(), F.lit("BGR")).alias("mode"), "data", "checksum", "error")


def channel_swap(decoded: DataFrame) -> DataFrame:
    """BGR <-> RGB: the first and third byte of every pixel exchanged."""
    ship_package()

    @pandas_udf(T.StructType([T.StructField("data", T.BinaryType()), T.StructField("checksum", T.LongType())]))
    def swap(data: pd.Series) -> pd.DataFrame:
        out = [raster.swap_channels(b) for b in data]
        return pd.DataFrame({"data": out, "checksum": [raster.checksum(b) for b in out]})

    ok = decoded.filter(F.col("data").isNotNull())
    mode = F.when(F.col("mode") == "BGR", F.lit("RGB")).when(F.col("mode") == "RGB", F.lit("BGR"))
    s = ok.select("image_id", "height", "width", mode.alias("mode"), swap(F.col("data")).alias("s"))
    return s.select("image_id", "height", "width", "mode", "s.data", "s.checksum")


def encode_images(decoded: DataFrame, fmt: str = "png") -> DataFrame:
    """Compressed bytes of each decoded image and their one-line base64."""
    ship_package()

    @pandas_udf(T.BinaryType())
    def enc(h: pd.Series, w: pd.Series, data: pd.Series) -> pd.Series:
        return pd.Series([raster.encode(fmt, int(a), int(b), c) for a, b, c in zip(h, w, data)])

    ok = decoded.filter(F.col("data").isNotNull())
    out = ok.select("image_id", F.lit(fmt).alias("format"), enc("height", "width", "data").alias("bytes"))
    return out.withColumn("b64", base64_one_line(F.col("bytes")))


def swapped_images(images: DataFrame) -> DataFrame:
    """``channel_swap(decode_images(images))`` in one Python step per batch.

    Decoding and swapping happen in the same task, so the BGR pixels are never
    sent back to the JVM and out again; only the swapped image crosses.
    """
    return decoded_pixels(images, swap=True).filter(F.col("error").isNull()).select(
        "image_id", "height", "width", F.lit("RGB").alias("mode"), "data", "checksum")


def encoded_images(images: DataFrame, fmt: str = "png") -> DataFrame:
    """``encode_images(decode_images(images), fmt)`` in one Python step per batch.

    Each upload is decoded and re-encoded in the same task, so decoded pixels
    never leave the Python worker.
    """
    ship_package()

    def encode(image_id, data):
        d = raster.try_decode(data)
        return image_id, fmt, None if d is None else raster.encode(fmt, *d)

    def run(batches):
        for pdf in batches:
            rows = map(encode, pdf["image_id"], pdf["data"])
            yield from frames((r for r in rows if r[2] is not None), ["image_id", "format", "bytes"])

    sources = resolved(images).filter(F.col("src.data").isNotNull()).select("image_id", "src.data")
    out = sources.mapInPandas(run, "image_id long, format string, bytes binary")
    return out.withColumn("b64", base64_one_line(F.col("bytes")))


def crop(px: np.ndarray, x1: int, y1: int, x2: int, y2: int) -> bytes:
    """Half-open block of columns x1..x2-1 and rows y1..y2-1."""
    return np.ascontiguousarray(px[y1:y2, x1:x2]).tobytes()


GREEN_BGR = (0, 255, 0)


def draw_outline(px: np.ndarray, x1: int, y1: int, x2: int, y2: int, thickness: int = 2,
                 color=GREEN_BGR) -> None:
    """Draw a rectangle outline in place, ``thickness`` pixels inside the corners."""
    h, w = px.shape[:2]
    xa, xb = max(0, min(x1, x2)), min(w, max(x1, x2))
    ya, yb = max(0, min(y1, y2)), min(h, max(y1, y2))
    if xa >= xb or ya >= yb:
        return
    c = np.asarray(color, dtype=np.uint8)
    px[ya:min(yb, ya + thickness), xa:xb] = c
    px[max(ya, yb - thickness):yb, xa:xb] = c
    px[ya:yb, xa:min(xb, xa + thickness)] = c
    px[ya:yb, max(xa, xb - thickness):xb] = c


# Score characters as rows of three pixels, lit where there is a '#'.
GLYPHS = {
    "0": ("###", "#.#", "#.#", "#.#", "###"), "1": (".#.", "##.", ".#.", ".#.", "###"),
    "2": ("###", "..#", "###", "#..", "###"), "3": ("###", "..#", "###", "..#", "###"),
    "4": ("#.#", "#.#", "###", "..#", "..#"), "5": ("###", "#..", "###", "..#", "###"),
    "6": ("###", "#..", "###", "#.#", "###"), "7": ("###", "..#", "..#", "..#", "..#"),
    "8": ("###", "#.#", "###", "#.#", "###"), "9": ("###", "#.#", "###", "..#", "###"),
    ".": ("...", "...", "...", "...", ".#."), "-": ("...", "...", "###", "...", "..."),
}
GLYPH_SCALE = 2
#: Height of a drawn label, which stands right above its box.
LABEL_HEIGHT = 5 * GLYPH_SCALE


def draw_score(px: np.ndarray, text: str | None, x: int, y: int, color=GREEN_BGR) -> None:
    """Write a score in place with its top left corner at (x, y); what lies outside the image is cut off."""
    if not text:
        return
    lit = np.array([[c == "#" for glyph in text for c in GLYPHS.get(glyph, GLYPHS["-"])[row] + "."] for row in range(5)])
    mask = lit.repeat(GLYPH_SCALE, axis=0).repeat(GLYPH_SCALE, axis=1)
    top, left = max(0, -y), max(0, -x)
    part = px[max(0, y):max(0, y + mask.shape[0]), max(0, x):max(0, x + mask.shape[1])]
    part[mask[top:top + part.shape[0], left:left + part.shape[1]]] = color
