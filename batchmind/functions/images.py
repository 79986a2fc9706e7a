"""Image source and header rules as native column expressions.

Images arrive as raw bytes, as base64 text, or as a file path. Only the header
is read here, so sizes and formats come without decoding any pixels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight-byte PNG file signature, and the magic of binary PPM (P6).
PNG_SIGNATURE = bytes([0x89, 0x50, 0x4E, 0x47, 0x0D, 0x0A, 0x1A, 0x0A])
PPM_MAGIC = b"P6"


def is_png(data: Column) -> Column:
    return F.substring(data, 1, 8) == F.lit(PNG_SIGNATURE)


def is_ppm(data: Column) -> Column:
    return F.substring(data, 1, 2) == F.lit(PPM_MAGIC)


def image_format(data: Column) -> Column:
    """'png', 'ppm', 'unknown' for other bytes, or 'none' without bytes."""
    return (F.when(data.isNull(), F.lit("none"))
            .when(is_png(data), F.lit("png"))
            .when(is_ppm(data), F.lit("ppm"))
            .otherwise(F.lit("unknown")))


def without_space(text: Column) -> Column:
    return F.regexp_replace(text, "\\s+", "")


def strict_base64_decode(text: Column) -> Column:
    """Standard base64 with padding; white space is ignored.

    Any other character outside the alphabet, or missing or misplaced
    padding, gives NULL. (Spark's own decoder accepts missing padding.)
    """
    return decode_compact_base64(without_space(text))


def decode_compact_base64(compact: Column) -> Column:
    """``strict_base64_decode`` of text that has no white space."""
    ok = compact.rlike("\\A[A-Za-z0-9+/]*={0,2}\\z") & (F.length(compact) % 4 == 0)
    return F.when(ok, F.call_function("try_to_binary", compact, F.lit("base64")))


def base64_one_line(data: Column) -> Column:
    """Standard padded base64 of bytes on a single line."""
    return F.regexp_replace(F.base64(data), "[\\r\\n]", "")


def _be_u32(data: Column, pos: int) -> Column:
    return F.conv(F.hex(F.substring(data, pos, 4)), 16, 10).cast("long")


def header_size(data: Column) -> Column:
    """``struct(width, height)`` from a PNG or PPM header; NULLs if unknown.

    PNG: big-endian 32-bit width and height after the IHDR tag (bytes 17-24).
    PPM P6: the two decimal numbers after the magic (comments allowed).
    """
    head = F.decode(F.when(is_ppm(data), data), "ISO-8859-1")  # comments may be of any length
    ppm_re = "\\AP6(?:\\s++|#[^\\n]*+\\n)++(\\d+)(?:\\s++|#[^\\n]*+\\n)++(\\d+)\\s"
    ppm_w = F.regexp_extract(head, ppm_re, 1)
    ppm_h = F.regexp_extract(head, ppm_re, 2)
    png_ok = is_png(data) & (F.length(data) >= 24)
    ppm_ok = is_ppm(data) & (ppm_w != "")
    width = (F.when(png_ok, _be_u32(data, 17))
             .when(ppm_ok, ppm_w.try_cast("long")))
    height = (F.when(png_ok, _be_u32(data, 21))
              .when(ppm_ok, ppm_h.try_cast("long")))
    return F.struct(width.try_cast("int").alias("width"), height.try_cast("int").alias("height"))


def resolve_source(image_data: Column, image_b64: Column, image_path: Column, decoded: Column | None = None) -> Column:
    """``struct(source_kind, data, path, error)`` for one upload.

    Inline data wins over the path: bytes first, then base64 text, then the
    path. ``error`` is 'no_source', 'bad_base64', or 'not_image' when the
    resolved bytes start with neither the PNG signature nor the PPM magic.
    ``decoded`` gives the bytes of the base64 text where a column has them already.
    """
    kind = (F.when(image_data.isNotNull(), F.lit("bytes"))
            .when(image_b64.isNotNull(), F.lit("base64"))
            .when(image_path.isNotNull(), F.lit("path")))
    if decoded is None:
        decoded = strict_base64_decode(image_b64)
    data = (F.when(kind == "bytes", image_data)
            .when(kind == "base64", decoded))
    error = (F.when(kind.isNull(), F.lit("no_source"))
             .when((kind == "base64") & decoded.isNull(), F.lit("bad_base64"))
             .when(data.isNotNull() & ~(is_png(data) | is_ppm(data)), F.lit("not_image")))
    return F.struct(
        kind.alias("source_kind"),
        data.alias("data"),
        F.when(kind == "path", image_path).alias("path"),
        error.alias("error"),
    )
