"""Box geometry and labels as native column expressions.

A detector box is ``[xc, yc, w, h]`` in pixels, with ``(xc, yc)`` its centre.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Threshold used by the local detector and the end-to-end extraction when an
# image has none; remote scoring requests default to 0.2 instead.
DEFAULT_THRESHOLD = 0.1
REMOTE_DEFAULT_THRESHOLD = 0.2


def threshold_or_default(t: Column, default: float = DEFAULT_THRESHOLD) -> Column:
    """The row's threshold, or ``default`` when it is NULL or NaN."""
    return F.when(t.isNull() | F.isnan(t), F.lit(default)).otherwise(t)


# Coordinates beyond this lie outside any image, on the same side as this does.
FARTHEST = 2.0 ** 30


def _trunc(x: Column) -> Column:
    return F.greatest(F.least(x, F.lit(FARTHEST)), F.lit(-FARTHEST)).cast("long")


def box_corners(xc: Column, yc: Column, w: Column, h: Column,
                width: Column, height: Column) -> Column:
    """Integer corners ``struct(x1, y1, x2, y2)`` of a centre-size box.

    The four inputs are truncated toward zero, the corners are centre minus and
    plus half the size, truncated again, and then clipped one-sided: x1 and y1
    are raised to 0, x2 and y2 lowered to the image width and height. A NULL,
    NaN or infinite input, or an unknown image size, gives NULL corners.
    """
    bad = F.lit(False)
    for c in (xc, yc, w, h):
        bad = bad | c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    bad = bad | width.isNull() | height.isNull()
    xt, yt, wt, ht = (_trunc(c) for c in (xc, yc, w, h))
    x1 = F.greatest(F.lit(0), _trunc(xt - wt / 2.0).cast("int"))
    y1 = F.greatest(F.lit(0), _trunc(yt - ht / 2.0).cast("int"))
    x2 = F.least(width.cast("int"), _trunc(xt + wt / 2.0).cast("int"))
    y2 = F.least(height.cast("int"), _trunc(yt + ht / 2.0).cast("int"))
    null = F.lit(None).cast("int")
    return F.struct(
        F.when(bad, null).otherwise(x1).alias("x1"),
        F.when(bad, null).otherwise(y1).alias("y1"),
        F.when(bad, null).otherwise(x2).alias("x2"),
        F.when(bad, null).otherwise(y2).alias("y2"),
    )


def hundredths_half_even(x: Column) -> Column:
    """``x * 100`` rounded to an integer, exactly, ties to even.

    The rounding follows the exact binary value of ``x`` (so 0.165, stored a
    little above 0.165, goes up), which a plain ``rint(x * 100)`` cannot
    promise. ``x`` is split into two halves of 26 bits (Veltkamp); both halves
    times 100 are exact doubles, so comparing their sum with the tie is exact.
    """
    c = x * 134217729.0
    hi = c - (c - x)
    a = hi * 100.0
    b = (x - hi) * 100.0
    fl = F.floor(a).cast("double")
    d = (a - fl) - 0.5
    nb = -b
    n = (F.when(d > nb, fl + 1.0)
         .when(d < nb, fl)
         .otherwise(F.when(F.pmod(fl, F.lit(2.0)) == 0.0, fl).otherwise(fl + 1.0)))
    return n.cast("long")


def score_text(score: Column) -> Column:
    """The score with exactly two decimals, rounded half-even from its exact value.

    0.125 gives ``0.12``, 0.375 gives ``0.38`` and 0.1 gives ``0.10``; NULL, NaN
    and infinite scores give NULL.
    """
    n = hundredths_half_even(score)
    text = F.format_string("%.2f", n.cast("double") / 100.0)
    ok = score.isNotNull() & ~F.isnan(score) & (F.abs(score) < float("inf"))
    return F.when(ok, text)


def box_label(score: Column, class_name: Column | None = None) -> Column:
    """Display label: the score text, or ``class_name + ' ' + score``.

    Under the class variant a NULL class still keeps the space.
    """
    text = score_text(score)
    if class_name is None:
        return text
    return F.when(text.isNotNull(), F.concat(F.coalesce(class_name, F.lit("")), F.lit(" "), text))
