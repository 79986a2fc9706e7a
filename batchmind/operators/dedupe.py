"""Picking one row per key without sorting whole partitions.

``max_by`` over a struct of the ordering columns is a hash aggregate with a
map-side partial step, so only one candidate row per key and task crosses the
shuffle, and hot keys are combined before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 extra: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``struct(*order)``.

    ``order`` should make rows unique within a key (or tie only on exact
    copies); ``extra`` adds aggregates computed over the whole key group.
    """
    rest = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*order)).alias("_best")
    out = df.groupBy(*keys).agg(best, *extra)
    extras = [name for name in out.columns if name not in (*keys, "_best")]
    return out.select(*keys, "_best.*", *extras).select(*df.columns, *extras)


REVISION_KEY = ("feedback_id", "revision", "received_at")


def newest_revisions(feedback: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The newest revision of each feedback item: greatest revision, then received_at.

    ``columns`` names the other columns to keep (all when None). Catalyst does
    not prune fields out of an aggregate's struct argument, so naming them here
    is what keeps unused columns, such as the text, out of the scan.
    """
    if columns is not None:
        feedback = feedback.select(*REVISION_KEY, *[c for c in columns if c not in REVISION_KEY])
    return pick_per_key(feedback, ["feedback_id"], [F.col("revision"), F.col("received_at")])
