"""Keys that tell documents apart, and intermediate tables.

Document ids may be null or repeat. A row is known by its id and a hash of its
text; rows that agree in both have equal findings, so joining distinct findings
by this key gives every row its own exactly once.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmind.operators.persist import write_table
from batchmind.session import remove_run_dir, run_dir

ROW = ["_row_id", "_row_hash"]
NO_ID = -(2**63)


def row_key(text: str = "text") -> list[Column]:
    """The columns of ROW."""
    return [F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias(ROW[0]),
            F.xxhash64(F.coalesce(text, F.lit(""))).alias(ROW[1])]


def keyed(docs: DataFrame, *columns: str | Column, text: str = "text") -> DataFrame:
    """ROW, doc_id and ``text`` (null: empty), with ``columns`` kept; other columns are left out."""
    return docs.select(*row_key(text), "doc_id", F.coalesce(text, F.lit("")).alias("text"), *columns)


def only_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ROW is in ``kept``, with all their columns; of rows that repeat, one."""
    found = docs.select(F.struct(*row_key()).alias("key"), F.struct(*(docs[c] for c in docs.columns)).alias("document"))
    keys = kept.select(F.struct(*ROW).alias("key")).distinct()
    return found.join(keys, "key", "left_semi").dropDuplicates(["key"]).select("document.*")


#: Settings while a table is written: free its shuffles afterwards, and hand whole texts to Python in small batches.
BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
WRITING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", BATCH: "1000"}
#: The folders that ``stored`` has made within the innermost ``stored_alone``.
_MADE: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("made", default=None)


def stored(df: DataFrame, job: str, batch_rows: int = 1_000) -> DataFrame:
    """``df`` written to the shared folder and read back, which survives lost executors.

    What was shuffled to make it is freed at once, so that a job of many steps
    needs disk for the largest of them only. Python gets ``batch_rows`` rows at a time.
    """
    spark, conf = df.sparkSession, df.sparkSession.conf
    folder = run_dir(spark, job)
    if (made := _MADE.get()) is not None:
        made.append((spark, folder))
    before = {name: conf.get(name) for name in WRITING}
    for name, value in (WRITING | {BATCH: str(batch_rows)}).items():
        conf.set(name, value)
    try:
        return spark.read.parquet(write_table(df, os.path.join(folder, "data")))
    finally:
        for name, value in before.items():
            conf.set(name, value)


def stored_alone(job: str, make: Callable[..., DataFrame], *args) -> DataFrame:
    """What ``make(*args)`` returns, stored, without the tables that were stored to make it.

    Those are removed from the shared folder, so nothing but the result may be
    read afterwards. Calls may be nested; each removes its own tables.
    """
    outer, made = _MADE.get(), []
    token = _MADE.set(made)
    try:
        result = stored(make(*args), job)
        folder = made.pop()
        if outer is not None:
            outer.append(folder)
        return result
    finally:
        _MADE.reset(token)
        for spark, folder in made:
            remove_run_dir(spark, folder)
