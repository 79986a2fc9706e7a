"""Materialising intermediate results in the shared folder.

Model replies cost money and are not reproducible, so any result that is used
twice is written to a table first and read back. Writing also cuts lineage:
a lost executor recomputes from the written files, not from the model.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmind.session import run_dir


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).parquet(path)
    return path


def materialize(df: DataFrame, spark: SparkSession, job: str, name: str = "data") -> DataFrame:
    """Write ``df`` under a fresh folder for ``job`` and return the written table."""
    path = os.path.join(run_dir(spark, job), name)
    write_table(df, path)
    return spark.read.parquet(path)


KEPT, QUARANTINE = "kept", "quarantine"


def write_with_quarantine(df: DataFrame, path: str, kept: Column) -> DataFrame:
    """Write ``df`` once, split by ``kept`` into two partitions of one table.

    Rows where ``kept`` holds go to ``part=kept`` and the others to
    ``part=quarantine``, in a single pass, so the input is computed once for
    both. Returns the written table with its ``part`` column; filter on it to
    read one side (partition pruning skips the other's files).
    """
    tagged = df.withColumn("part", F.when(kept, F.lit(KEPT)).otherwise(F.lit(QUARANTINE)))
    tagged.write.partitionBy("part").parquet(path)
    # An empty input writes no partition folders, so the schema is given, not inferred.
    return df.sparkSession.read.schema(tagged.schema).parquet(path)
