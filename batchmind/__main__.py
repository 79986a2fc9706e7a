"""Run one job from the command line and write its result as Parquet.

    python -m batchmind plans.detections.box_corners_job /data/tables /data/out/corners
    spark-submit --py-files batchmind.zip batchmind/__main__.py \
        plans.feedback_text.feedback_analysis_job /data/tables /data/out/enriched

The job is named by its dotted path inside the package; it is called with the
session and the tables folder, and its result is written to the output path
(which must not exist yet). The session takes its master and settings from
``spark-submit``, or runs locally when started with plain Python.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark import SparkConf
from pyspark.sql import SparkSession


def resolve(job: str):
    """The job function for ``module.path.function`` inside this package."""
    module, _, name = job.rpartition(".")
    if not module or not name:
        raise SystemExit(f"name a job as module.function, e.g. plans.feedback_text.feedback_analysis_job, not {job!r}")
    try:
        fn = getattr(importlib.import_module(f"batchmind.{module}"), name, None)
    except ImportError:
        raise SystemExit(f"no module batchmind.{module}") from None
    if not callable(fn):
        raise SystemExit(f"no job {name!r} in batchmind.{module}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="batchmind", description="Run one batchmind job and write its result.")
    parser.add_argument("job", help="dotted job name inside the package, e.g. plans.feedback_text.feedback_analysis_job")
    parser.add_argument("tables_dir", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("output", help="where to write the result as Parquet")
    args = parser.parse_args(argv)
    fn = resolve(args.job)
    builder = SparkSession.builder.appName(f"batchmind {args.job}")
    if SparkConf().get("spark.ui.enabled", None) is None:
        # A batch run needs no web UI unless the submitted settings ask for one.
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    fn(spark, args.tables_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
