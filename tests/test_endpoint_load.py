"""Requests in flight at once, against SQL and on made-up requests."""

import datetime as dt
import os

import pytest
from comparing import assert_same_rows, data_root
from pyspark.sql import functions as F

from batchmind.plans import load_sql
from batchmind.plans.endpoint_load import endpoint_peak_load_job, peak_load


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_matches_sql(spark, folder):
    tables = os.path.join(data_root(), folder)
    got = endpoint_peak_load_job(spark, tables).withColumn("peak_at", F.col("peak_at").cast("timestamp_ntz"))
    assert_same_rows(got, load_sql("endpoint_load_daily"), tables)


def test_requests_past_midnight_and_end_to_end(spark):
    rows = [("a", "2025-01-01 23:59:59", 3_000), ("a", "2025-01-02 00:00:02", 0), ("a", "2025-01-02 00:00:02.001", 5),
            ("b", "2025-03-01 12:00:00", 86_400_000 * 2), ("b", "2025-03-01 23:59:00", 60_000), ("b", "2025-03-02 12:00:00", 1)]
    requests = spark.createDataFrame(rows, "endpoint_name string, at string, elapsed_ms int").withColumn(
        "started_at", F.col("at").cast("timestamp"))
    got = {(r.endpoint_name, str(r.day)): tuple(r)[2:] for r in peak_load(requests).withColumn(
        "peak_at", F.col("peak_at").cast("timestamp_ntz")).collect()}
    day = lambda *x: dt.datetime(2025, *x)
    assert got == {
        ("a", "2025-01-01"): (1, 1, day(1, 1, 23, 59, 59), 1.0),
        ("a", "2025-01-02"): (2, 1, day(1, 2), 2.006),
        ("b", "2025-03-01"): (2, 2, day(3, 1, 23, 59), 43_200.0),
        ("b", "2025-03-02"): (1, 2, day(3, 2, 12), 86_400.0),
        ("b", "2025-03-03"): (0, 1, day(3, 3), 43_200.0)}
    assert peak_load(requests.limit(0)).collect() == []
