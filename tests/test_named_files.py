"""Files written by name: all of them or none."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from batchmind.plans.images import archive_file_name, write_archives
from batchmind.sources.named_files import write_named_files


def files_in(folder):
    return {os.path.relpath(os.path.join(d, n), folder): open(os.path.join(d, n), "rb").read()
            for d, _, names in os.walk(folder) for n in names if not n.endswith(".crc")}


def test_files_appear_whole_and_replace_older_ones(spark, tmp_path):
    rows = [(f"file {i}.bin", bytes([i]) * i * 1_000) for i in range(40)]
    df = spark.createDataFrame([*rows, ("empty", None)], "name string, content binary")
    write_named_files(df.repartition(5).withColumn("more", F.lit(1)), str(tmp_path))
    assert files_in(tmp_path) == {**dict(rows), "empty": b""}
    again = spark.createDataFrame([("file 3.bin", b"new"), ("other", b"x")], "name string, content binary")
    write_named_files(again, f"file://{tmp_path}")
    assert files_in(tmp_path) == {**dict(rows), "empty": b"", "file 3.bin": b"new", "other": b"x"}
    assert os.listdir(tmp_path).count("_staging") == 0 and all(os.path.isfile(tmp_path / n) for n in os.listdir(tmp_path))
    write_named_files(again.limit(0), str(tmp_path / "none"))
    assert files_in(tmp_path / "none") == {}


@pytest.mark.parametrize("bad", ["../outside", "_hidden", ""])
def test_a_job_that_fails_leaves_no_file(spark, tmp_path, bad):
    rows = [(f"file{i}", b"x") for i in range(40)] + [(bad, b"x")]
    df = spark.createDataFrame(rows, "name string, content binary").repartitionByRange(6, "name")
    with pytest.raises(PySparkException):
        write_named_files(df, str(tmp_path / "archives"))
    assert files_in(tmp_path) == {}
    assert [d for d, _, _ in os.walk(tmp_path)] in ([str(tmp_path)], [str(tmp_path), str(tmp_path / "archives")])


def test_archives_of_similar_endpoints_get_files_of_their_own(spark, tmp_path):
    archives = spark.sql("""
        select id as image_id, e as endpoint_name, timestamp_micros(id) as scored_at, encode(e, 'utf-8') as archive, 3L as archive_size
        from range(2) cross join values ('a/b'), ('a_b'), ('a b') as t(e)""")
    got = write_archives(archives, str(tmp_path)).collect()
    assert {r.path: r.endpoint_name.encode() for r in got} == {str(tmp_path / n): x for n, x in files_in(tmp_path).items()}
    assert len(got) == 6 and archives.select(archive_file_name(*(F.col(c) for c in archives.columns[:3]))).distinct().count() == 6
