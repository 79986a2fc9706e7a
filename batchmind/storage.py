"""File operations on the shared folder through Hadoop's FileSystem API.

Driver-side bookkeeping (run markers, table versions, listings) goes through
the same FileSystem that Spark's readers and writers use, so it works for any
scheme the cluster is configured for (local, HDFS, object stores), not only
for folders mounted on the driver.

Versioned tables are folders ``v-00000001``, ``v-00000002``, ... under the
table's root. A version counts once Spark has committed it (its ``_SUCCESS``
file exists); the current version is the highest committed one. There is no
pointer to rewrite, so no rename has to be atomic, and a version left half
written by a crash is skipped.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

VERSION_PREFIX = "v-"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty if it is missing)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Create (or replace) a small file, such as a run marker or a code archive."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode("utf-8"))


def committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write into ``folder`` completed (``_SUCCESS`` is present)."""
    return exists(spark, posixpath.join(folder, "_SUCCESS"))


def _version_numbers(spark: SparkSession, root: str) -> list[int]:
    nums = []
    for name in list_names(spark, root):
        if name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit():
            nums.append(int(name[len(VERSION_PREFIX):]))
    return sorted(nums)


def version_path(root: str, number: int) -> str:
    return posixpath.join(root, f"{VERSION_PREFIX}{number:08d}")


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the highest committed version of the table at ``root``, if any."""
    for n in reversed(_version_numbers(spark, root)):
        path = version_path(root, n)
        if committed(spark, path):
            return path
    return None


def next_version(spark: SparkSession, root: str) -> str:
    """Path for a new version, above every existing one, committed or not."""
    nums = _version_numbers(spark, root)
    return version_path(root, (nums[-1] if nums else 0) + 1)
