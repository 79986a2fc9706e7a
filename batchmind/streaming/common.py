"""Structured Streaming building blocks shared by the streaming jobs.

Sources are folders of Parquet files read with an explicit schema. Progress
and operator state live in the checkpoint folder, so a stopped query resumes
where it left off. Results that are updated over time are kept as a table of
micro-batch folders (``epoch=<id>``): a replayed batch overwrites its own
folder, and readers take the latest version of each key.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchmind import storage

# Lateness allowed before state is dropped: longer than from the first to the
# last timestamp there is, so no row is ever dropped for arriving late, not even
# after one with an end-of-time date.
NO_DROP_DELAY = "3700000 days"

# Files taken per micro-batch: large enough that per-batch costs (state
# commits, sink commits) are paid rarely, small enough that a backlog after a
# long stop is worked off in bounded batches rather than one huge one.
FILES_PER_BATCH = 1000


STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A Parquet folder as a stream, with an explicit schema.

    The jobs here keep deduplication and window state for every key they have
    seen, so on a cluster, unless the session already names a state store,
    state is kept in RocksDB on executor disks (and in the checkpoint) rather
    than in executor memory. A local session keeps Spark's in-memory store:
    its state is bounded by one machine's data, and RocksDB's fixed cost per
    batch and partition would dominate. A checkpoint keeps the provider it
    was started with.
    """
    local = spark.sparkContext.master.startswith("local")
    if not local and not spark.conf.get(STATE_PROVIDER_CONF, None):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def utc_day_of_instant(ts: Column) -> Column:
    """The UTC date of a TIMESTAMP; event-time windows are aligned to UTC days."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def run_until_caught_up(writer, wait_s: float | None = None) -> None:
    """Start a query that processes everything available, then stops."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination(wait_s)


def epoch_sink(path: str):
    """foreachBatch function writing each micro-batch to ``path/epoch=<id>``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"epoch={epoch_id}"))

    return write


def latest_by_key(spark: SparkSession, path: str, keys: list[str], values: str) -> DataFrame:
    """The newest version of every key in an epoch table, which is empty before the first batch.

    ``values`` are the names and types of all columns, keys included.
    """
    if any(n.startswith("epoch=") for n in storage.list_names(spark, path)):
        rows = spark.read.schema(f"{values}, epoch long").parquet(path)
    else:
        rows = spark.createDataFrame([], f"{values}, epoch long")
    rest = [c for c in rows.columns if c not in keys and c != "epoch"]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col("epoch")).alias("b"))
    return best.select(*keys, "b.*")
