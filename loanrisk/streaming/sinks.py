"""Idempotent micro-batch sinks.

Each micro-batch is written to its own folder named by batch id with
overwrite, so a batch replayed after a failure replaces its own output and is
never counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.streaming.summary import flatten_window


def batch_folder(out_dir: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/batch_{batch_id}"


def csv_snapshot_writer(out_dir: str, flatten: bool = True):
    """foreachBatch function: one CSV folder (with header) per batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = flatten_window(batch) if flatten else batch
        out.write.mode("overwrite").option("header", "true").csv(batch_folder(out_dir, batch_id))
    return write


def parquet_delta_writer(out_dir: str):
    """foreachBatch function: one Parquet folder per batch id, tagged with the batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")) \
             .write.mode("overwrite").parquet(batch_folder(out_dir, batch_id))
    return write


def committed_batch_ids(spark: SparkSession, checkpoint: str) -> list[int]:
    """Batch ids the checkpoint has committed (the ``commits`` log of the query)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint.rstrip('/')}/commits")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.isdigit():
            ids.append(int(name))
    return sorted(ids)


def latest_snapshot_folder(spark: SparkSession, checkpoint: str, out_dir: str) -> str | None:
    ids = committed_batch_ids(spark, checkpoint)
    return batch_folder(out_dir, ids[-1]) if ids else None
