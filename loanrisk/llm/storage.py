"""Binary files in the shared folder, written and read by tasks.

Tasks reach the folder through Arrow's file systems, which cover local and
mounted paths as well as object stores. A file's name holds a fresh id per task
attempt and readers go by the manifest of the attempts that succeeded, so
retried or speculative tasks never mix their output.
"""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder`` and the folder's path in it."""
    uri = re.sub(r"^file:/+", "file:///", folder)
    return fs.FileSystem.from_uri(uri)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back, so later steps don't compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_row_per_task(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A DataFrame with each of ``rows`` (a manifest of files or blocks) in its own partition."""
    if not rows:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), schema)


def limit_batches(spark: SparkSession, size: str = "8m") -> None:
    """Pass at most ``size`` of rows to Python at a time, from here on in this session.

    Each task holds a batch in the JVM and in Python. Spark's default of 64 MB is much for long texts.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
