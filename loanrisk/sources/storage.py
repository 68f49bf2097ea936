"""Stored layers and reports: Parquet tables, CSV reports, JSON lines, models.

Tables are written with overwrite so a rerun replaces them. Reports that are
small by construction (one row per month, band or state pair) are written as
one CSV part with a header; large outputs keep their partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_csv_report(df: DataFrame, path: str, single_file: bool = True) -> None:
    """CSV with header. ``single_file`` only for results bounded by a small key space."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", "true").csv(path)


def read_csv_report(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line; NULL fields are left out of the object."""
    df.write.mode("overwrite").json(path)


def save_model(model, path: str) -> None:
    model.write().overwrite().save(path)


def load_pipeline_model(path: str, spark: SparkSession | None = None):
    from pyspark.ml import PipelineModel

    reader = PipelineModel.read()
    if spark is not None:
        reader = reader.session(spark)
    return reader.load(path)


def register_model(spark: SparkSession, registry: str, name: str, path: str) -> None:
    """Make the saved model at ``path`` the current one called ``name``. Earlier ones stay in the log."""
    row = spark.createDataFrame([(name, path)], "name string, path string")
    row.withColumn("saved_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(registry)


def current_model(spark: SparkSession, registry: str, name: str) -> str | None:
    """Path of the model that ``name`` was last registered for, None if it never was."""
    if not path_exists(spark, registry):
        return None
    saved = spark.read.schema("name string, path string, saved_at timestamp").parquet(registry)
    return saved.where(F.col("name") == name).agg(F.max_by("path", "saved_at")).first()[0]
