"""Readers for the raw input tables of a data folder.

A data folder holds one Parquet table per raw input:

* ``loan_tape``         -- delivered tape lines (source_file, line_number, record)
* ``macro_observations`` -- macro series rows (series_id, observation_date, obs_value)
* ``origination_feed``  -- landed origination messages (feed_offset, batch_file, arrived_at, payload)
* ``stress_scenarios``  -- additive macro shocks (scenario, indicator, shock)

Readers select only the columns the jobs use so that the Parquet scan prunes
the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan whose input has fewer splits than the session's parallelism.

    Parquet splits follow row groups, so a table written as one or two large
    row groups would otherwise be parsed by one or two tasks. A scan that
    already has enough splits (the normal case for a large table) is returned
    unchanged, so no shuffle is added where the input is already parallel.
    Rows are dealt round-robin rather than hashed on a key: a group of copies
    of one line, however large, is spread as evenly as distinct lines.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (remote clients) read the table as it is split.
        return df
    if current >= target:
        return df
    return df.repartition(target)


def tape_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tape lines, spread over the cluster's cores: parsing a line is the CPU-heavy step."""
    lines = read_table(spark, data_dir, "loan_tape").select("source_file", "line_number", "record")
    return spread(lines)


def macro_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "macro_observations").select(
        "series_id", "observation_date", "obs_value")


def origination_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "origination_feed").select(
        "feed_offset", "batch_file", "arrived_at", "payload")


def stress_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stress_scenarios").select("scenario", "indicator", "shock")
