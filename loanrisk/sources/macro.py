"""Macroeconomic series: reading, aligning on date, and resampling to months.

Series arrive either as one header CSV per series (``observation_date,<id>``)
or as a long table of (series_id, observation_date, obs_value) text rows. The
series table is small and does not grow with the loan book; the monthly table
has one row per calendar month, which is what lets the loan join broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.config import DEFAULT_MACRO_YEAR, MACRO_SERIES
from loanrisk.functions.bands import month_key

# Each series becomes one output column, so the series list is checked before it is gathered.
MAX_SERIES = 1000
# The aligned table starts with these columns; other series follow in order of their ids.
ALIGNED_SERIES = ["CSUSHPISA", "CPIAUCSL", "FEDFUNDS", "MORTGAGE30US", "RGDPGR", "UNRATE"]


def typed_observations(observations: DataFrame) -> DataFrame:
    """Distinct raw rows, typed: date from ``yyyy-MM-dd``; value as a number or NULL ('.', '')."""
    return (observations.select("series_id", "observation_date", "obs_value").distinct()
            .select("series_id",
                    F.try_to_date(F.col("observation_date"), "yyyy-MM-dd").alias("date"),
                    F.col("obs_value").try_cast("double").alias("value")))


def read_series_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``*.csv`` in a folder as one series each, into the long typed-text form.

    Each file has the header ``observation_date,<series id>``. Files are read in
    one Spark job; the series id is taken from each row's file header via the
    column name, so no driver-side file listing is needed.
    """
    raw = (spark.read.option("header", "false").csv(f"{folder.rstrip('/')}/*.csv")
           .select(F.col("_c0").alias("observation_date"), F.col("_c1").alias("obs_value"),
                   F.input_file_name().alias("_file")))
    headers = (raw.filter(F.col("observation_date") == "observation_date")
               .select("_file", F.col("obs_value").alias("series_id")))
    rows = raw.filter(F.col("observation_date") != "observation_date")
    return (rows.join(F.broadcast(headers), "_file")
            .select("series_id", "observation_date", F.coalesce("obs_value", F.lit("")).alias("obs_value")))


def macro_align(observations: DataFrame, series: list[str] | None = None) -> DataFrame:
    """One row per date with one value column per series (full-outer alignment).

    Equivalent to full-outer-joining the per-series tables on date: identical
    raw rows count once, and a series with several values on one date yields one
    row per combination. Done as one grouping on date instead of a chain of
    joins; ``series`` fixes the columns (default: the ids present, the usual ones first).
    """
    typed = typed_observations(observations)
    if series is None:
        ids = typed.select("series_id").distinct()
        if ids.count() > MAX_SERIES:
            raise ValueError(f"more than {MAX_SERIES} macro series; pass the series to align explicitly")
        found = {r[0] for r in ids.collect()}
        series = [s for s in ALIGNED_SERIES if s in found] + sorted(found - set(ALIGNED_SERIES))
    grouped = typed.groupBy("date").agg(*[
        F.collect_list(F.when(F.col("series_id") == s, F.struct(F.col("value").alias("v")))).alias(s)
        for s in series
    ])
    out = grouped
    for s in series:
        out = out.withColumn(s, F.explode_outer(F.col(s)))
    return out.select("date", *[F.col(f"{s}.v").alias(s) for s in series])


def macro_monthly(observations: DataFrame, series: dict[str, str] | None = None) -> DataFrame:
    """Monthly means of each series, renamed to loan-panel indicator names.

    One row per month in which any of the chosen series has a row; a month
    without values of a series gets NULL for it. Other series and rows without a
    readable date are ignored.
    """
    series = series or MACRO_SERIES
    typed = typed_observations(observations).filter(F.col("series_id").isin(list(series)) & F.col("date").isNotNull())
    return (typed.withColumn("reporting_month", month_key("date"))
            .groupBy("reporting_month")
            .agg(*[F.avg(F.when(F.col("series_id") == sid, F.col("value"))).alias(name)
                   for sid, name in series.items()])
            .orderBy("reporting_month"))


def macro_for_year(monthly: DataFrame, year: str = DEFAULT_MACRO_YEAR) -> DataFrame:
    """Months whose key starts with the given year, in month order."""
    return monthly.filter(F.col("reporting_month").startswith(year)).orderBy("reporting_month")


def quarter_key(date) -> F.Column:
    """``yyyy-Qn`` of a date: the key that joins loans to quarterly series."""
    d = F.col(date) if isinstance(date, str) else date
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def macro_quarterly(observations: DataFrame, series_id: str = "RGDPGR", name: str = "gdp_growth") -> DataFrame:
    """Quarterly means of one series (identical raw rows once, non-numeric values NULL)."""
    typed = typed_observations(observations).filter(F.col("series_id") == series_id)
    return (typed.groupBy(quarter_key("date").alias("reporting_quarter"))
            .agg(F.avg("value").alias(name))
            .orderBy("reporting_quarter"))
