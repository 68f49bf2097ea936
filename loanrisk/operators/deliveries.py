"""Merging quarterly tape deliveries into a stored loan-month panel.

The stored panel has one row per (loan_id, reporting_month) and is partitioned
by reporting_month. A later delivery restates earlier ones: deliveries are
applied in order of year, quarter and supplement, and within a delivery a higher line
number wins. Every stored row keeps the version of the line it came from
(delivery rank, line number, file name), and a merge keeps the highest version
per key. That makes merging order-free: applying deliveries one at a time or
all at once gives the same table, and applying a delivery again changes
nothing.

A merge only touches the reporting months present in the delivery. Those
months are read from the table (partition pruning), merged with the delivery,
staged as their own table, and then swapped into the panel with a dynamic
partition overwrite; every other month is left as it is. The cost of a
delivery therefore follows the months it restates, not the size of the panel.

Layout under the table folder:

* ``panel``              -- the stored panel, partitioned by reporting_month
* ``staging/step=<n>``   -- the merged months of the n-th merge into an existing table (kept)
* ``applied``            -- log of applied deliveries and their merge step
* ``quarantine``         -- lines whose key has a NULL part, with their text
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.config import PANEL_COLUMNS
from loanrisk.operators.panel import latest_records, loan_panel
from loanrisk.sources import tape
from loanrisk.sources.storage import path_exists

_VERSION_COLS = ["_delivery", "_line_number", "_source_file"]
_KEY = ["loan_id", "reporting_month"]
_QUARANTINE_SCHEMA = "source_file string, line_number long, record string, reason string, delivery string"
_LOG_SCHEMA = T.StructType([
    T.StructField("delivery", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("applied_at", T.TimestampType()),
])


def applied_log(spark: SparkSession, table: str) -> DataFrame:
    path = f"{table}/applied"
    if path_exists(spark, path):
        return spark.read.schema(_LOG_SCHEMA).parquet(path)
    return spark.createDataFrame([], _LOG_SCHEMA)


def last_step(spark: SparkSession, table: str) -> int:
    row = applied_log(spark, table).agg(F.max("step")).first()
    return row[0] if row and row[0] is not None else 0


def stored_panel(spark: SparkSession, table: str, with_versions: bool = False) -> DataFrame:
    """The stored panel, in panel column order."""
    if last_step(spark, table) == 0:
        raise FileNotFoundError(f"no delivery has been applied to {table}")
    df = spark.read.parquet(f"{table}/panel")
    return df.select(*PANEL_COLUMNS, *(_VERSION_COLS if with_versions else []))


def _versioned_rows(lines: DataFrame) -> DataFrame:
    panel = loan_panel(lines, keep=["source_file", "line_number", "record"])
    return panel.select(*PANEL_COLUMNS, "record",
                        tape.delivery_rank("source_file").alias("_delivery"),
                        F.col("line_number").alias("_line_number"),
                        F.col("source_file").alias("_source_file"))


def latest_per_key(rows: DataFrame, columns: list[str] = PANEL_COLUMNS + _VERSION_COLS) -> DataFrame:
    """Highest-version row per (loan_id, reporting_month), as an aggregate with a map-side partial merge."""
    version = F.struct(*[F.col(c) for c in _VERSION_COLS])
    payload = F.struct(*[F.col(c) for c in columns if c not in _KEY])
    merged = rows.groupBy(*_KEY).agg(F.max_by(payload, version).alias("r"))
    return merged.select(*[F.col(c) if c in _KEY else F.col(f"r.{c}").alias(c) for c in columns])


def monthly_records(lines: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the rows that the stored panel holds once all deliveries are applied: one per loan and month."""
    return latest_records(lines, _KEY, columns).select(*columns)


def delivery_changes(lines: DataFrame) -> DataFrame:
    """What each delivery changed in the stored panel, per reporting month: loans added and restated, and defaults gained.

    A delivery's lines without a full key change nothing, but still give it a row.
    """
    keyed = F.col("loan_id").isNotNull() & F.col("reporting_month").isNotNull()
    status = ["current_loan_delinquency", "is_seriously_delinquent"]
    # A loan's row of a month within one delivery; a later one of the same month restates it.
    known = _versioned_rows(lines).withColumn("delivery", tape.delivery_token("_source_file")).groupBy(*_KEY, "delivery").agg(
        F.max_by(F.struct(*status), F.struct("_line_number", "_source_file")).alias("_now"))
    before = F.lag("_now").over(Window.partitionBy(*_KEY).orderBy("delivery"))
    changes = known.withColumn("_before", before).groupBy("delivery", "reporting_month").agg(
        F.count_if(keyed & F.col("_before").isNull()).alias("added_loans"),
        F.count_if(keyed & F.col("_before").isNotNull()
                   & ~F.col("_now.current_loan_delinquency").eqNullSafe(F.col("_before.current_loan_delinquency"))).alias("restated_loans"),
        F.sum(F.when(keyed, F.col("_now.is_seriously_delinquent")
                     - F.coalesce("_before.is_seriously_delinquent", F.lit(0))).otherwise(0)).alias("added_defaults"))
    return changes


def delivery_revisions(changes: DataFrame) -> DataFrame:
    """Loans and defaults of every reporting month as the stored panel had them after each delivery.

    ``changes`` is a stored table of ``delivery_changes``: a row per delivery and month, whatever the book's size.
    """
    deliveries = changes.select(F.collect_set("delivery")).scalar()
    months = changes.where("added_loans > 0").select("reporting_month").distinct()
    rows = months.withColumn("delivery", F.explode(deliveries)).join(changes, ["delivery", "reporting_month"], "left").fillna(0)
    so_far = Window.partitionBy("reporting_month").orderBy("delivery")
    known = rows.withColumns({"loans": F.sum("added_loans").over(so_far), "defaults": F.sum("added_defaults").over(so_far)})
    return known.where("loans > 0").select(
        "delivery", "reporting_month", "loans", "defaults", (F.col("defaults") / F.col("loans")).alias("default_rate"),
        "added_loans", "restated_loans")


def apply_deliveries(spark: SparkSession, table: str, lines: DataFrame,
                     deliveries: list[str] | None = None, one_by_one: bool = True,
                     reapply: bool = False) -> DataFrame:
    """Merge tape deliveries into the stored panel at ``table``; return the stored panel.

    ``deliveries`` defaults to every delivery token present in ``lines``, in
    application order. Deliveries already in the log are skipped unless
    ``reapply`` (re-applying is harmless either way). With ``one_by_one`` each
    delivery is its own merge and log entry; otherwise all pending deliveries
    are merged in one pass.
    """
    tagged = lines.withColumn("_token", tape.delivery_token("source_file"))
    if deliveries is None:
        present = {r[0] for r in tagged.select("_token").distinct().collect()}
        if present & {"", None}:
            raise ValueError("some tape files name no delivery")
        deliveries = sorted(present)  # year, quarter, then the quarter's supplement
    done = {r[0] for r in applied_log(spark, table).select("delivery").collect()}
    pending = [d for d in deliveries if reapply or d not in done]
    steps = [[d] for d in pending] if one_by_one else ([pending] if pending else [])
    for step in steps:
        _merge(spark, table, tagged.filter(F.col("_token").isin(step)).drop("_token"), step)
    return stored_panel(spark, table)


def _merge(spark: SparkSession, table: str, batch_lines: DataFrame, step: list[str]) -> None:
    number = last_step(spark, table) + 1
    # Lines are parsed anew for each use: that takes less than keeping all of them, parsed, in between.
    rows = loan_panel(batch_lines, keep=["source_file", "line_number", "record"])
    keyed = F.col("loan_id").isNotNull() & F.col("reporting_month").isNotNull()
    quarantine = rows.filter(~keyed).select(
        "source_file", "line_number", "record", F.lit("incomplete_key").alias("reason"),
        tape.delivery_token("source_file").alias("delivery"))
    # A delivery applied again replaces its own quarantined lines.
    (quarantine.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("delivery").parquet(f"{table}/quarantine"))

    incoming = latest_records(batch_lines, _KEY, PANEL_COLUMNS).select(*PANEL_COLUMNS, *_VERSION_COLS)
    staging = f"{table}/staging/step={number}"
    panel_path = f"{table}/panel"
    if path_exists(spark, panel_path):
        # The months this delivery restates: one value per calendar month, a small set.
        months = [r[0] for r in rows.filter(keyed).select("reporting_month").distinct().collect()]
        previous = (spark.read.parquet(panel_path).filter(F.col("reporting_month").isin(months))
                    .select(*PANEL_COLUMNS, *_VERSION_COLS))
        merged = latest_per_key(previous.unionByName(incoming))
        merged.write.mode("overwrite").partitionBy("reporting_month").parquet(staging)
        (spark.read.parquet(staging).select(*PANEL_COLUMNS, *_VERSION_COLS)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("reporting_month").parquet(panel_path))
    else:
        # A new table: the merged delivery is the whole panel.
        incoming.write.mode("overwrite").partitionBy("reporting_month").parquet(panel_path)
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    log = spark.createDataFrame([(d, number, now) for d in step], _LOG_SCHEMA)
    log.write.mode("append").parquet(f"{table}/applied")


def quarantined_lines(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(_QUARANTINE_SCHEMA).parquet(f"{table}/quarantine").drop("delivery")
