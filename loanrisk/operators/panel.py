"""The loan-month panel and the reports built directly on it.

The panel is the typed tape plus the serious-delinquency label, the reporting
month and six risk bands. It keeps one row per non-empty tape line, repeats
included: deduplication is a separate, explicit step (latest snapshot, upsert).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.config import DEFAULT_MACRO_YEAR, MACRO_COLUMNS, PANEL_COLUMNS, TAPE_FIELDS
from loanrisk.functions import bands
from loanrisk.sources import tape
from loanrisk.sources.macro import macro_for_year


def add_panel_columns(typed: DataFrame) -> DataFrame:
    """Derive the label, reporting calendar and risk bands from typed tape fields."""
    date = bands.reporting_date("monthly_reporting_period")
    return typed.select(
        "*",
        bands.serious_delinquency("current_loan_delinquency").alias("is_seriously_delinquent"),
        date.alias("reporting_date"),
        bands.month_key(date).alias("reporting_month"),
        bands.credit_score_band("borrower_credit_score").alias("credit_score_band"),
        bands.ltv_band("original_ltv").alias("ltv_band"),
        bands.dti_band("dti").alias("dti_band"),
        bands.loan_age_band("loan_age").alias("loan_age_band"),
        bands.upb_band("current_actual_upb").alias("upb_band"),
        bands.risk_state("current_loan_delinquency").alias("risk_state"),
    )


def loan_panel(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Panel rows of the non-empty tape lines; ``keep`` carries line columns along."""
    keep = keep or []
    return add_panel_columns(tape.typed_fields(lines, keep=keep)).select(*keep, *PANEL_COLUMNS)


def modelling_base(panel: DataFrame, monthly_macro: DataFrame, year: str = DEFAULT_MACRO_YEAR) -> DataFrame:
    """Panel rows left-joined to the year's monthly macro indicators.

    The macro side has at most one row per calendar month of one year (twelve),
    a bound that does not depend on the book, so it is broadcast and the panel
    is never shuffled for this join.
    """
    macro = macro_for_year(monthly_macro, year).select("reporting_month", *MACRO_COLUMNS)
    joined = panel.join(F.broadcast(macro), "reporting_month", "left")
    others = [c for c in PANEL_COLUMNS if c != "reporting_month"]
    return joined.select("reporting_month", *others, *MACRO_COLUMNS)


def delivery_order_key() -> F.Column:
    """Ordering of tape lines by delivery: delivery, then line number, then file name."""
    return F.struct(tape.delivery_rank("source_file").alias("delivery"),
                    F.col("line_number"), F.col("source_file"))


# The typed field that each derived column comes from.
_DERIVED_FROM = {
    "is_seriously_delinquent": "current_loan_delinquency", "reporting_date": "monthly_reporting_period",
    "reporting_month": "monthly_reporting_period", "credit_score_band": "borrower_credit_score", "ltv_band": "original_ltv",
    "dti_band": "dti", "loan_age_band": "loan_age", "upb_band": "current_actual_upb", "risk_state": "current_loan_delinquency",
}


def latest_records(lines: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Panel row of the latest line per ``keys`` (loan_id, or loan_id and reporting_month); only ``columns`` are filled.

    Latest reporting_date wins, then the line delivered last; lines without loan or date take no part.
    ``_delivery``, ``_line_number`` and ``_source_file`` say which line it was. Written as a ``max_by``
    aggregation, so a key's lines are merged before the shuffle and a key with very many lines never lands
    whole in one task. The aggregate sorts its rows, so it carries only the typed fields that ``columns``
    need; bands are derived afterwards, for the lines that are kept.
    """
    needed = {_DERIVED_FROM.get(c, c) for c in columns} - {"loan_id"}
    date = bands.reporting_date("monthly_reporting_period")
    rows = tape.typed_fields(lines, keep=["source_file", "line_number"]).withColumn("_date", date)
    rows = rows.filter(F.col("loan_id").isNotNull() & F.col("_date").isNotNull())
    by = [bands.month_key(F.col("_date")).alias(k) if k == "reporting_month" else F.col(k) for k in keys]
    order = F.struct(F.col("_date"), delivery_order_key().alias("line"))
    latest = rows.groupBy(*by).agg(F.max_by(F.struct(*sorted(needed)), order).alias("r"), F.max(order).alias("_order"))
    typed = latest.select(
        "loan_id", F.col("_order.line.delivery").alias("_delivery"), F.col("_order.line.line_number").alias("_line_number"),
        F.col("_order.line.source_file").alias("_source_file"),
        *[(F.col(f"r.{name}") if name in needed else F.lit(None).cast(kind)).alias(name)
          for _, name, kind in TAPE_FIELDS if name != "loan_id"])
    return add_panel_columns(typed)


def latest_loan_snapshot(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each loan's most recent record: the current state of the book, with ``columns`` (default: all panel columns)."""
    columns = [c for c in (columns or PANEL_COLUMNS) if c != "loan_id"]
    return latest_records(lines, ["loan_id"], columns).select("loan_id", *columns)


def duplicate_records(lines: DataFrame) -> DataFrame:
    """Loan-months delivered on more than one tape line.

    line_count = lines of the key; distinct_records = distinct line texts (1
    means pure repeats); source_files = the files it came in, sorted.
    """
    typed = tape.typed_fields(lines, keep=["source_file", "record"])
    keyed = typed.filter(F.col("loan_id").isNotNull() & F.col("monthly_reporting_period").isNotNull())
    return (keyed.groupBy("loan_id", "monthly_reporting_period")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_distinct(F.unhex(F.sha2("record", 256))).alias("distinct_records"),
                 F.array_sort(F.collect_set("source_file")).alias("source_files"))
            .filter(F.col("line_count") > 1))


def delivery_lateness(lines: DataFrame) -> DataFrame:
    """Per delivery file: non-empty lines, undated lines, and lines older than the delivery's quarter."""
    typed = tape.checked_fields(lines, keep=["source_file"])
    date = bands.reporting_date("monthly_reporting_period")
    month = bands.month_key(date)
    dated = date.isNotNull()
    start = tape.delivery_start_month("source_file")
    return (typed.groupBy("source_file")
            .agg(F.count_if(F.col("record") != "").alias("line_count"),
                 F.count_if(~dated & (F.col("record") != "")).alias("undated_lines"),
                 F.count_if(dated & start.isNotNull() & (month < start)).alias("late_lines"),
                 F.min(F.when(dated, month)).alias("earliest_month"),
                 F.max(F.when(dated, month)).alias("latest_month")))
