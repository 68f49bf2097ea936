"""Jobs over the current book (each loan's latest record) with models and matrices that exist already."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.config import DEFAULT_STATE
from loanrisk.functions import credit
from loanrisk.operators import loss, migration, migration_stress, model, originations, stress
from loanrisk.plans import inputs
from loanrisk.plans.inputs import EVENTS_CTES, PANEL_CTES, TRANSITION_CTES
from loanrisk.plans.model import stored_pd_model
from loanrisk.plans.prepare import DELIVERY_RANK_EXPR
from loanrisk.session import new_run_folder
from loanrisk.sources import macro, storage, tables


def _with_indicators(spark: SparkSession, data_dir: str, loans: DataFrame) -> DataFrame:
    """Loans with the monthly indicators of their reporting month; at most twelve months are joined."""
    monthly = macro.macro_for_year(inputs.monthly_macro(spark, data_dir))
    return loans.join(F.broadcast(monthly), "reporting_month", "left")


def book_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loan of the book scored by the stored PD model: probability, band and expected loss."""
    book = _with_indicators(spark, data_dir, inputs.latest_snapshot(spark, data_dir, stress.LOAN_COLUMNS))
    scored = model.score_with_model(stored_pd_model(spark, data_dir), model.normalize_categories(book))
    return loss.with_expected_loss(scored).withColumn("prediction", credit.prediction_from_pd()).select(
        "loan_id", "reporting_month", "pd", "prediction", "pd_band", "ead", "lgd", "expected_loss")


def growth_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected loss of the book and of newly originated loans under each macro scenario, by the stored PD model."""
    path = f"{new_run_folder(spark, 'growth_stress_test')}/book"
    storage.write_table(inputs.latest_snapshot(spark, data_dir, stress.LOAN_COLUMNS), path)
    book = spark.read.parquet(path)
    new = loss.new_originations(inputs.parseable_events(spark, data_dir), book).select(*book.columns)
    loans = book.withColumn("portfolio", F.lit("book")).unionByName(new.withColumn("portfolio", F.lit("new")))
    return stress.stress_test(stored_pd_model(spark, data_dir), _with_indicators(spark, data_dir, loans),
                              tables.stress_scenarios(spark, data_dir))


def scenario_expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected loss of the book under each macro scenario, with LGD unchanged."""
    book = inputs.latest_snapshot(spark, data_dir, stress.LOAN_COLUMNS).withColumn("portfolio", F.lit("book"))
    tested = stress.stress_test(stored_pd_model(spark, data_dir), _with_indicators(spark, data_dir, book),
                                tables.stress_scenarios(spark, data_dir), stress_lgd=False)
    return tested.where("portfolio = 'book'").select(
        "scenario", "loans", "avg_pd", "total_ead", "total_expected_loss").orderBy("scenario")


def lifetime_expected_loss(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Expected loss of each loan in the book over the next ``months``, from the migration matrix of the whole tape."""
    columns = ["reporting_month", "risk_state", "original_ltv", "current_actual_upb", "original_upb"]
    book = inputs.latest_snapshot(spark, data_dir, columns)
    matrix = migration.transition_matrix(inputs.loan_panel(spark, data_dir))
    curve = migration.lifetime_default_curve(matrix, months).where(F.col("months") == months).select(
        F.col("start_state").alias("risk_state"), F.col("cumulative_default_probability").alias("_chance"))
    # The curve has a row for every state but default.
    chance = F.when(F.col("risk_state") == DEFAULT_STATE, 1.0).otherwise(F.col("_chance"))
    scored = loss.with_expected_loss(book.join(F.broadcast(curve), "risk_state", "left").withColumn("pd", chance))
    return scored.select("loan_id", "reporting_month", "risk_state", F.col("pd").alias("default_probability"), "lgd", "ead",
                         "expected_loss")


def migration_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each macro scenario shifts the transition matrix, and the book's defaults and losses over twelve months then.

    The scenarios' matrices are published as one CSV report.
    """
    out = new_run_folder(spark, "migration_stress_test")
    monthly = macro.macro_for_year(inputs.monthly_macro(spark, data_dir))
    pairs = migration.weighted_transitions(inputs.loan_panel(spark, data_dir))
    storage.write_table(migration_stress.unemployment_effects(pairs, monthly), f"{out}/effects")
    rates = migration_stress.scenario_rates(monthly, tables.stress_scenarios(spark, data_dir))
    matrices = migration_stress.scenario_matrices(spark.read.parquet(f"{out}/effects"), rates)
    storage.write_csv_report(matrices.orderBy("scenario", "from_state", "to_state"), f"{out}/transition_matrices")
    book = inputs.latest_snapshot(spark, data_dir, ["risk_state", "original_ltv", "current_actual_upb", "original_upb"])
    return migration_stress.stressed_book(book, matrices, rates)


def origination_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which newly originated loans have reached the tape, and which terms differ from what the feed reported."""
    return originations.reconcile_originations(inputs.parsed_feed(spark, data_dir),
                                               inputs.latest_snapshot(spark, data_dir, originations.TERMS))


# ---------------------------------------------------------------- reference SQL (DuckDB)


LIFETIME_EXPECTED_LOSS_SQL = f"""WITH RECURSIVE {TRANSITION_CTES},
chance(months, state, reached) AS (
  SELECT 0, state, CASE WHEN state = '90+ DPD' THEN 1.0 ELSE 0.0 END::DOUBLE FROM states
  UNION ALL
  SELECT c.months + 1, p.from_state, CASE WHEN p.from_state = '90+ DPD' THEN 1.0 ELSE SUM(p.prob * c.reached) END::DOUBLE
  FROM chance c JOIN p ON p.to_state = c.state WHERE c.months < 12 GROUP BY 1, 2
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY loan_id ORDER BY reporting_date DESC, {DELIVERY_RANK_EXPR} DESC,
                                line_number DESC, source_file DESC) AS rn
  FROM panel_lines WHERE loan_id IS NOT NULL AND reporting_date IS NOT NULL
), book AS (
  SELECT loan_id, reporting_month, risk_state,
    CASE WHEN original_ltv IS NULL THEN 0.35 WHEN original_ltv <= 60 THEN 0.20 WHEN original_ltv <= 80 THEN 0.30
         WHEN original_ltv <= 90 THEN 0.40 WHEN original_ltv <= 97 THEN 0.50 ELSE 0.60 END::DOUBLE AS lgd,
    COALESCE(current_actual_upb, original_upb, 0.0)::DOUBLE AS ead
  FROM ranked WHERE rn = 1
)
SELECT loan_id, reporting_month, risk_state, reached AS default_probability, lgd, ead, reached * lgd * ead AS expected_loss
FROM book JOIN chance ON state = risk_state AND months = 12"""

_DIFFERENCES = ", ".join(
    f"CASE WHEN NULLIF(CAST(e.{c} AS VARCHAR), '') IS DISTINCT FROM NULLIF(CAST(b.{c} AS VARCHAR), '') THEN '{c}' END"
    for c in originations.TERMS)

ORIGINATION_RECONCILIATION_SQL = f"""WITH {PANEL_CTES}, {EVENTS_CTES},
book AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY loan_id ORDER BY reporting_date DESC, {DELIVERY_RANK_EXPR} DESC,
                                              line_number DESC, source_file DESC) AS rn
                 FROM panel_lines WHERE loan_id IS NOT NULL AND reporting_date IS NOT NULL) WHERE rn = 1
), fed AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY loan_id ORDER BY feed_offset) AS k FROM events WHERE loan_id IS NOT NULL)
  WHERE k = 1
)
SELECT e.loan_id, e.feed_offset, b.loan_id IS NOT NULL AS on_tape,
  CASE WHEN b.loan_id IS NOT NULL THEN [x FOR x IN [{_DIFFERENCES}] IF x IS NOT NULL] END AS differing_fields
FROM fed e LEFT JOIN book b ON b.loan_id = e.loan_id"""
