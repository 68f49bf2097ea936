"""Macro stress: loans rescored by the PD model with each scenario's shocks added to their indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.config import CATEGORICAL_FEATURES, MACRO_COLUMNS, NUMERIC_FEATURES
from loanrisk.functions import credit
from loanrisk.operators import model

#: What scoring a loan needs, next to the indicators of its month.
LOAN_COLUMNS = ["loan_id", "reporting_month", *CATEGORICAL_FEATURES, *(c for c in NUMERIC_FEATURES if c not in MACRO_COLUMNS)]
BASELINE = "baseline"


def scenario_table(scenarios: DataFrame) -> DataFrame:
    """One row per scenario with what it adds to each indicator; 0 where it lists no shock."""
    return scenarios.distinct().groupBy("scenario").agg(*(
        F.sum(F.when(F.col("indicator") == c, F.col("shock")).otherwise(0.0)).alias(c) for c in MACRO_COLUMNS))


def under_scenarios(loans: DataFrame, scenarios: DataFrame, fill_values: dict[str, float]) -> DataFrame:
    """Every loan once per scenario, with the shocks added to its indicators. Missing ones take their fill value first."""
    table = scenario_table(scenarios).agg(F.collect_list(F.struct("scenario", *MACRO_COLUMNS)))
    others = [c for c in loans.columns if c not in MACRO_COLUMNS]
    shocked = [(F.coalesce(c, F.lit(float(fill_values[c]))) + F.col(f"_shock.{c}")).alias(c) for c in MACRO_COLUMNS]
    return loans.withColumn("_shock", F.explode(table.scalar())).select(*others, "_shock.scenario", *shocked)


def stress_test(fitted, loans: DataFrame, scenarios: DataFrame, stress_lgd: bool = True) -> DataFrame:
    """Totals per scenario and ``portfolio`` of ``loans``, and over all portfolios as 'total'.

    With ``stress_lgd``, LGD has its add-on in all scenarios but the baseline. ``loss_change`` compares a
    portfolio's expected loss with that under the baseline (NULL when no such scenario is given).
    """
    rows = model.normalize_categories(under_scenarios(loans, scenarios, model.fill_values(fitted)))
    scored = model.score_with_model(fitted, rows).withColumn("ead", credit.exposure_at_default())
    lgd = credit.loss_given_default()
    if stress_lgd:
        lgd = F.when(F.col("scenario") == BASELINE, lgd).otherwise(credit.stressed_loss_given_default(lgd))
    sums = scored.groupBy("scenario", "portfolio").agg(
        F.count("*").alias("loans"), F.sum("ead").alias("total_ead"), F.sum("pd").alias("_pd"),
        F.sum(credit.expected_loss("pd", lgd, "ead")).alias("total_expected_loss"))
    # A few rows from here on: both portfolios and their sum.
    both = sums.withColumn("portfolio", F.explode(F.array("portfolio", F.lit("total")))).groupBy("scenario", "portfolio").agg(
        *(F.sum(c).alias(c) for c in ("loans", "total_ead", "_pd", "total_expected_loss")))
    baseline = F.max(F.when(F.col("scenario") == BASELINE, F.col("total_expected_loss"))).over(Window.partitionBy("portfolio"))
    return both.select("scenario", "portfolio", "loans", "total_ead", (F.col("_pd") / F.col("loans")).alias("avg_pd"),
                       "total_expected_loss", (F.col("total_expected_loss") - baseline).alias("loss_change"))
