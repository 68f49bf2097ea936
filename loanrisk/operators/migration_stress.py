"""Transition matrices that follow unemployment, and what the book loses under each scenario's matrix.

Transitions are counted per month and pair of states first. The fit of a state's chances sees these counts
only, at most five a month, so its work does not grow with the book.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.config import DEFAULT_STATE
from loanrisk.functions import credit
from loanrisk.operators import migration, stress

DRIVER = "unemployment_rate"


def fit_shares(level: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Intercepts and slopes of multinomial shares in ``level``, given ``counts`` per level (rows) and class (columns).

    They maximise the log-likelihood minus half the sum of squared slopes, by Newton steps that are halved until they
    help. Every class must occur.
    """
    classes = counts.shape[1]
    centre = level.mean()
    inputs = np.column_stack([np.ones(len(level)), level - centre])
    penalty = np.array([0.0, 1.0])[:, None]
    totals = counts.sum(axis=1)

    def shares(weights):
        z = inputs @ weights
        z -= z.max(axis=1, keepdims=True)
        return z - np.log(np.exp(z).sum(axis=1, keepdims=True))

    def objective(weights):
        return (counts * shares(weights)).sum() - (penalty * weights ** 2).sum() / 2

    weights = np.zeros((2, classes))
    weights[0] = np.log(counts.sum(axis=0) / counts.sum())
    for _ in range(200):
        p = np.exp(shares(weights))
        gradient = inputs.T @ (counts - totals[:, None] * p) - penalty * weights
        spread = totals[:, None, None] * (p[:, :, None] * np.eye(classes) - p[:, :, None] * p[:, None, :])
        curvature = np.einsum("ni,nj,nkl->ikjl", inputs, inputs, spread).reshape(2 * classes, 2 * classes)
        curvature += np.diag(np.repeat(penalty.ravel(), classes))
        # Adding a constant to all intercepts changes no share; the smallest step leaves it out.
        step = np.linalg.lstsq(curvature, gradient.ravel(), rcond=1e-12)[0].reshape(2, classes)
        now, size = objective(weights), 1.0
        while size > 1e-8 and objective(weights + size * step) < now:
            size /= 2
        if size <= 1e-8:
            break
        weights = weights + size * step
        if np.abs(size * step).max() < 1e-12:
            break
    return weights[0] - weights[1] * centre, weights[1]


def _fit_state(counts: pd.DataFrame) -> pd.DataFrame:
    table = counts.pivot_table(index=DRIVER, columns="to_state", values="n", aggfunc="sum", fill_value=0)
    intercepts, slopes = fit_shares(table.index.to_numpy(float), table.to_numpy(float))
    return pd.DataFrame({"from_state": counts["from_state"].iloc[0], "to_state": table.columns,
                         "intercept": intercepts, "slope": slopes})


def unemployment_effects(pairs: DataFrame, monthly: DataFrame) -> DataFrame:
    """How unemployment moves the chances of each state a loan can go to: ``intercept`` and ``slope`` per pair of states.

    ``pairs`` are weighted transitions; those that start in a month without a rate take no part.
    """
    counts = pairs.groupBy("from_month", "from_state", "to_state").agg(F.sum("weight").alias("n"))
    rates = monthly.where(F.col(DRIVER).isNotNull()).select(F.col("reporting_month").alias("from_month"), DRIVER)
    return counts.join(F.broadcast(rates), "from_month").groupBy("from_state").applyInPandas(
        _fit_state, "from_state string, to_state string, intercept double, slope double")


def scenario_rates(monthly: DataFrame, scenarios: DataFrame) -> DataFrame:
    """The last known unemployment rate with each scenario's shock added."""
    known = monthly.where(F.col(DRIVER).isNotNull())
    latest = known.select(F.max_by(DRIVER, "reporting_month")).scalar()
    return stress.scenario_table(scenarios).select("scenario", (latest + F.col(DRIVER)).alias(DRIVER))


def scenario_matrices(effects: DataFrame, rates: DataFrame) -> DataFrame:
    """The transition matrix at each scenario's unemployment rate, in long form. Both inputs have a few rows."""
    each = effects.withColumn("_s", F.explode(rates.agg(F.collect_list(F.struct("scenario", DRIVER))).scalar()))
    row = Window.partitionBy("scenario", "from_state")
    level = each.select("_s.*", "from_state", "to_state", (F.col("intercept") + F.col("slope") * F.col(f"_s.{DRIVER}")).alias("_z"))
    weight = level.withColumn("_w", F.exp(F.col("_z") - F.max("_z").over(row)))
    return weight.select("scenario", "from_state", "to_state", (F.col("_w") / F.sum("_w").over(row)).alias("transition_probability"))


def stressed_book(book: DataFrame, matrices: DataFrame, rates: DataFrame, months: int = 12) -> DataFrame:
    """Defaults and losses of the book within ``months``, per scenario and state that its loans are in now.

    LGD has its stress add-on in all scenarios but the baseline.
    """
    curve = migration.lifetime_default_curve(matrices, months, by=("scenario",)).where(F.col("months") == months).select(
        "scenario", F.col("start_state").alias("risk_state"), F.col("cumulative_default_probability").alias("_chance"))
    # A few sums stand for the book: LGD takes six values.
    sums = book.groupBy("risk_state", credit.loss_given_default().alias("lgd")).agg(
        F.count("*").alias("loans"), F.sum(credit.exposure_at_default()).alias("ead"))
    each = sums.withColumn("_s", F.explode(rates.agg(F.collect_list(F.struct("scenario", DRIVER))).scalar())).select(
        "risk_state", "lgd", "loans", "ead", "_s.*").join(F.broadcast(curve), ["scenario", "risk_state"], "left")
    # Without any transition to learn from, loans stay in their state.
    chance = F.when(F.col("risk_state") == DEFAULT_STATE, 1.0).otherwise(F.coalesce("_chance", F.lit(0.0)))
    lgd = F.when(F.col("scenario") == stress.BASELINE, F.col("lgd")).otherwise(credit.stressed_loss_given_default("lgd"))
    return each.groupBy("scenario", "risk_state", DRIVER).agg(
        F.sum("loans").alias("loans"), F.max(chance).alias("default_probability"), F.sum("ead").alias("total_ead"),
        F.sum(chance * lgd * F.col("ead")).alias("total_expected_loss"))
