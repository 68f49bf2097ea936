"""Credit-risk measures as Column expressions: EAD, LGD, PD band, expected loss.

The same expressions score batch frames and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanrisk.config import MAX_STRESS_LGD, STRESS_LGD_ADD_ON


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exposure_at_default(current_upb: Column | str = "current_actual_upb",
                        original_upb: Column | str = "original_upb") -> Column:
    """Current balance, else original balance, else 0 (a current balance of 0 stays 0)."""
    return F.coalesce(_col(current_upb), _col(original_upb), F.lit(0.0))


def loss_given_default(ltv: Column | str = "original_ltv") -> Column:
    """LTV-based LGD proxy; unknown LTV gets 0.35."""
    v = _col(ltv)
    return (F.when(v.isNull(), F.lit(0.35))
            .when(v <= 60, F.lit(0.20))
            .when(v <= 80, F.lit(0.30))
            .when(v <= 90, F.lit(0.40))
            .when(v <= 97, F.lit(0.50))
            .otherwise(F.lit(0.60)))


def stressed_loss_given_default(lgd: Column | str = "lgd",
                                add_on: float = STRESS_LGD_ADD_ON,
                                cap: float = MAX_STRESS_LGD) -> Column:
    """LGD plus a stress add-on, capped."""
    return F.least(_col(lgd) + F.lit(add_on), F.lit(cap))


def pd_band(pd: Column | str = "pd") -> Column:
    """Grade A-E of a probability of default; NULL and NaN grade E."""
    v = _col(pd)
    return (F.when(v < 0.01, "A: <1%")
            .when(v < 0.03, "B: 1%-3%")
            .when(v < 0.07, "C: 3%-7%")
            .when(v < 0.15, "D: 7%-15%")
            .otherwise("E: 15%+"))


def expected_loss(pd: Column | str = "pd", lgd: Column | str = "lgd",
                  ead: Column | str = "ead") -> Column:
    """PD x LGD x EAD, unrounded and undiscounted."""
    return _col(pd) * _col(lgd) * _col(ead)


def class_one_probability(probability: Column | str = "probability") -> Column:
    """Probability of class 1 from an MLlib probability vector."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(_col(probability)).getItem(1)


def scorecard_pd(score: Column | str = "borrower_credit_score",
                 ltv: Column | str = "original_ltv") -> Column:
    """A fixed logistic scorecard on credit score and LTV.

    It is a transparent stand-in for the fitted model, so that every measure
    downstream of PD can be checked exactly.
    """
    s = F.coalesce(_col(score).cast("double"), F.lit(720.0))
    v = F.coalesce(_col(ltv).cast("double"), F.lit(75.0))
    z = F.lit(-3.0) + (F.lit(720.0) - s) / F.lit(64.0) + (v - F.lit(75.0)) / F.lit(32.0)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def prediction_from_pd(pd: Column | str = "pd") -> Column:
    """Class 1 when PD is above one half (exactly 0.5 predicts 0)."""
    return F.when(_col(pd) > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))


def with_credit_measures(df, pd_col: str = "pd"):
    """Attach pd_band, ead, lgd and expected_loss to a frame that carries PD."""
    return (df.withColumn("pd_band", pd_band(pd_col))
              .withColumn("ead", exposure_at_default())
              .withColumn("lgd", loss_given_default())
              .withColumn("expected_loss", expected_loss(pd_col, "lgd", "ead")))
