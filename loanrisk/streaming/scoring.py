"""Per-event enrichment and scoring, shared by the stream and its batch equivalent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.config import MACRO_COLUMNS
from loanrisk.functions import credit
from loanrisk.operators import model as pd_model


def join_macro(events: DataFrame, monthly_macro: DataFrame) -> DataFrame:
    """Left join of events to the monthly indicators on the event month.

    The macro table has one row per month of one year, so it is broadcast; the
    join never drops or repeats an event.
    """
    macro = monthly_macro.select("reporting_month", *MACRO_COLUMNS)
    return events.join(F.broadcast(macro), "reporting_month", "left")


def score_with_scorecard(events: DataFrame) -> DataFrame:
    """Scorecard PD from the event's own score and LTV, then EAD, LGD and expected loss."""
    return (events.withColumn("pd", credit.scorecard_pd())
                  .withColumn("prediction", credit.prediction_from_pd("pd"))
                  .transform(credit.with_credit_measures))


def score_with_model(events: DataFrame, fitted) -> DataFrame:
    """Normalise categories as in training, apply the stored model, add the credit measures."""
    normalised = pd_model.normalize_categories(events)
    scored = fitted.transform(normalised).withColumn("pd", credit.class_one_probability("probability"))
    return scored.drop(*[c for c in pd_model.model_output_columns() if c != "prediction"]) \
                 .transform(credit.with_credit_measures)
