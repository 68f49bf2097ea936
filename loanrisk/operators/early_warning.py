"""Loans that are not in default yet, with whether they will be soon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.config import CATEGORICAL_FEATURES, DEFAULT_STATE, MACRO_COLUMNS, NUMERIC_FEATURES

OUTCOME = "defaulted"
#: How far behind a loan is now, and what is known of it; no indicators of the economy.
NUMBERS = ["current_loan_delinquency", *(c for c in NUMERIC_FEATURES if c not in MACRO_COLUMNS)]
RECORD_COLUMNS = ["loan_id", "reporting_month", "risk_state", *NUMBERS, *CATEGORICAL_FEATURES]


def month_number(month: Column | str) -> Column:
    """Months since year 0 of a ``yyyy-MM`` text."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def with_outcome(records: DataFrame, horizon: int = 3) -> DataFrame:
    """The records of loans up to two payments behind, with ``defaulted``: 1 if the loan is in default within ``horizon`` months.

    ``records`` has one row per loan and month. A loan that leaves before counts as not defaulted.
    """
    soon = Window.partitionBy("loan_id").orderBy("_month").rangeBetween(1, horizon)
    defaulted = F.max(F.when(F.col("risk_state") == DEFAULT_STATE, 1).otherwise(0)).over(soon)
    followed = records.withColumn("_month", month_number("reporting_month")).withColumn(OUTCOME, F.coalesce(defaulted, F.lit(0)))
    return followed.where(F.col("current_loan_delinquency").between(0, 2)).drop("_month")
