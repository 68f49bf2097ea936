"""Risk bands of a loan record as Column expressions.

Each ladder is evaluated top to bottom and the first matching rule wins. A NULL
input gives 'Missing'. NaN compares above every number in Spark, so it falls
to the last rule. Four ladders include their upper edge, so they are written
as explicit comparisons rather than ``Bucketizer`` bins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def serious_delinquency(delinquency: Column | str) -> Column:
    """1 when three or more months past due, else 0 (unknown counts as 0)."""
    return F.when(_col(delinquency) >= 3, F.lit(1)).otherwise(F.lit(0))


def credit_score_band(score: Column | str) -> Column:
    s = _col(score)
    return (F.when(s.isNull() | (s < 0), "Missing")
            .when(s < 620, "Poor")
            .when(s < 680, "Fair")
            .when(s < 720, "Good")
            .when(s < 760, "Very Good")
            .otherwise("Excellent"))


def ltv_band(ltv: Column | str) -> Column:
    v = _col(ltv)
    return (F.when(v.isNull(), "Missing")
            .when(v <= 60, "<=60")
            .when(v <= 80, "61-80")
            .when(v <= 90, "81-90")
            .when(v <= 97, "91-97")
            .otherwise(">97"))


def dti_band(dti: Column | str) -> Column:
    v = _col(dti)
    return (F.when(v.isNull(), "Missing")
            .when(v <= 20, "<=20")
            .when(v <= 35, "21-35")
            .when(v <= 45, "36-45")
            .otherwise("46+"))


def loan_age_band(age: Column | str) -> Column:
    v = _col(age)
    return (F.when(v.isNull(), "Missing")
            .when(v <= 12, "0-12 months")
            .when(v <= 36, "13-36 months")
            .when(v <= 60, "37-60 months")
            .otherwise("60+ months"))


def upb_band(upb: Column | str) -> Column:
    v = _col(upb)
    return (F.when(v.isNull(), "Missing")
            .when(v < 100000, "<100K")
            .when(v < 250000, "100K-249K")
            .when(v < 500000, "250K-499K")
            .otherwise("500K+"))


def risk_state(delinquency: Column | str) -> Column:
    v = _col(delinquency)
    return (F.when(v.isNull(), "Missing")
            .when(v == 0, "Current")
            .when(v == 1, "30 DPD")
            .when(v == 2, "60 DPD")
            .otherwise("90+ DPD"))


def reporting_date(period: Column | str) -> Column:
    """First day of an ``MMyyyy`` reporting period; NULL unless it is exactly that."""
    p = _col(period)
    valid = p.rlike(r"^(0[1-9]|1[0-2])[0-9]{4}$")
    return F.when(
        valid,
        F.make_date(F.substring(p, 3, 4).cast("int"), F.substring(p, 1, 2).cast("int"), F.lit(1)),
    )


def month_key(date: Column | str) -> Column:
    """``yyyy-MM`` text of a date, the key that joins loans to macro data."""
    return F.date_format(_col(date), "yyyy-MM")
