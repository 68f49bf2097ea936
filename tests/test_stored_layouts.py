"""Inputs in other layouts and with values that can't be read or compared."""

from __future__ import annotations

import os
import tempfile

from loanrisk.operators.evaluation import ks_statistic
from loanrisk.sources import macro


def test_ks_of_one_class_is_null(spark):
    scored = spark.createDataFrame([(0.2, 0), (0.4, 0)], "pd double, is_seriously_delinquent int")
    row = ks_statistic(scored).first()
    assert (row.ks, row.positives, row.negatives) == (None, 0, 2)


def test_unreadable_dates_make_no_month(spark):
    rows = spark.createDataFrame([("UNRATE", "2025-01-01", "4.1"), ("UNRATE", "soon", "5.0")],
                                 "series_id string, observation_date string, obs_value string")
    assert [r.reporting_month for r in macro.macro_monthly(rows).collect()] == ["2025-01"]
