"""Transitions on hand-built loans, hot-loan safety, and matrix projections against numpy."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from loanrisk.config import RISK_STATES
from loanrisk.operators import migration

SCHEMA = "loan_id string, reporting_date date, reporting_month string, risk_state string, credit_score_band string"


def _rows(spec):
    out = []
    for loan, month, state in spec:
        d = dt.date(2025, month, 1) if month else None
        out.append((loan, d, d.strftime("%Y-%m") if d else None, state, "Good"))
    return out


HAND = _rows([
    ("A", 1, "Current"), ("A", 2, "30 DPD"), ("A", 3, "60 DPD"), ("A", 4, "90+ DPD"), ("A", 5, "90+ DPD"),
    ("B", 1, "Current"), ("B", 2, "Current"), ("B", 4, "30 DPD"), ("B", 5, "Current"),
    ("C", 1, "Current"), ("C", 2, "Missing"), ("C", 3, "Current"),
    ("D", 1, "Current"),
    ("E", None, "30 DPD"),
])


def test_hand_worked_transitions(spark):
    panel = spark.createDataFrame(HAND, SCHEMA)
    assert migration.loan_transitions(panel).count() == 9
    probs = {(r.from_state, r.to_state): r.transition_probability
             for r in migration.transition_matrix(panel).collect()}
    assert probs == {
        ("Current", "30 DPD"): 0.5, ("Current", "Current"): 0.25, ("Current", "Missing"): 0.25,
        ("30 DPD", "60 DPD"): 0.5, ("30 DPD", "Current"): 0.5, ("60 DPD", "90+ DPD"): 1.0,
        ("90+ DPD", "90+ DPD"): 1.0, ("Missing", "Current"): 1.0,
    }
    gaps = migration.reporting_gaps(panel).collect()
    assert [(r.loan_id, r.from_month, r.to_month, r.missing_months) for r in gaps] == [("B", "2025-02", "2025-04", 1)]


def _brute_force_transitions(rows):
    by_loan = {}
    for loan, d, month, state, band in rows:
        if d is not None:
            by_loan.setdefault(loan, []).append((d, state, month))
    out = []
    for recs in by_loan.values():
        recs.sort(key=lambda r: (r[0], r[1]))
        out += [(a[2], b[2], a[1], b[1]) for a, b in zip(recs, recs[1:])]
    return sorted(out)


def test_hot_loan_with_many_repeats_matches_brute_force(spark):
    # One loan carries most rows (repeated and restated records), plus a NULL loan id.
    rows = _rows([("H", 1, "Current")] * 500 + [("H", 1, "30 DPD")] * 7 + [("H", 2, "30 DPD")] * 300
                 + [("H", 3, "Current")] + [(None, 1, "Current"), (None, 1, "Missing"), (None, 2, "Current")])
    panel = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.from_month, r.to_month, r.from_state, r.to_state)
                 for r in migration.loan_transitions(panel).collect())
    assert got == _brute_force_transitions(rows)
    # Expansion in small chunks (the path a very hot run takes) gives the same rows.
    pairs = migration.weighted_transitions(panel).select("loan_id", "from_month", "to_month", "from_state",
                                                         "to_state", "weight")
    chunked = sorted((r.from_month, r.to_month, r.from_state, r.to_state)
                     for r in migration.expand_weights(pairs, chunk=37).collect())
    assert chunked == got


def _dense(matrix_rows):
    idx = {s: i for i, s in enumerate(RISK_STATES)}
    p = np.zeros((5, 5))
    for r in matrix_rows:
        p[idx[r.from_state], idx[r.to_state]] = r.transition_probability
    for i in range(5):
        if p[i].sum() == 0:
            p[i, i] = 1.0
    return p


def test_multi_step_and_lifetime_curve_match_numpy(spark):
    panel = spark.createDataFrame(HAND, SCHEMA)
    matrix = migration.transition_matrix(panel)
    p = _dense(matrix.collect())
    steps = {(r.step, r.from_state, r.to_state): r.probability
             for r in migration.multi_step_migration(matrix, 12).collect()}
    assert len(steps) == 12 * 25
    for k in (1, 2, 12):
        pk = np.linalg.matrix_power(p, k)
        for i, a in enumerate(RISK_STATES):
            for j, b in enumerate(RISK_STATES):
                assert abs(steps[(k, a, b)] - pk[i, j]) < 1e-12
    q = p.copy()
    q[3] = [0, 0, 0, 1, 0]
    curve = {(r.start_state, r.months): r.cumulative_default_probability
             for r in migration.lifetime_default_curve(matrix, 36).collect()}
    assert len(curve) == 4 * 36
    for (start, k), value in curve.items():
        assert abs(value - np.linalg.matrix_power(q, k)[RISK_STATES.index(start), 3]) < 1e-12
        if k > 1:
            assert value >= curve[(start, k - 1)] - 1e-15


def test_forecast_and_new_loans_conserve_mass(spark):
    panel = spark.createDataFrame(HAND, SCHEMA)
    matrix = migration.transition_matrix(panel)
    forecast = migration.state_distribution_forecast(panel, matrix, 12)
    sums = forecast.groupBy("step").agg(F.sum("share").alias("s")).collect()
    assert len(sums) == 13 and all(abs(r.s - 1.0) < 1e-12 for r in sums)
    start = {r.risk_state: r.share for r in forecast.filter("step = 0").collect()}
    # May holds loan A (90+ DPD) and loan B (Current).
    assert start == {"Current": 0.5, "30 DPD": 0.0, "60 DPD": 0.0, "90+ DPD": 0.5, "Missing": 0.0}
    new = spark.createDataFrame([(40,)], "loans bigint")
    expected = migration.new_loan_migration(matrix, new, 12)
    totals = expected.groupBy("step").agg(F.sum("expected_loans").alias("s")).collect()
    assert all(abs(r.s - 40.0) < 1e-9 for r in totals)


def test_delinquency_episodes(spark):
    records = _rows([
        ("cured", 1, "30 DPD"), ("cured", 2, "Missing"), ("cured", 4, "90+ DPD"), ("cured", 5, "60 DPD"), ("cured", 6, "Current"),
        ("cured", 7, "30 DPD"), ("cured", 8, "Missing"),
        ("left", 1, "Current"), ("left", 2, "60 DPD"), ("fine", 1, "Current"), ("fine", 8, "Missing")])
    found = migration.delinquency_episodes(spark.createDataFrame(records, SCHEMA)).orderBy("loan_id", "first_month").collect()
    assert [tuple(r) for r in found] == [
        ("cured", "2025-01", "2025-05", 3, "90+ DPD", "2025-06", "cured"),
        ("cured", "2025-07", "2025-07", 1, "30 DPD", None, "open"),
        ("left", "2025-02", "2025-02", 1, "60 DPD", None, "left")]
    assert migration.delinquency_episodes(spark.createDataFrame([], SCHEMA)).count() == 0
