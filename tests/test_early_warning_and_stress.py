"""Jobs that look ahead: early-warning scores, and transition matrices that follow unemployment."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from loanrisk.config import CATEGORICAL_FEATURES, INTEGER_FEATURES, RISK_STATES
from loanrisk.operators import early_warning, migration, migration_stress
from loanrisk.plans import book, inputs
from loanrisk.plans import model as plans


def _fitted_by_hand(train: pd.DataFrame, scored: pd.DataFrame) -> np.ndarray:
    """Unpenalised logistic regression on the same features, built with pandas and solved by Newton's method."""
    columns, others = [np.ones(len(train))], [np.ones(len(scored))]
    for name in early_warning.NUMBERS:
        fill = train[name].astype(float).mean()
        fill = float(int(fill)) if name in INTEGER_FEATURES else fill
        columns.append(train[name].astype(float).fillna(fill).to_numpy())
        others.append(scored[name].astype(float).fillna(fill).to_numpy())
    for name in CATEGORICAL_FEATURES:
        counts = train[name].dropna().value_counts()
        order = {v: i for i, v in enumerate(sorted(counts.index, key=lambda v: (-counts[v], v)))}
        columns.append(train[name].map(lambda v: order.get(v, len(order))).astype(float).to_numpy())
        others.append(scored[name].map(lambda v: order.get(v, len(order))).astype(float).to_numpy())
    x, z, y = np.column_stack(columns), np.column_stack(others), train["defaulted"].to_numpy(float)
    mean, spread = x[:, 1:].mean(axis=0), x[:, 1:].std(axis=0)
    spread[spread == 0] = 1
    x[:, 1:], z[:, 1:] = (x[:, 1:] - mean) / spread, (z[:, 1:] - mean) / spread
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.lstsq((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p), rcond=1e-10)[0]
    return 1 / (1 + np.exp(-z @ w))


def test_early_warnings_equal_an_independent_fit(spark, sf001, monkeypatch):
    found = {r.loan_id: r for r in plans.early_warning_scores(spark, sf001).collect()}
    records = plans.model.normalize_categories(inputs.monthly_records(spark, sf001, early_warning.RECORD_COLUMNS)).toPandas()
    late = set(zip(*(records.loc[records["risk_state"] == "90+ DPD", c] for c in ("loan_id", "reporting_month"))))
    months = pd.PeriodIndex(records["reporting_month"], freq="M")
    chosen = records["current_loan_delinquency"].isin([0, 1, 2]) & ((months <= "2025-06") | (months == "2025-09"))
    candidates = records[chosen].copy()
    candidates["defaulted"] = [int(any((loan, str(pd.Period(month) + n)) in late for n in (1, 2, 3)))
                               for loan, month in zip(candidates["loan_id"], candidates["reporting_month"])]
    now = candidates["reporting_month"] == "2025-09"
    expected = _fitted_by_hand(candidates[~now], candidates[now])
    assert len(found) == now.sum() > 0
    for loan, defaulted, pd_ in zip(candidates.loc[now, "loan_id"], candidates.loc[now, "defaulted"], expected):
        assert found[loan].pd == pytest.approx(pd_, abs=1e-3) and found[loan].defaulted == defaulted

    # What is delivered for later months changes no score; without those months the outcome isn't known.
    real = inputs.stored_monthly_records
    monkeypatch.setattr(inputs, "stored_monthly_records", lambda *a: real(*a).where("reporting_month <= '2025-10'"))
    for row in plans.early_warning_scores(spark, sf001).collect():
        assert row.pd == pytest.approx(found[row.loan_id].pd, abs=1e-9) and row.defaulted is None
    monkeypatch.setattr(inputs, "stored_monthly_records", lambda *a: real(*a).where("risk_state <> '90+ DPD'"))
    with pytest.raises(ValueError, match="label"):
        plans.early_warning_scores(spark, sf001)


def test_outcome_looks_at_calendar_months(spark):
    rows = [("a", "2024-11", 0, "Current"), ("a", "2025-02", 4, "90+ DPD"), ("b", "2024-11", 2, "60 DPD"), ("b", "2025-03", 3, "90+ DPD"),
            ("c", "2024-12", None, "Missing"), ("d", "2024-12", 1, "30 DPD")]
    records = spark.createDataFrame(rows, "loan_id string, reporting_month string, current_loan_delinquency int, risk_state string")
    assert {r.loan_id: r.defaulted for r in early_warning.with_outcome(records).collect()} == {"a": 1, "b": 0, "d": 0}
    assert early_warning.with_outcome(records.limit(0)).count() == 0


def test_shares_are_at_the_maximum():
    """No direction improves the penalised likelihood, also where a class is rare or only one month is known."""
    random = np.random.default_rng(3)
    for months, scale in ((12, 1000), (12, 3), (1, 50), (30, 10 ** 7)):
        level = 4 + random.random(months)
        counts = random.integers(0, scale, (months, 4)).astype(float)
        counts[0] += 1
        a, b = migration_stress.fit_shares(level, counts)
        z = a + level[:, None] * b
        p = np.exp(z) / np.exp(z).sum(axis=1, keepdims=True)
        miss = counts - counts.sum(axis=1, keepdims=True) * p
        assert np.abs(miss.sum(axis=0)).max() < 1e-6 * counts.sum()
        assert np.abs(level @ miss - b).max() < 1e-6 * counts.sum()
    assert np.allclose(np.exp(migration_stress.fit_shares(np.array([4.0]), np.array([[7.0]]))[0]), 1)


def test_migration_stress_test(spark, sf001):
    rows = {(r.scenario, r.risk_state): r for r in book.migration_stress_test(spark, sf001).collect()}
    states = {state for _, state in rows}
    assert {s for s, _ in rows} == {"baseline", "adverse", "severely_adverse"} and states <= set(RISK_STATES)
    for (_, state), row in rows.items():
        same = rows["baseline", state]
        assert (row.loans, row.total_ead) == (same.loans, pytest.approx(same.total_ead))
        assert 0 <= row.default_probability <= 1 and (row.default_probability == 1) == (state == "90+ DPD")

    # The same chances by plain matrix powers, for the scenario with the greatest shock.
    monthly = {r.reporting_month: r.unemployment_rate for r in inputs.monthly_macro(spark, sf001).collect()
               if r.unemployment_rate is not None and r.reporting_month.startswith("2025")}
    pairs = migration.loan_transitions(inputs.loan_panel(spark, sf001)).toPandas()
    pairs = pairs[pairs["from_month"].isin(monthly)]
    rate = rows["severely_adverse", "Current"].unemployment_rate
    assert rate > rows["baseline", "Current"].unemployment_rate == pytest.approx(monthly[max(monthly)])
    chances = np.eye(5)
    for i, state in enumerate(RISK_STATES):
        table = pairs[pairs["from_state"] == state].groupby(["from_month", "to_state"]).size().unstack(fill_value=0)
        if state != "90+ DPD" and len(table):
            a, b = migration_stress.fit_shares(np.array([monthly[m] for m in table.index]), table.to_numpy(float))
            chances[i] = 0
            chances[i, [RISK_STATES.index(c) for c in table.columns]] = np.exp(a + b * rate) / np.exp(a + b * rate).sum()
    reached = np.linalg.matrix_power(chances, 12)[:, RISK_STATES.index("90+ DPD")]
    for state in states:
        assert rows["severely_adverse", state].default_probability == pytest.approx(reached[RISK_STATES.index(state)], abs=1e-9)


def test_migration_stress_without_transitions(spark):
    effects = spark.createDataFrame([], "from_state string, to_state string, intercept double, slope double")
    rates = spark.createDataFrame([("baseline", 4.0), ("worse", 6.0)], "scenario string, unemployment_rate double")
    loans = spark.createDataFrame([("Current", 70.0, 100.0, None), ("90+ DPD", None, None, 50.0)],
                                  "risk_state string, original_ltv double, current_actual_upb double, original_upb double")
    rows = migration_stress.stressed_book(loans, migration_stress.scenario_matrices(effects, rates), rates).collect()
    assert {(r.scenario, r.risk_state): (r.default_probability, round(r.total_expected_loss, 9)) for r in rows} == {
        ("baseline", "Current"): (0.0, 0.0), ("worse", "Current"): (0.0, 0.0),
        ("baseline", "90+ DPD"): (1.0, 17.5), ("worse", "90+ DPD"): (1.0, 22.5)}
