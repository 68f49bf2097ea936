"""Jobs that use a stored PD model, and models fitted exactly or on earlier months."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanrisk.config import LABEL, MACRO_COLUMNS
from loanrisk.operators import evaluation, stress
from loanrisk.plans import book, inputs
from loanrisk.plans import model as plans
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def trained(spark, sf001):
    plans.pd_model_training(spark, sf001)
    return plans.storage.current_model(spark, plans._registry(spark), sf001)


def test_no_job_fits_when_a_model_is_stored(spark, sf001, trained, monkeypatch):
    monkeypatch.setattr(plans, "pd_model_training_job", None)
    scored = book.book_scoring(spark, sf001).collect()
    assert_same_rows(book.book_scoring(spark, sf001).collect(), scored)
    assert len(scored) == inputs.latest_snapshot(spark, sf001, ["reporting_month"]).count()
    assert all(r.prediction == float(r.pd > 0.5) and abs(r.expected_loss - r.pd * r.lgd * r.ead) < 1e-9 for r in scored)
    assert plans.storage.current_model(spark, plans._registry(spark), sf001) == trained

    tested = {(r.scenario, r.portfolio): r for r in book.growth_stress_test(spark, sf001).collect()}
    assert len(tested) == 9
    for (scenario, portfolio), row in tested.items():
        assert row.loans == tested["baseline", portfolio].loans
        assert row.total_ead == pytest.approx(tested["baseline", portfolio].total_ead)
        assert row.loss_change == pytest.approx(row.total_expected_loss - tested["baseline", portfolio].total_expected_loss)
    for scenario in ("baseline", "adverse", "severely_adverse"):
        for measure in ("loans", "total_ead", "total_expected_loss"):
            parts = sum(tested[scenario, portfolio][measure] for portfolio in ("book", "new"))
            assert tested[scenario, "total"][measure] == pytest.approx(parts)
    # The baseline has no shocks, so it is what scoring the book gives.
    assert tested["baseline", "book"].total_expected_loss == pytest.approx(sum(r.expected_loss for r in scored))


def test_missing_indicators_are_filled_before_the_shock(spark):
    loans = spark.createDataFrame([("a", None, 2.0)], "loan_id string, cpi double, unemployment_rate double")
    loans = loans.select("*", *(F.lit(1.0).alias(c) for c in MACRO_COLUMNS if c not in loans.columns))
    scenarios = spark.createDataFrame([("baseline", "cpi", 0.0), ("worse", "cpi", 5.0)], "scenario string, indicator string, shock double")
    rows = stress.under_scenarios(loans, scenarios, {c: 100.0 for c in MACRO_COLUMNS}).orderBy("scenario").collect()
    assert [(r.scenario, r.cpi, r.unemployment_rate) for r in rows] == [("baseline", 100.0, 2.0), ("worse", 105.0, 2.0)]
    assert stress.under_scenarios(loans, scenarios.limit(0), {c: 1.0 for c in MACRO_COLUMNS}).count() == 0


def test_auc_by_group_equals_the_pairs_in_order(spark):
    rows = [(g, float((i * 7919 + ord(g)) % 50) if g != "c" else 1.0, int((i * 31) % 7 < 2)) for g in "abc" for i in range(400)]
    rows += [("one class", 0.5, 1), (None, 0.1, 0), (None, 0.9, 1)]
    scored = spark.createDataFrame(rows, f"month string, pd double, {LABEL} int")
    found = {r.month: r.area_under_curve for r in evaluation.roc_auc_by_group(scored, "month").collect()}
    for group in {r[0] for r in rows}:
        ones = [s for g, s, y in rows if g == group and y]
        zeros = [s for g, s, y in rows if g == group and not y]
        pairs = [(a > b) + (a == b) / 2 for a in ones for b in zeros]
        assert found.pop(group) == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)
    assert not found


def test_validation_rows_never_change_the_model(spark, sf001, monkeypatch):
    rows = plans.pd_out_of_time_validation(spark, sf001).orderBy("reporting_month").collect()
    assert [r.reporting_month for r in rows] == ["2025-10", "2025-11", "2025-12"]
    real = inputs.training_rows

    def half_the_test_rows(*arguments):
        return real(*arguments).where("reporting_month < '2025-10' or (reporting_month = '2025-11' and loan_id % 2 = 0)")

    monkeypatch.setattr(inputs, "training_rows", half_the_test_rows)
    (fewer,) = plans.pd_out_of_time_validation(spark, sf001).collect()
    assert 0 < fewer.records < rows[1].records
    monkeypatch.setattr(inputs, "training_rows", lambda *a: real(*a).where("loan_id % 2 = 0 or reporting_month < '2025-10'"))
    again = {r.reporting_month: r for r in plans.pd_out_of_time_validation(spark, sf001).collect()}
    assert tuple(again["2025-11"]) == pytest.approx(tuple(fewer))
    monkeypatch.setattr(inputs, "training_rows", lambda *a: real(*a).where(f"{LABEL} = 0"))
    with pytest.raises(ValueError, match="label"):
        plans.pd_out_of_time_validation(spark, sf001)
