"""Metrics on hand-worked scores, rank metrics against brute force, and expected loss cases."""

from __future__ import annotations

import random

import pytest

from loanrisk.operators import evaluation, loss


def _scored(spark, labels, scores, preds=None):
    preds = preds or [1.0 if s > 0.5 else 0.0 for s in scores]
    return spark.createDataFrame(list(zip(labels, scores, preds)),
                                 "is_seriously_delinquent int, pd double, prediction double")


def test_hand_worked_metrics(spark):
    df = _scored(spark, [0, 0, 0, 0, 1, 1], [0.1, 0.2, 0.4, 0.6, 0.4, 0.9])
    assert abs(evaluation.roc_auc_exact(df).first().area_under_curve - 0.8125) < 1e-12
    assert abs(evaluation.roc_auc_binned(df) - 0.8125) < 1e-12
    assert abs(evaluation.accuracy(df).first().accuracy - 2 / 3) < 1e-12
    assert abs(evaluation.weighted_precision(df).first().weighted_precision - 2 / 3) < 1e-12
    zeros = _scored(spark, [0, 0, 0, 0, 1, 1], [0.1] * 6, [0.0] * 6)
    assert abs(evaluation.weighted_precision(zeros).first().weighted_precision - 4 / 9) < 1e-12
    assert evaluation.roc_auc_exact(_scored(spark, [0, 0], [0.1, 0.2])).first().area_under_curve is None


def _brute_auc_ks(labels, scores):
    pos = [s for lab, s in zip(labels, scores) if lab == 1]
    neg = [s for lab, s in zip(labels, scores) if lab == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    ks = max(abs(sum(p <= t for p in pos) / len(pos) - sum(n <= t for n in neg) / len(neg)) for t in set(scores))
    return wins / (len(pos) * len(neg)), ks


def test_rank_metrics_match_brute_force_with_ties(spark):
    rng = random.Random(7)
    labels = [rng.random() < 0.3 for _ in range(600)]
    scores = [round(rng.random() * (1.5 if lab else 1.0), 2) for lab in labels]  # rounding makes ties
    labels = [int(x) for x in labels]
    df = _scored(spark, labels, scores)
    auc, ks = _brute_auc_ks(labels, scores)
    assert abs(evaluation.roc_auc_exact(df).first().area_under_curve - auc) < 1e-12
    assert abs(evaluation.ks_statistic(df).first().ks - ks) < 1e-12
    assert abs(evaluation.roc_auc_binned(df) - auc) < 0.01


@pytest.mark.parametrize("buckets", [16, 4000])
def test_running_totals_against_prefix_sums(spark, buckets):
    rng = random.Random(3)
    values = sorted({rng.random() for _ in range(2000)})
    df = spark.createDataFrame([(v, rng.randint(0, 5)) for v in values], "v double, w long")
    rows = evaluation.running_totals(df, "v", ["w"], buckets=buckets).orderBy("v").collect()
    total = 0
    for r in rows:
        total += r.w
        assert r.cum_w == total


def test_expected_loss_cases(spark):
    rows = [(0.005, 60.0, 200000.0, 250000.0), (0.01, 80.0, None, 300000.0), (0.03, 90.0, 0.0, 100000.0),
            (0.07, 97.0, 100000.0, 120000.0), (0.10, None, None, None), (0.15, 97.5, 50000.0, 60000.0)]
    df = spark.createDataFrame(rows, "pd double, original_ltv double, current_actual_upb double, original_upb double")
    from loanrisk.functions import credit

    out = loss.with_expected_loss(df).withColumn("pd_band", credit.pd_band("pd")).collect()
    expected = [(0.20, 200000, "A: <1%", 200), (0.30, 300000, "B: 1%-3%", 900), (0.40, 0, "C: 3%-7%", 0),
                (0.50, 100000, "D: 7%-15%", 3500), (0.35, 0, "D: 7%-15%", 0), (0.60, 50000, "E: 15%+", 4500)]
    for r, (lgd, ead, band, el) in zip(out, expected):
        assert r.lgd == lgd and r.ead == ead and r.pd_band == band and abs(r.expected_loss - el) < 1e-6


def test_scorecard_half_predicts_zero(spark):
    df = spark.createDataFrame([(720 - 192, 75.0)], "borrower_credit_score int, original_ltv double")
    r = loss.score_with_scorecard(df).first()
    assert r.pd == 0.5 and r.prediction == 0.0
