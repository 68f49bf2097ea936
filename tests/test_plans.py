"""Plan-level guarantees that keep the jobs efficient on large inputs, and checks on odd rows."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from loanrisk.plans import inputs, loss, migration, model, portfolio, prepare
from tests.conftest import data_root


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_line_is_split_once_even_under_filters(spark, sf0001):
    snapshot = prepare.latest_loan_snapshot(spark, sf0001)
    assert _optimized(snapshot).count("split(") == 1
    validation = prepare.tape_validation_quarantine(spark, sf0001)
    assert _optimized(validation).count("split(") <= 2


def test_latest_records_carry_no_bands_through_their_aggregate(spark, sf0001):
    """The aggregate sorts whole splits, so what it carries decides a task's memory."""
    plan = _optimized(inputs.latest_snapshot(spark, sf0001, ["upb_band", "loan_age_band"]))
    above, below = plan.split("Aggregate [", 1)
    assert "500K+" in above and "60+ months" in above
    assert "500K+" not in below and "60+ months" not in below


def test_transition_scan_reads_only_the_record(spark, sf0001):
    spark.catalog.clearCache()
    plan = _physical(migration._matrix(spark, sf0001))
    assert "ReadSchema: struct<record:string>" in plan or "struct<record:string>" in plan
    assert plan.count("FileScan") == 1  # both kinds of pairs come from one pass


def test_macro_join_is_broadcast(spark, sf0001):
    plan = _physical(inputs.modelling_base(spark, sf0001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_rank_metrics_have_no_single_partition_window(spark, sf0001):
    from loanrisk.operators import evaluation

    scored = inputs.scorecard_rows(spark, sf0001)
    cum = evaluation.running_totals(scored.groupBy("pd").agg(F.count(F.lit(1)).alias("n")), "pd", ["n"])
    plan = _physical(cum)
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def _odd():
    return os.path.join(data_root(), "odd")


def test_sampling_queries_on_odd_rows(spark):
    rows = model.normalized_categories(spark, _odd())
    n = rows.count()
    sample = model.training_sample(spark, _odd())
    m = sample.count()
    assert abs(m - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    assert sample.exceptAll(rows).count() == 0
    split = model.train_test_split(spark, _odd())
    assert split.count() == m and set(r.split for r in split.select("split").distinct().collect()) <= {"train", "test"}
    chosen = model.evaluation_set(spark, _odd())
    assert chosen.count() > 0


def test_approximate_reports_on_odd_rows(spark):
    quantiles = portfolio.approx_score_quantiles(spark, _odd()).collect()
    exact = (inputs.modelling_base(spark, _odd()).filter(F.col("reporting_month").isNotNull())
             .groupBy("reporting_month").agg(F.count("borrower_credit_score").alias("n"),
                                             F.sort_array(F.collect_list("borrower_credit_score")).alias("v"))
             .collect())
    by_month = {r.reporting_month: r for r in exact}
    for q in quantiles:
        if q.measure != "borrower_credit_score":
            continue
        values, n = by_month[q.reporting_month].v, by_month[q.reporting_month].n
        if n == 0:
            assert q.p50 is None
            continue
        for p, got in ((0.1, q.p10), (0.5, q.p50), (0.9, q.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
    distinct = portfolio.approx_distinct_loans_by_month(spark, _odd()).collect()
    truth = {r.reporting_month: r.n for r in inputs.loan_panel(spark, _odd())
             .filter(F.col("reporting_month").isNotNull()).groupBy("reporting_month")
             .agg(F.count_distinct("loan_id").alias("n")).collect()}
    for r in distinct:
        assert abs(r.approx_loans - truth[r.reporting_month]) <= 0.05 * truth[r.reporting_month] + 1


def test_binned_auc_close_to_exact_on_odd_rows(spark):
    binned = loss.roc_auc_binned(spark, _odd()).first().area_under_curve
    exact = loss.roc_auc_exact(spark, _odd()).first().area_under_curve
    assert abs(binned - exact) <= 0.01
