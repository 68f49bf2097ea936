"""PD model pieces: indexing, imputation, sampling, splitting, fitting, storing and training."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from loanrisk.config import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from loanrisk.operators import model
from loanrisk.plans import inputs
from loanrisk.plans import model as plans


def test_category_index_orders_by_frequency_then_value(spark):
    df = spark.createDataFrame([("z",), ("z",), ("c",), ("b",), (None,), (None,), (None,)], "channel string")
    got = {(r["value"], r["frequency"], r["index"]) for r in model.category_index(df, ["channel"]).collect()}
    assert got == {("z", 2, 0), ("b", 1, 1), ("c", 1, 2)}
    from pyspark.ml.feature import StringIndexer

    fitted = StringIndexer(inputCol="channel", outputCol="i", handleInvalid="keep").fit(df)
    probe = spark.createDataFrame([("z",), ("b",), ("c",), (None,), ("unseen",)], "channel string")
    assert [r.i for r in fitted.transform(probe).collect()] == [0.0, 1.0, 2.0, 3.0, 3.0]


def test_numeric_imputation_means(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 3.0), (2, math.nan), (None, None)], "loan_age int, dti double")
    got = {r.feature: r.fill_value for r in model.numeric_imputation(df, ["loan_age", "dti"]).collect()}
    assert got == {"loan_age": 1.0, "dti": 2.0}
    empty = spark.createDataFrame([(None, 1.0)], "loan_age int, dti double")
    with pytest.raises(ValueError, match="loan_age"):
        model.numeric_imputation(empty, ["loan_age", "dti"])


def test_normalisation_is_exact(spark):
    df = spark.createDataFrame([("NA",), ("N/A",), ("Unknown",), ("",), ("na",), (" NA",), (None,), ("P",)],
                               "loan_purpose string")
    out = [r[0] for r in model.normalize_categories(df).collect()]
    assert out == ["Missing", "Missing", "Missing", "Missing", "na", " NA", None, "P"]


def test_sample_and_split_are_repeatable_and_in_bounds(spark, sf001):
    rows = inputs.training_rows(spark, sf001).select(*plans.ROW_COLUMNS)
    n = rows.count()
    sample = model.training_sample(rows)
    m = sample.count()
    assert abs(m - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    again = model.training_sample(rows.repartition(5))
    assert sample.exceptAll(again).count() == 0 and again.exceptAll(sample).count() == 0
    split = model.train_test_split(sample)
    test = split.filter(F.col("split") == "test").count()
    assert abs(test - 0.25 * m) <= 4 * math.sqrt(0.1875 * m) + 1
    assert split.drop("split").exceptAll(sample).count() == 0 and split.count() == m


def test_one_class_refuses_to_train(spark):
    df = spark.createDataFrame([(0,), (0,)], f"{LABEL} int")
    with pytest.raises(ValueError, match="label"):
        model.require_two_classes(df)


def _newton_logistic(x, y, iters=50):
    x1 = np.hstack([np.ones((x.shape[0], 1)), x])
    beta = np.zeros(x1.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x1 @ beta))
        grad = x1.T @ (y - p)
        hess = (x1 * (p * (1 - p))[:, None]).T @ x1
        step = np.linalg.solve(hess, grad)
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_coefficients_maximise_likelihood(spark, sf001):
    coef = plans.pd_model_coefficients(spark, sf001).orderBy("position").collect()
    vectors = plans.feature_vectors(spark, sf001).collect()
    x = np.array([r.features for r in vectors])
    y = np.array([r[LABEL] for r in vectors], dtype=float)
    ours = np.array([r.coefficient for r in coef])

    def loglik(b):
        z = b[0] + x @ b[1:]
        return float(np.sum(y * z - np.logaddexp(0, z)))

    # Independent maximiser: Newton-Raphson on standardised columns (constant columns dropped).
    keep = x.std(axis=0) > 0
    mu, sd = x[:, keep].mean(axis=0), x[:, keep].std(axis=0)
    b_std = _newton_logistic((x[:, keep] - mu) / sd, y)
    ref = np.zeros(x.shape[1] + 1)
    ref[1:][keep] = b_std[1:] / sd
    ref[0] = b_std[0] - np.sum(b_std[1:] * mu / sd)
    assert loglik(ours) >= loglik(ref) - 1e-6 * abs(loglik(ref))
    assert len(ours) == 29
    for name, mine, other in zip([r.feature for r in coef], ours, ref):
        assert abs(mine - other) <= max(1e-4 * abs(other), 1e-6), name
    z_ours, z_ref = ours[0] + x @ ours[1:], ref[0] + x @ ref[1:]
    assert np.max(np.abs(1 / (1 + np.exp(-z_ours)) - 1 / (1 + np.exp(-z_ref)))) < 1e-4


def test_exact_fit_ends_when_only_rounding_error_is_left(spark):
    """Features with large, nearly equal values keep the coefficients from settling to the last digit."""
    def draw(name):
        return F.pmod(F.xxhash64(F.lit(name), "id"), F.lit(1000)) / 1000
    rows = spark.range(4000, numPartitions=2).select(
        *((300 + draw(c)).alias(c) for c in NUMERIC_FEATURES),
        *(F.when(draw(c) < 0.3, "a").otherwise("b").alias(c) for c in CATEGORICAL_FEATURES),
        (draw("label") < 0.1 + 0.3 * draw(NUMERIC_FEATURES[0])).cast("int").alias(LABEL)).localCheckpoint()
    spark.sparkContext.setJobGroup("exact-fit", "fit on made-up rows")
    try:
        fitted = model.fit_exactly(rows)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("exact-fit")) < 60
    scored = model.score_with_model(fitted, rows)
    # At the maximum the residuals add up to nothing, also when weighted by a feature.
    sums = scored.agg(F.sum(F.col(LABEL) - F.col("pd")), F.sum((F.col(LABEL) - F.col("pd")) * F.col(NUMERIC_FEATURES[0]))).first()
    assert all(abs(x) < 1e-5 for x in sums)


def test_exact_fit_reads_the_rows_once_a_pass(spark):
    """Also with a feature that never varies: it gets no coefficient."""
    def draw(name):
        return F.pmod(F.xxhash64(F.lit(name), "id"), F.lit(1000)) / 1000
    rows = spark.range(4000, numPartitions=2).select(
        array_to_vector(F.array(F.lit(6.875), 1e6 * draw("a"), draw("b"))).alias("features"),
        (draw("label") < 0.1 + 0.3 * draw("a")).cast("int").alias(LABEL)).localCheckpoint()
    spark.sparkContext.setJobGroup("passes", "fit on made-up rows")
    try:
        fitted = model.fit_by_least_squares(rows)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("passes")) < 15
    assert abs(fitted.coefficients[0]) < 1e-12
    left = F.col(LABEL) - 1 / (1 + F.exp(-F.col("link")))
    sums = fitted.transform(rows).agg(F.sum(left), F.sum(left * vector_to_array("features")[1]), F.sum(left * vector_to_array("features")[2])).first()
    assert all(abs(x) < 1e-4 for x in sums)


def test_packed_features_are_whole_and_small():
    """Passes of the exact fit read the features packed; packing loses nothing, missing numbers included."""
    rows = [[float(i % 12), 6.875, i / 7, float("nan") if i % 5 else -0.0] for i in range(5000)]
    labels = [float(i % 3 == 0) for i in range(5000)]
    batch = pa.RecordBatch.from_pydict({"features": rows, "label": labels})
    packed = list(model._packed([batch.slice(0, 0), batch.slice(0, 3000), batch.slice(3000)]))
    assert sum(part.nbytes for part in packed) < batch.nbytes / 2
    found = np.hstack(list(model._unpacked(packed)))
    assert found.tobytes() == np.column_stack([rows, labels]).T.tobytes()


def test_stored_training_rows_hold_what_models_use(spark, sf0001):
    stored = plans.stored_training_rows(spark, sf0001, "columns-test")
    assert set(stored.columns) == {*model.ID_COLUMNS, LABEL, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES}
    assert stored.count() == inputs.training_rows(spark, sf0001).count()


def test_model_scoring_formulas_and_store_round_trip(spark, sf0001):
    rows, fitted = plans.fit_full_model(spark, sf0001)
    scored = model.score_with_model(fitted, rows).select("raw_score", "pd", "prediction").collect()
    for r in scored:
        z = r.raw_score
        expected = 1 / (1 + math.exp(-z)) if z >= 0 else math.exp(z) / (1 + math.exp(z))
        assert abs(r.pd - expected) < 1e-9
        assert r.prediction == (1.0 if r.pd > 0.5 else 0.0)
    trip = plans.model_store_roundtrip(spark, sf0001).collect()
    assert trip and all(r.pd_before == r.pd_after for r in trip)


def test_training_job_metrics_recompute(spark, sf001):
    from loanrisk.operators import evaluation, loss
    from loanrisk.session import new_run_folder
    from loanrisk.sources import storage

    out = plans.pd_model_training_job(spark, inputs.modelling_base(spark, sf001),
                                      new_run_folder(spark, "training-test"))
    metrics = out["metrics"]
    sample = model.training_sample(inputs.training_rows(spark, sf001))
    assert metrics["train_rows"] + metrics["test_rows"] == sample.count()
    stored = storage.load_pipeline_model(out["paths"]["model"])
    split = model.train_test_split(sample)
    rows = split.filter("split = 'test'").drop("split") if out["evaluated_on"] == "test" else sample
    scored = loss.with_expected_loss(model.score_with_model(stored, rows))
    assert abs(metrics["area_under_curve"] - evaluation.roc_auc_binned(scored)) < 1e-9
    assert abs(metrics["accuracy"] - evaluation.accuracy(scored).first().accuracy) < 1e-9
    assert abs(metrics["weighted_precision"] - evaluation.weighted_precision(scored).first().weighted_precision) < 1e-9
    exported = spark.read.option("header", "true").csv(out["paths"]["predictions"])
    assert 0 < exported.count() <= 10_000
