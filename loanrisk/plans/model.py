"""Model jobs: training, storing and validating the PD model, and its reports."""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.config import CATEGORICAL_FEATURES, LABEL, LGD_METHOD, NUMERIC_FEATURES
from loanrisk.operators import early_warning, evaluation, loss, model
from loanrisk.plans import inputs
from loanrisk.session import new_run_folder, storage_root
from loanrisk.sources import storage
from loanrisk.plans.inputs import BASE_CTES

MODEL_TYPE = "logistic PD model, no penalty"
ROW_COLUMNS = ["loan_id", "monthly_reporting_period", "reporting_month", LABEL] + CATEGORICAL_FEATURES
PREDICTION_COLUMNS = ["loan_id", "reporting_month", LABEL, "prediction", "pd", "pd_band", "expected_loss"]


def pd_model_training_job(spark: SparkSession, base: DataFrame, out_dir: str, fraction: float = 0.10,
                          train_fraction: float = 0.75, seed: int = 50, max_iter: int = 100,
                          tol: float = 1e-6, export_rows: int = 10_000) -> dict:
    """Train, evaluate and store the PD model.

    Labelled rows with normalised categories are sampled and split by row
    hash; the pipeline is fitted on the training split; evaluation uses the
    test split, or the whole sample when the test split holds one label value.
    Writes the model (replacing any earlier one), the metrics record as JSON,
    the confusion matrix and up to ``export_rows`` scored evaluation rows as
    CSV. Returns the paths, the metrics row and which set was evaluated.
    """
    rows = model.prepare_training_rows(base)
    sample = model.train_test_split(model.training_sample(rows, fraction, seed), train_fraction, seed)
    sample = sample.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model.require_two_classes(sample)
    except ValueError:
        sample.unpersist()
        raise
    train = sample.filter(F.col("split") == "train").drop("split")
    test = sample.filter(F.col("split") == "test").drop("split")
    counts = {r["split"]: r["n"] for r in sample.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    fitted = model.fit_pd_model(train, max_iter, tol, row_count=int(counts.get("train", 0)))
    test_classes = test.select(LABEL).distinct().count()
    evaluated_on = "test" if test_classes >= 2 else "sample"
    eval_rows = test if evaluated_on == "test" else sample.drop("split")
    scored = loss.with_expected_loss(model.score_with_model(fitted, eval_rows)).persist(StorageLevel.MEMORY_AND_DISK)

    paths = {k: f"{out_dir}/{k}" for k in ("model", "metrics", "confusion_matrix", "predictions")}
    storage.save_model(fitted, paths["model"])
    metrics = {
        "model_type": MODEL_TYPE,
        "label": LABEL,
        "train_rows": int(counts.get("train", 0)),
        "test_rows": int(counts.get("test", 0)),
        "area_under_curve": evaluation.roc_auc_binned(scored, "pd"),
        "accuracy": evaluation.accuracy(scored).first()["accuracy"],
        "weighted_precision": evaluation.weighted_precision(scored).first()["weighted_precision"],
        "lgd_method": LGD_METHOD,
    }
    schema = ("model_type string, label string, train_rows bigint, test_rows bigint, area_under_curve double, "
              "accuracy double, weighted_precision double, lgd_method string")
    metrics_df = spark.createDataFrame([tuple(metrics.values())], schema)
    metrics_df.coalesce(1).write.mode("overwrite").json(paths["metrics"])
    storage.write_csv_report(evaluation.confusion_matrix(scored), paths["confusion_matrix"])
    export = (scored.select(*PREDICTION_COLUMNS)
              .orderBy("loan_id", "reporting_month", "pd").limit(export_rows))
    storage.write_csv_report(export, paths["predictions"])
    sample.unpersist()
    scored.unpersist()
    return {"paths": paths, "metrics": metrics, "metrics_json": json.dumps(metrics),
            "evaluated_on": evaluated_on, "model": fitted}


def _registry(spark: SparkSession) -> str:
    return f"{storage_root(spark)}/loanrisk/models"


def _train(spark: SparkSession, data_dir: str) -> dict:
    """Train on a data folder's base and make the result the folder's stored model."""
    out = pd_model_training_job(spark, inputs.modelling_base(spark, data_dir), new_run_folder(spark, "pd_model_training"))
    storage.register_model(spark, _registry(spark), data_dir, out["paths"]["model"])
    return out


def stored_pd_model(spark: SparkSession, data_dir: str):
    """The model that the training job last stored for a data folder. Only a folder without one is trained on."""
    path = storage.current_model(spark, _registry(spark), data_dir) or _train(spark, data_dir)["paths"]["model"]
    return storage.load_pipeline_model(path)


def pd_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and store the PD model; return its metrics record."""
    out = _train(spark, data_dir)
    return spark.read.json(out["paths"]["metrics"], schema=(
        "model_type string, label string, train_rows bigint, test_rows bigint, area_under_curve double, "
        "accuracy double, weighted_precision double, lgd_method string"))


def predictions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The up-to-10,000 scored evaluation rows the training job exports, read back."""
    out = _train(spark, data_dir)
    schema = (f"loan_id string, reporting_month string, {LABEL} int, prediction double, pd double, "
              "pd_band string, expected_loss double")
    return storage.read_csv_report(spark, out["paths"]["predictions"], schema=schema)


def evaluation_set(spark: SparkSession, data_dir: str, fraction: float = 0.10,
                   train_fraction: float = 0.75, seed: int = 50) -> DataFrame:
    """Rows the training job evaluates on: the test split, or the whole sample if it has one class."""
    rows = inputs.training_rows(spark, data_dir)
    sample = model.train_test_split(model.training_sample(rows, fraction, seed), train_fraction, seed)
    test = sample.filter(F.col("split") == "test")
    classes = test.select(LABEL).distinct().count()
    chosen = test if classes >= 2 else sample
    return chosen.select(*ROW_COLUMNS, F.lit("test" if classes >= 2 else "sample").alias("evaluated_on"))


def normalized_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled base rows with placeholder category codes mapped to 'Missing'."""
    return inputs.training_rows(spark, data_dir).select(*ROW_COLUMNS)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label value; fails when fewer than two label values occur."""
    return model.require_two_classes(inputs.training_rows(spark, data_dir))


def training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeatable 10% modelling sample of the labelled rows."""
    return model.training_sample(inputs.training_rows(spark, data_dir)).select(*ROW_COLUMNS)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling sample with its repeatable 75/25 train/test assignment."""
    sample = model.training_sample(inputs.training_rows(spark, data_dir))
    return model.train_test_split(sample).select(*ROW_COLUMNS, "split")


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of every category value learned on all labelled rows."""
    return model.category_index(inputs.training_rows(spark, data_dir))


def numeric_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill value (mean of observed values) of every numeric model feature."""
    return model.numeric_imputation(inputs.modelling_base(spark, data_dir))


def stored_training_rows(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Labelled, normalised base rows written once to the run folder, with the columns that models use.

    Fitting makes several passes (indexers, imputer, solver iterations); they
    read the stored rows instead of re-deriving them from the raw tape, and the
    lineage is cut at this point.
    """
    path = f"{new_run_folder(spark, job)}/training_rows"
    columns = model.ID_COLUMNS + [LABEL] + NUMERIC_FEATURES + CATEGORICAL_FEATURES
    storage.write_table(inputs.training_rows(spark, data_dir).select(*columns), path)
    return spark.read.parquet(path)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors of every labelled row, with indices and fill values learned on all of them."""
    from pyspark.ml import Pipeline
    from pyspark.ml.functions import vector_to_array

    rows = stored_training_rows(spark, data_dir, "feature_vectors")
    fitted = model.fit_checked(Pipeline(stages=model.feature_pipeline()), rows)
    return fitted.transform(rows).select("loan_id", "monthly_reporting_period", LABEL,
                                         vector_to_array("features").alias("features"))


def fit_full_model(spark: SparkSession, data_dir: str):
    """The PD model fitted exactly on all labelled rows, with those rows."""
    rows = stored_training_rows(spark, data_dir, "pd_model_full")
    return rows, model.fit_exactly(rows)


def pd_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of the PD model fitted on all labelled rows."""
    _, fitted = fit_full_model(spark, data_dir)
    return model.model_coefficients(fitted)


def model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled row scored by the fully fitted model: margin, PD, prediction, band."""
    rows, fitted = fit_full_model(spark, data_dir)
    return model.score_with_model(fitted, rows).select(
        "loan_id", "monthly_reporting_period", LABEL, "raw_score", "pd", "prediction", "pd_band")


def model_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted model with overwrite, reload it in a fresh session, and score with both."""
    rows, fitted = fit_full_model(spark, data_dir)
    path = f"{new_run_folder(spark, 'model_store')}/pd_model"
    storage.save_model(fitted, path)
    reloaded = storage.load_pipeline_model(path, spark.newSession())
    first = model.score_with_model(fitted, rows).withColumnRenamed("pd", "pd_before")
    first = first.drop(*model.model_output_columns(), "raw_score", "pd_band")
    second = model.score_with_model(reloaded, first)
    return second.select("loan_id", "monthly_reporting_period", "pd_before", F.col("pd").alias("pd_after"))


def pd_out_of_time_validation(spark: SparkSession, data_dir: str, first_test_month: str = "2025-10") -> DataFrame:
    """Fit the PD model on the months before ``first_test_month``; compare its PD with what came true in each later one.

    Rows without a month take no part. Fails when the earlier months hold one label value only. The
    model is the validation's own; the stored one stays as it is.
    """
    rows = stored_training_rows(spark, data_dir, "out_of_time")
    train = rows.where(F.col("reporting_month") < first_test_month)
    model.require_two_classes(train)
    test = model.score_with_model(model.fit_exactly(train), rows.where(F.col("reporting_month") >= first_test_month))
    path = f"{new_run_folder(spark, 'out_of_time')}/scored"
    storage.write_table(test.select("reporting_month", LABEL, "pd"), path)
    scored = spark.read.parquet(path)
    months = scored.groupBy("reporting_month").agg(
        F.count("*").alias("records"), F.count_if(F.col(LABEL) == 1).alias("observed_defaults"), F.avg("pd").alias("mean_pd"))
    # One row per month on both sides.
    return months.join(F.broadcast(evaluation.roc_auc_by_group(scored, "reporting_month")), "reporting_month").select(
        "reporting_month", "records", "observed_defaults", "mean_pd", "area_under_curve")


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's features ranked by how well each one alone separates seriously delinquent records from the others."""
    return evaluation.feature_screening(inputs.training_rows(spark, data_dir), NUMERIC_FEATURES, CATEGORICAL_FEATURES)


def early_warning_scores(spark: SparkSession, data_dir: str, month: str = "2025-09", horizon: int = 3) -> DataFrame:
    """Chance that each loan of ``month`` that isn't in default yet will be within ``horizon`` months.

    The model learns from earlier records whose outcome was known by then, and is stored in the job's own folder.
    ``defaulted`` is what came true, NULL while that isn't known. Fails when all earlier outcomes are alike.
    """
    records = model.normalize_categories(
        inputs.stored_monthly_records(spark, data_dir, "early_warning", early_warning.RECORD_COLUMNS))
    out = new_run_folder(spark, "early_warning")
    age = early_warning.month_number(F.lit(month)) - early_warning.month_number("reporting_month")
    storage.write_table(early_warning.with_outcome(records, horizon).where((age == 0) | (age >= horizon)), f"{out}/loans")
    loans = spark.read.parquet(f"{out}/loans")
    train = loans.where(F.col("reporting_month") < month)
    model.require_two_classes(train, early_warning.OUTCOME)
    storage.save_model(model.fit_exactly(train, early_warning.OUTCOME, early_warning.NUMBERS), f"{out}/model")
    fitted = storage.load_pipeline_model(f"{out}/model")
    known = records.select(F.max(early_warning.month_number("reporting_month"))).scalar() >= early_warning.month_number(F.lit(month)) + horizon
    scored = model.score_with_model(fitted, loans.where(F.col("reporting_month") == month))
    return scored.select("loan_id", "risk_state", "pd", F.when(known, F.col(early_warning.OUTCOME)).alias("defaulted"))


# ---------------------------------------------------------------- reference SQL (DuckDB)


_NORMALISED = ",\n".join(
    f"CASE WHEN {c} IN ('NA', 'N/A', 'Unknown', '') THEN 'Missing' ELSE {c} END AS {c}" for c in CATEGORICAL_FEATURES)

NORMALIZED_CATEGORIES_SQL = f"""WITH {BASE_CTES}
SELECT loan_id, monthly_reporting_period, reporting_month, is_seriously_delinquent,
{_NORMALISED}
FROM base WHERE is_seriously_delinquent IS NOT NULL"""

LABEL_DISTRIBUTION_SQL = f"""WITH {BASE_CTES}
SELECT is_seriously_delinquent, COUNT(*) AS count FROM base WHERE is_seriously_delinquent IS NOT NULL
GROUP BY 1 ORDER BY 1"""

_STACKED = " UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS value FROM normalised" for c in CATEGORICAL_FEATURES)

CATEGORY_INDEX_SQL = f"""WITH {BASE_CTES},
normalised AS ({NORMALIZED_CATEGORIES_SQL.split('WITH ', 1)[1].split(BASE_CTES, 1)[1]}),
counts AS (SELECT feature, value, COUNT(*) AS frequency FROM ({_STACKED}) WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT feature, value, frequency,
       CAST(ROW_NUMBER() OVER (PARTITION BY feature ORDER BY frequency DESC, value) - 1 AS INTEGER) AS index
FROM counts"""

_MEANS = " UNION ALL ".join(
    (f"SELECT '{c}' AS feature, CAST(trunc(AVG({c})) AS DOUBLE) AS fill_value FROM base" if c in
     ["original_loan_term", "loan_age", "remaining_months_to_maturity", "number_of_borrowers", "borrower_credit_score"]
     else f"SELECT '{c}' AS feature, AVG({c}) FILTER (WHERE NOT isnan({c})) AS fill_value FROM base")
    for c in NUMERIC_FEATURES)

NUMERIC_IMPUTATION_SQL = f"""WITH {BASE_CTES}
{_MEANS}"""

_SCREENED = " UNION ALL ".join(
    [f"SELECT '{c}' AS feature, CASE WHEN NOT isnan({c}) THEN CAST({c} AS DOUBLE) END AS number, NULL AS category, "
     "is_seriously_delinquent AS y FROM base" for c in NUMERIC_FEATURES]
    + [f"SELECT '{c}', NULL, {c}, is_seriously_delinquent FROM normalised" for c in CATEGORICAL_FEATURES])

FEATURE_SCREENING_SQL = f"""WITH {BASE_CTES},
normalised AS ({NORMALIZED_CATEGORIES_SQL.split('WITH ', 1)[1].split(BASE_CTES, 1)[1]}),
screened AS ({_SCREENED}),
scored AS (SELECT feature, y, COALESCE(number, AVG(y) OVER (PARTITION BY feature, category)) AS score
           FROM screened WHERE number IS NOT NULL OR category IS NOT NULL),
counts AS (SELECT feature, score, SUM(y) AS pos, SUM(1 - y) AS neg FROM scored GROUP BY 1, 2),
below AS (SELECT *, SUM(neg) OVER (PARTITION BY feature ORDER BY score) - neg / 2 AS lower FROM counts),
areas AS (SELECT feature, SUM(pos * lower) / NULLIF(CAST(SUM(pos) AS DOUBLE) * SUM(neg), 0) AS area_under_curve FROM below GROUP BY 1)
SELECT s.feature, COUNT(*) FILTER (WHERE number IS NULL AND category IS NULL) AS missing_records,
  COUNT(DISTINCT number) + COUNT(DISTINCT category) AS distinct_values,
  ANY_VALUE(area_under_curve) AS area_under_curve, ANY_VALUE(abs(2 * area_under_curve - 1)) AS strength
FROM screened s LEFT JOIN areas a ON a.feature = s.feature GROUP BY 1"""
