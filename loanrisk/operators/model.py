"""Probability-of-default model: preparation, sampling, features, fitting, scoring.

The model is an MLlib ``Pipeline``: a ``StringIndexer`` over the categorical
features (descending frequency, ties by value; NULL and unseen values share the
next index), an ``Imputer`` (mean; integer features get the truncated mean),
a ``VectorAssembler`` and an unpenalised binomial ``LogisticRegression``. The
fitted ``PipelineModel`` is self-contained, so a stored model scores batch
and streaming frames alike.

Sampling and splitting use a hash of the row rather than a random generator,
so the same input gives the same sample in any partitioning or order.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.config import (
    CATEGORICAL_FEATURES, INTEGER_FEATURES, LABEL, NUMERIC_FEATURES, PLACEHOLDER_CODES,
)
from loanrisk.functions import credit

ID_COLUMNS = ["loan_id", "monthly_reporting_period", "reporting_month"]


def labelled_rows(base: DataFrame) -> DataFrame:
    return base.filter(F.col(LABEL).isNotNull())


def normalize_categories(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Map placeholder codes ('NA', 'N/A', 'Unknown', '') to 'Missing'; NULL stays NULL.

    Comparison is exact (case and spaces matter). Absent columns are skipped,
    so the same step serves the base table and the origination stream.
    """
    columns = [c for c in (columns or CATEGORICAL_FEATURES) if c in df.columns]
    return df.withColumns({c: F.when(F.col(c).isin(PLACEHOLDER_CODES), F.lit("Missing")).otherwise(F.col(c))
                           for c in columns})


def prepare_training_rows(base: DataFrame) -> DataFrame:
    """Labelled base rows with normalised categories (all base columns kept)."""
    return normalize_categories(labelled_rows(base))


# The columns a modelling row is identified by: rows equal in all of them share sampling decisions.
SAMPLE_COLUMNS = ["loan_id", "monthly_reporting_period", "reporting_month", LABEL] + CATEGORICAL_FEATURES


def row_uniform(salt: str, columns: list[str]) -> Column:
    """A number in [0, 1) fixed by the row's values and a salt."""
    h = F.xxhash64(F.lit(salt), *[F.col(c) for c in columns])
    return F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40)


def _with_uniform(rows: DataFrame, name: str, salt: str) -> DataFrame:
    """Attach the row's uniform draw through a one-element generator.

    A filter on the draw then stops at the generator instead of being rewritten
    in terms of every upstream expression the hashed columns come from.
    """
    return rows.select("*", F.explode(F.array(row_uniform(salt, SAMPLE_COLUMNS))).alias(name))


def training_sample(rows: DataFrame, fraction: float = 0.10, seed: int = 50) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of the row's values."""
    drawn = _with_uniform(rows, "_sample_u", f"sample-{seed}")
    return drawn.filter(F.col("_sample_u") < fraction).drop("_sample_u")


def train_test_split(sample: DataFrame, train_fraction: float = 0.75, seed: int = 50) -> DataFrame:
    """Adds ``split`` = 'train' (probability ``train_fraction``) or 'test', independent of sampling."""
    drawn = _with_uniform(sample, "_split_u", f"split-{seed}")
    split = F.when(F.col("_split_u") < train_fraction, F.lit("train")).otherwise(F.lit("test"))
    return drawn.withColumn("split", split).drop("_split_u")


def require_two_classes(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Row count per label value; raises when fewer than two label values occur."""
    dist = rows.groupBy(label).agg(F.count(F.lit(1)).alias("count")).orderBy(label)
    classes = [r[label] for r in dist.collect()]
    if len(classes) < 2:
        raise ValueError(
            f"cannot train a PD model: the rows hold {len(classes)} label value(s) {classes} of {label}; "
            "both 0 and 1 are needed (increase the sample fraction)")
    return dist


def category_index(rows: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Index of each category value: rank by descending frequency, ties by value.

    All features are stacked into (feature, value) pairs so one aggregate
    counts them; the ranking window then sees one row per distinct value.
    """
    features = features or CATEGORICAL_FEATURES
    stacked = rows.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features
    ])).alias("x")).select("x.feature", "x.value").filter(F.col("value").isNotNull())
    counts = stacked.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("frequency"))
    rank = F.row_number().over(Window.partitionBy("feature").orderBy(F.col("frequency").desc(), F.col("value")))
    return counts.withColumn("index", (rank - 1).cast("int"))


def numeric_imputation(rows: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Fill value per numeric feature: mean of non-NULL, non-NaN values (truncated for integers).

    Raises, naming the features, when a feature has no value at all.
    """
    features = features or NUMERIC_FEATURES

    def observed(c: str) -> Column:
        v = F.col(c).cast("double")
        return F.when(~F.isnan(v), v)

    means = rows.agg(*[F.avg(observed(c)).alias(c) for c in features]).first()
    empty = [c for c in features if means[c] is None]
    if empty:
        raise ValueError(f"cannot impute numeric features with no observed value: {', '.join(empty)}")
    spark = rows.sparkSession
    values = [(c, float(int(means[c])) if c in INTEGER_FEATURES else float(means[c])) for c in features]
    return spark.createDataFrame(values, "feature string, fill_value double")


def feature_pipeline(numbers: list[str] = NUMERIC_FEATURES) -> list:
    """Indexers, imputer and assembler, unfitted: raw rows -> ``features`` vector of ``numbers`` and categories."""
    from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler

    # One multi-column indexer: a single counting pass for all categorical features.
    indexers = [StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
                              handleInvalid="keep", stringOrderType="frequencyDesc")]
    imputed = [f"{c}_imputed" for c in numbers]
    imputer = Imputer(inputCols=numbers, outputCols=imputed, strategy="mean")
    assembler = VectorAssembler(inputCols=imputed + [f"{c}_idx" for c in CATEGORICAL_FEATURES],
                                outputCol="features", handleInvalid="keep")
    return indexers + [imputer, assembler]


def build_pipeline(max_iter: int = 100, tol: float = 1e-6):
    """Feature steps and logistic regression, unfitted."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression

    lr = LogisticRegression(featuresCol="features", labelCol=LABEL, predictionCol="prediction",
                            probabilityCol="probability", regParam=0.0, elasticNetParam=0.0,
                            maxIter=max_iter, tol=tol, fitIntercept=True, standardization=True,
                            family="binomial")
    return Pipeline(stages=feature_pipeline() + [lr])


def _packed(batches):
    """Each batch's features and labels as one compressed table, a column after the other, with its number of columns."""
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        if batch.num_rows:
            features = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
            table = np.vstack([features.T, batch.column("label").to_numpy()])
            yield pa.RecordBatch.from_pydict({
                "columns": pa.array([len(table)], pa.int32()), "size": pa.array([table.nbytes], pa.int64()),
                "packed": [pa.compress(table.tobytes(), codec="lz4", asbytes=True)]})


def _unpacked(batches):
    """The tables that ``_packed`` made."""
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("columns", "size", "packed"))):
            columns, size, packed = row[0].as_py(), row[1].as_py(), row[2].as_buffer()
            yield np.frombuffer(pa.decompress(packed, size, codec="lz4")).reshape(columns, -1)


def _column_sums():
    """Adds up a task's rows: their number, and each feature's sum, smallest and largest value."""
    def add_up(batches):
        import numpy as np
        import pyarrow as pa

        for table in _unpacked(batches):
            x = table[:-1]
            part = np.stack([np.full(len(x), x.shape[1]), x.sum(1), x.min(1), x.max(1)])
            yield pa.RecordBatch.from_pydict({"part": [part.ravel()]})

    return add_up


def _newton_sums(centre, known, label_odds: float):
    """Adds up a task's rows: the curvature and the slope of the likelihood at the coefficients ``known``."""
    def add_up(batches):
        import numpy as np
        import pyarrow as pa

        total = np.zeros((len(centre) + 1, len(centre) + 2))
        for table in _unpacked(batches):
            x, y = np.ones(table.shape), table[-1]
            np.subtract(table[:-1], centre[:, None], out=x[1:])
            # Before the first fit every row leans towards its own label.
            link = np.where(y == 1, label_odds, -label_odds) if known is None else known @ x
            chance = np.clip(1 / (1 + np.exp(-np.clip(link, -700, 700))), 1e-15, 1 - 1e-15)
            weight = chance * (1 - chance)
            slope = y - chance + (weight * link if known is None else 0)
            total[:, :-1] += (x * weight) @ x.T
            total[:, -1] += x @ slope
        yield pa.RecordBatch.from_pydict({"part": [total.ravel()]})

    return add_up


def _newton_step(sums):
    """Solve one pass's equations. Columns are brought to one scale first; one that never varies gets no coefficient."""
    import numpy as np

    curvature, slope = sums[:, :-1], sums[:, -1]
    size = np.sqrt(np.diag(curvature))
    scale = np.divide(1, size, out=np.zeros_like(size), where=size > 0)
    return scale * np.linalg.lstsq(curvature * np.outer(scale, scale), scale * slope, rcond=1e-13)[0]


def _linear_model(spark, intercept: float, coefficients):
    """An MLlib linear model that puts the log-odds into ``link``: the regression through points of that plane."""
    from pyspark.ml.linalg import Vectors
    from pyspark.ml.regression import LinearRegression

    # Each point lies where its feature moves the log-odds as far as the intercept does, so no coefficient drowns in rounding.
    steps = [(1 + abs(intercept)) / abs(c) if abs(c) > 1e-30 else 1.0 for c in coefficients]
    points = [(Vectors.dense([0.0] * len(steps)), float(intercept))]
    for i, (step, c) in enumerate(zip(steps, coefficients)):
        points.append((Vectors.dense([step if i == j else 0.0 for j in range(len(steps))]), float(intercept + c * step)))
    solver = LinearRegression(featuresCol="features", labelCol="_response", predictionCol="link", solver="normal", regParam=0.0)
    return solver.fit(spark.createDataFrame(points, ["features", "_response"]).coalesce(1))


def fit_by_least_squares(rows: DataFrame, label: str = LABEL, max_iter: int = 100, tol: float = 1e-12):
    """Unpenalised logistic regression of ``label`` on ``features``, by reweighted least squares.

    Each pass adds up one small matrix over all rows, a batch at a time in every task, and moves on from the
    last one's fit. Passes end when no coefficient moves by ``tol``, or when their moves, small by then, shrink
    no further: what is left is rounding error, which more passes don't lower.
    """
    import numpy as np
    from pyspark.ml.functions import vector_to_array

    # Every pass reads the features; they are worked out and packed once.
    numbers = rows.select(vector_to_array("features").alias("features"), F.col(label).cast("double").alias("label"))
    numbers = numbers.mapInArrow(_packed, "columns int, size long, packed binary").persist(StorageLevel.MEMORY_AND_DISK)

    def parts(add_up):
        return np.array([r.part for r in numbers.mapInArrow(add_up, "part array<double>").collect()])

    try:
        columns = parts(_column_sums())
        columns = columns.reshape(len(columns), 4, -1)
        smallest, largest = columns[:, 2].min(0), columns[:, 3].max(0)
        centre = np.clip(columns[:, 1].sum(0) / columns[:, 0].sum(0), smallest, largest)
        known, found, last_move = None, None, math.inf
        for _ in range(max_iter):
            sums = parts(_newton_sums(centre, known, math.log(3.0))).sum(0).reshape(len(centre) + 1, -1)
            step = _newton_step(sums)
            known = step if known is None else known + step
            before, found = found, np.array([known[0] - known[1:] @ centre, *known[1:]])
            move = math.inf if before is None else np.abs(found - before).max()
            if move < tol or last_move <= move < 1e-6 * np.abs(found).max():
                break
            last_move = move
    finally:
        numbers.unpersist()
    return _linear_model(rows.sparkSession, found[0], found[1:])


def fit_exactly(rows: DataFrame, label: str = LABEL, numbers: list[str] = NUMERIC_FEATURES):
    """The feature steps and coefficients learned on ``rows``, at the maximum of the likelihood."""
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.feature import SQLTransformer

    steps = fit_checked(Pipeline(stages=feature_pipeline(numbers)), rows, numbers)
    regression = fit_by_least_squares(steps.transform(rows), label)
    chance = SQLTransformer(statement="SELECT *, 1 / (1 + exp(-link)) AS class_one FROM __THIS__")
    return PipelineModel(stages=[*steps.stages, regression, chance])


def fit_checked(pipeline, rows: DataFrame, numbers: list[str] = NUMERIC_FEATURES):
    """Fit a pipeline; an imputer that finds a feature with no value fails naming the features."""
    try:
        return pipeline.fit(rows)
    except Exception as error:
        if "surrogate cannot be computed" not in str(error):
            raise
        numeric_imputation(rows, numbers)
        raise


def sized_for_solver(rows: DataFrame, row_count: int, rows_per_partition: int = 500_000) -> DataFrame:
    """Merge partitions so each holds about ``rows_per_partition`` rows (never more partitions than now).

    Every solver iteration is one distributed aggregation; with a small
    training set the per-task scheduling, not the arithmetic, dominates.
    Narrowing is a coalesce, so no rows move through a shuffle.
    """
    target = max(1, -(-row_count // rows_per_partition))
    try:
        current = rows.rdd.getNumPartitions()
    except Exception:
        return rows
    return rows.coalesce(target) if target < current else rows


def fit_pd_model(train: DataFrame, max_iter: int = 100, tol: float = 1e-6, row_count: int | None = None):
    """Fit the PD pipeline on labelled, normalised rows."""
    if row_count is not None:
        train = sized_for_solver(train, row_count)
    return fit_checked(build_pipeline(max_iter, tol), train)


def feature_stages(model):
    """The fitted pipeline without its classifier: raw rows -> ``features`` vector."""
    from pyspark.ml import PipelineModel

    return PipelineModel(stages=model.stages[:-1])


def feature_vectors(model, rows: DataFrame) -> DataFrame:
    """The 28-value model input of each row as array<double>."""
    from pyspark.ml.functions import vector_to_array

    out = feature_stages(model).transform(rows)
    return out.select("loan_id", "monthly_reporting_period", LABEL,
                      vector_to_array("features").alias("features"))


def fill_values(model) -> dict[str, float]:
    """What a fitted pipeline puts in for a missing value of each numeric feature."""
    imputer = next(stage for stage in model.stages if hasattr(stage, "surrogateDF"))
    return imputer.surrogateDF.first().asDict()


def model_coefficients(model) -> DataFrame:
    """Intercept and one coefficient per feature of a fitted pipeline."""
    lr = next(stage for stage in model.stages if hasattr(stage, "coefficients"))
    names = NUMERIC_FEATURES + CATEGORICAL_FEATURES
    rows = [("intercept", -1, float(lr.intercept))]
    rows += [(n, i, float(c)) for i, (n, c) in enumerate(zip(names, lr.coefficients.toArray()))]
    spark = _active_session()
    return spark.createDataFrame(rows, "feature string, position int, coefficient double")


def _active_session():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


def score_with_model(model, rows: DataFrame) -> DataFrame:
    """Model output plus raw_score (margin), pd (class-1 probability), prediction and pd_band."""
    from pyspark.ml.functions import vector_to_array

    out = model.transform(rows)
    if "class_one" in out.columns:  # fitted exactly
        out = out.withColumns({"raw_score": F.col("link"), "pd": F.col("class_one")}).withColumn(
            "prediction", credit.prediction_from_pd("pd")).drop("link", "class_one")
    else:
        out = out.withColumns({"raw_score": vector_to_array("rawPrediction").getItem(1),
                               "pd": credit.class_one_probability("probability")})
    return out.withColumn("pd_band", credit.pd_band("pd"))


def model_output_columns() -> list[str]:
    """Columns a pipeline adds; dropped before a second model scores the same frame."""
    return ([f"{c}_idx" for c in CATEGORICAL_FEATURES] + [f"{c}_imputed" for c in NUMERIC_FEATURES]
            + ["features", "rawPrediction", "probability", "prediction"])
