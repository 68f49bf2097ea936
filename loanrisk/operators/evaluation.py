"""Discrimination and accuracy metrics of a PD score against the label.

Rank-based metrics (exact AUC, KS) need running totals over the global order
of the score. A single-partition window would pull every row into one task,
so ``running_totals`` first collapses rows to one per distinct score, cuts the
score range into quantile buckets, runs the running sum inside each bucket in
parallel and adds each bucket's offset (a prefix sum over the few bucket
totals).
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.config import LABEL
from loanrisk.session import storage_root


def running_totals(df: DataFrame, order: str, sums: list[str], buckets: int | None = None) -> DataFrame:
    """Adds ``cum_<c>``: the sum of ``c`` over rows with ``order`` <= this row's, for each c.

    ``df`` must hold one row per distinct ``order`` value. Bucket boundaries are
    approximate quantiles (at most ``buckets - 1`` numbers, by default four per
    core of the cluster), so buckets stay balanced whatever the score
    distribution and each bucket's ordered pass is one task's share.
    """
    if buckets is None:
        buckets = max(64, 4 * df.sparkSession.sparkContext.defaultParallelism)
    probs = [i / buckets for i in range(1, buckets)]
    row = df.select(F.percentile_approx(order, probs, 10000)).first()
    bounds = {float(b) for b in row[0] or [] if b is not None and math.isfinite(b)}
    # Looks each row's bucket up by binary search; NaN goes last, NULL first.
    splits = [-math.inf, *sorted(bounds or {0.0}), math.inf]
    tagged = Bucketizer(splits=splits, inputCol="_order", outputCol="_bucket", handleInvalid="keep").transform(
        df.withColumn("_order", F.col(order).cast("double")))
    tagged = tagged.withColumn("_bucket", F.when(F.col("_order").isNull(), -1.0).otherwise(F.col("_bucket"))).drop("_order")
    totals = tagged.groupBy("_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                         for c in sums])
    within = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    joined = tagged.join(F.broadcast(offsets), "_bucket")
    out = joined
    for c in sums:
        out = out.withColumn(f"cum_{c}", F.col(f"_o_{c}") + F.sum(c).over(within))
    return out.drop("_bucket", *[f"_o_{c}" for c in sums])


def _by_score(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Positives and negatives per distinct score, checkpointed.

    The running totals read this aggregate several times (quantile bounds,
    bucket totals, the ordered pass); a reliable checkpoint computes it once
    and cuts the lineage back to the scored rows.
    """
    storage_root(scored.sparkSession)
    by = (scored.groupBy(score)
          .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")))
    return by.checkpoint()


def roc_auc_exact(scored: DataFrame, score: str = "pd", label: str = LABEL) -> DataFrame:
    """Share of (positive, negative) pairs ordered correctly by score, ties counting one half."""
    cum = running_totals(_by_score(scored, score, label), score, ["pos", "neg"])
    agg = cum.agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                  F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") * 0.5)).alias("_u"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_u") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(auc.alias("area_under_curve"), F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
                      F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"))


def roc_auc_by_group(scored: DataFrame, group: str, score: str = "pd", label: str = LABEL) -> DataFrame:
    """``area_under_curve`` as in ``roc_auc_exact``, for each value of ``group``; NULL for groups of one class."""
    return roc_auc_of_counts(scored.groupBy(group, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")), group, score)


def roc_auc_of_counts(counts: DataFrame, group: str, score: str) -> DataFrame:
    """``roc_auc_by_group`` from the rows of either class, ``pos`` and ``neg``, that a group has at each score.

    The counts are dealt over tasks in ranges of group and score. Running totals are taken within each range
    and start from the totals of the group's ranges before it, so no task holds a whole group.
    """
    storage_root(counts.sparkSession)
    ranges = counts.repartitionByRange(group, score).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(group, "_range").agg(F.sum("neg").alias("_n")).select(
        F.col(group).alias("_group"), F.col("_range").alias("_start"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_range").orderBy(score).rowsBetween(Window.unboundedPreceding, 0)
    lower = F.col("_before") + F.sum("neg").over(within) - F.col("neg") * 0.5
    placed = ranges.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_start")))
    sums = placed.select(group, "pos", "neg", (F.col("pos") * lower).alias("_u")).groupBy(group).agg(
        F.sum("_u").alias("_u"), F.sum("pos").alias("_p"), F.sum("neg").alias("_q"))
    return sums.select(group, F.try_divide("_u", F.col("_p").cast("double") * F.col("_q")).alias("area_under_curve"))


def ks_statistic(scored: DataFrame, score: str = "pd", label: str = LABEL) -> DataFrame:
    """Largest gap between the score distributions of positives and negatives."""
    by = _by_score(scored, score, label)
    cum = running_totals(by, score, ["pos", "neg"])
    totals = by.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    p, n = totals.select("P").scalar(), totals.select("N").scalar()
    gap = F.abs(F.try_divide("cum_pos", p) - F.try_divide("cum_neg", n))
    agg = cum.agg(F.max(gap).alias("_ks"), F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    ks = F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_ks"))
    return agg.select(ks.alias("ks"), F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
                      F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"))


def roc_auc_binned(scored: DataFrame, score: str = "pd", label: str = LABEL, bins: int = 1000) -> float | None:
    """Area under the ROC curve on at most ``bins`` score thresholds (MLlib's evaluator)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = scored.select(F.col(score).cast("double").alias("score"), F.col(label).cast("double").alias("label"))
    classes = data.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")).first()
    if not classes["p"] or not classes["n"]:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                       metricName="areaUnderROC", numBins=bins)
    return float(ev.evaluate(data))


def confusion_matrix(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    return (scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(label, prediction))


def accuracy(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    cells = confusion_matrix(scored, label, prediction)
    return cells.agg(
        (F.sum(F.when(F.col(prediction) == F.col(label), F.col("count")).otherwise(0))
         / F.sum("count")).alias("accuracy"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("rows"))


def weighted_precision(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Per-class precision weighted by true class share; a class never predicted counts 0."""
    cells = scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("count"))
    labelled = cells.groupBy(label).agg(
        F.sum("count").alias("labelled"),
        F.sum(F.when(F.col(prediction) == F.col(label), F.col("count")).otherwise(0)).alias("tp"))
    predicted = cells.groupBy(F.col(prediction).alias("_class")).agg(F.sum("count").alias("predicted"))
    joined = labelled.join(F.broadcast(predicted), F.col(label).cast("double") == F.col("_class"), "left")
    precision = F.coalesce(F.col("tp") / F.col("predicted"), F.lit(0.0))
    return joined.agg((F.sum(F.col("labelled") * precision) / F.sum("labelled")).alias("weighted_precision"))


def feature_screening(rows: DataFrame, numeric: list[str], categorical: list[str], label: str = LABEL) -> DataFrame:
    """How well each feature alone tells the two label values apart, strongest first.

    A number is its own score; a category's score is the mean label of the rows that share it. NULL and NaN
    are counted as missing and then left out. Features whose other rows hold one label value have no strength.
    """
    def pair(name: str, number: bool):
        value = F.col(name).cast("double") if number else F.lit(None).cast("double")
        return F.struct(F.lit(name).alias("feature"), F.nanvl(value, F.lit(None).cast("double")).alias("number"),
                        (F.lit(None) if number else F.col(name)).cast("string").alias("category"))

    pairs = F.array(*[pair(c, True) for c in numeric], *[pair(c, False) for c in categorical])
    storage_root(rows.sparkSession)
    # One row per feature and value from here on.
    values = rows.select(F.explode(pairs).alias("p"), F.col(label).alias("_label")).groupBy("p.feature", "p.number", "p.category").agg(
        F.count_if(F.col("_label") == 1).alias("pos"), F.count_if(F.col("_label") == 0).alias("neg")).checkpoint()
    missing = F.col("number").isNull() & F.col("category").isNull()
    summary = values.groupBy("feature").agg(
        F.sum(F.when(missing, F.col("pos") + F.col("neg")).otherwise(0)).alias("missing_records"),
        F.count_if(~missing).alias("distinct_values"))
    score = F.coalesce("number", F.col("pos") / (F.col("pos") + F.col("neg")))
    counts = values.where(~missing).groupBy("feature", score.alias("score")).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    areas = roc_auc_of_counts(counts, "feature", "score")
    return summary.join(F.broadcast(areas), "feature", "left").withColumn(
        "strength", F.abs(2 * F.col("area_under_curve") - 1)).select(
        "feature", "missing_records", "distinct_values", "area_under_curve", "strength").orderBy(
        F.col("strength").desc_nulls_last(), "feature")
