"""Expected loss of the book: scorecard PD, EAD, LGD and their portfolio totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.config import SCORE_BANDS
from loanrisk.functions import credit


def score_with_scorecard(df: DataFrame) -> DataFrame:
    """Adds pd, prediction and pd_band from the fixed scorecard."""
    return (df.withColumn("pd", credit.scorecard_pd())
              .withColumn("prediction", credit.prediction_from_pd("pd"))
              .withColumn("pd_band", credit.pd_band("pd")))


def with_expected_loss(scored: DataFrame) -> DataFrame:
    """Adds ead, lgd and expected_loss to a frame that carries pd."""
    return (scored.withColumn("ead", credit.exposure_at_default())
                  .withColumn("lgd", credit.loss_given_default())
                  .withColumn("expected_loss", credit.expected_loss()))


def new_originations(events: DataFrame, book: DataFrame) -> DataFrame:
    """The first event (by feed offset) of each loan that isn't in ``book``; events without a loan id don't count."""
    others = F.struct(*[F.col(c) for c in events.columns if c != "loan_id"])
    first = events.where(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(F.min_by(others, "feed_offset").alias("e"))
    return first.select("loan_id", "e.*").join(book.select("loan_id"), "loan_id", "left_anti")


def expected_loss_by_month_band(el: DataFrame) -> DataFrame:
    return (el.groupBy("reporting_month", "pd_band")
            .agg(F.count(F.lit(1)).alias("records"), F.avg("pd").alias("avg_pd"),
                 F.sum("ead").alias("total_ead"), F.sum("expected_loss").alias("total_expected_loss")))


def stressed_expected_loss(el: DataFrame) -> DataFrame:
    """Monthly expected loss under the base LGD and under the stressed LGD add-on."""
    stressed = F.col("pd") * credit.stressed_loss_given_default("lgd") * F.col("ead")
    return (el.groupBy("reporting_month")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("ead").alias("total_ead"),
                 F.sum("expected_loss").alias("total_expected_loss"),
                 F.sum(stressed).alias("stressed_expected_loss")))


def pd_calibration_by_band(scored: DataFrame) -> DataFrame:
    """Predicted versus observed serious-delinquency rate per PD band."""
    return (scored.groupBy("pd_band")
            .agg(F.count(F.lit(1)).alias("records"), F.avg("pd").alias("mean_pd"),
                 F.sum("pd").alias("expected_defaults"),
                 F.count_if(F.col("is_seriously_delinquent") == 1).alias("observed_defaults"))
            .withColumn("observed_rate", F.col("observed_defaults") / F.col("records")))


def population_stability_index(base: DataFrame, band: str = "credit_score_band",
                               bands: list[str] | None = None, floor: float = 0.0001) -> DataFrame:
    """PSI of each month's band mix against the first month's.

    Counts are pivoted over the fixed band list (so absent bands are 0), the
    baseline month is a scalar subquery, and the baseline shares (one row per
    band) join back on the band key.
    """
    bands = bands or SCORE_BANDS
    dated = base.filter(F.col("reporting_month").isNotNull())
    counts = dated.groupBy("reporting_month").pivot(band, bands).agg(F.count(F.lit(1))).fillna(0)
    records = sum((F.col(f"`{b}`") for b in bands), F.lit(0))
    long = counts.select("reporting_month", records.alias("records"), F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"), F.col(f"`{b}`").alias("n")) for b in bands])).alias("x"))
    long = long.select("reporting_month", "records", "x.band",
                       F.greatest(F.col("x.n") / F.col("records"), F.lit(floor)).alias("p"))
    first_month = dated.select(F.min("reporting_month")).scalar()
    baseline = long.filter(F.col("reporting_month") == first_month).select("band", F.col("p").alias("q"))
    joined = long.join(F.broadcast(baseline), "band")
    return (joined.groupBy("reporting_month", "records")
            .agg(F.sum((F.col("p") - F.col("q")) * F.log(F.col("p") / F.col("q"))).alias("psi"))
            .select("reporting_month", "records", "psi"))
