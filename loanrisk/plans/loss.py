"""Expected-loss and score-quality reports on the fixed scorecard.

The scorecard is a transparent stand-in for the fitted PD model; because its
PD is an exact formula, every measure downstream of PD can be checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.config import LABEL
from loanrisk.operators import evaluation, loss
from loanrisk.plans import inputs
from loanrisk.plans.inputs import EVENTS_CTES, PANEL_CTES, SCORECARD_CTES, SCORED_TEMPLATE
from loanrisk.plans.prepare import DELIVERY_RANK_EXPR
from loanrisk.session import new_run_folder
from loanrisk.sources import storage


def scorecard_pd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every base record scored with the fixed scorecard: pd, prediction, pd_band."""
    return inputs.scorecard_rows(spark, data_dir).select(
        "loan_id", "monthly_reporting_period", "reporting_month", LABEL, "pd", "prediction", "pd_band")


def scorecard_expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every base record's EAD, LGD and expected loss under the scorecard PD."""
    return inputs.scorecard_rows(spark, data_dir).select(
        "loan_id", "monthly_reporting_period", "reporting_month", "pd", "pd_band", "ead", "lgd", "expected_loss")


def expected_loss_by_month_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, mean PD, exposure and expected loss per month and PD band."""
    return loss.expected_loss_by_month_band(inputs.scorecard_rows(spark, data_dir))


def stressed_expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly expected loss under the base LGD and under the stressed LGD."""
    return loss.stressed_expected_loss(inputs.scorecard_rows(spark, data_dir))


def pd_calibration_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted versus observed serious-delinquency rate per PD band."""
    return loss.pd_calibration_by_band(inputs.scorecard_rows(spark, data_dir))


def population_stability_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each month's credit-score band mix against the first month's."""
    return loss.population_stability_index(inputs.modelling_base(spark, data_dir))


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov separation of scorecard PD between the two label classes."""
    return evaluation.ks_statistic(inputs.scorecard_rows(spark, data_dir))


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of scorecard PD, ties counting one half."""
    return evaluation.roc_auc_exact(inputs.scorecard_rows(spark, data_dir))


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve on at most 1,000 PD thresholds, as the training job reports it."""
    auc = evaluation.roc_auc_binned(inputs.scorecard_rows(spark, data_dir))
    return spark.createDataFrame([(auc,)], "area_under_curve double")


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of base records whose scorecard prediction equals the label."""
    return evaluation.accuracy(inputs.scorecard_rows(spark, data_dir))


def model_weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision of the scorecard prediction weighted by true class share."""
    return evaluation.weighted_precision(inputs.scorecard_rows(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (label, scorecard prediction) pair."""
    return evaluation.confusion_matrix(inputs.scorecard_rows(spark, data_dir))


def growth_adjusted_loss(book: DataFrame, events: DataFrame) -> DataFrame:
    """Expected loss of the book plus new originations not already in it, by PD band.

    ``book`` is one row per loan (latest record); ``events`` are parsed feed
    events. A re-sent loan counts once, at its first feed offset.
    """
    new = loss.new_originations(events, book)
    both = book.withColumn("portfolio", F.lit("book")).select("portfolio", *BOOK_COLUMNS).unionByName(
        new.withColumn("portfolio", F.lit("new")).select("portfolio", *BOOK_COLUMNS))
    sums = loss.with_expected_loss(loss.score_with_scorecard(both)).groupBy("portfolio", "pd_band").agg(
        F.count("*").alias("loans"), F.sum("ead").alias("total_ead"), F.sum("expected_loss").alias("total_expected_loss"))
    # The few sums of both portfolios add up to the total.
    return sums.withColumn("portfolio", F.explode(F.array("portfolio", F.lit("total")))).groupBy("portfolio", "pd_band").agg(
        *(F.sum(c).alias(c) for c in ("loans", "total_ead", "total_expected_loss")))


def growth_adjusted_portfolio_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected loss by PD band of the book, of new originations not in it, and of both together."""
    path = f"{new_run_folder(spark, 'growth_adjusted_loss')}/book"  # read twice, so the tape is scanned once
    storage.write_table(inputs.latest_snapshot(spark, data_dir, columns=BOOK_COLUMNS), path)
    return growth_adjusted_loss(spark.read.parquet(path), inputs.parseable_events(spark, data_dir))


# What scoring a loan needs: the scorecard inputs and the two balances.
BOOK_COLUMNS = ["loan_id", "borrower_credit_score", "original_ltv", "current_actual_upb", "original_upb"]


# ---------------------------------------------------------------- reference SQL (DuckDB)


SCORECARD_PD_SQL = f"""WITH {SCORECARD_CTES}
SELECT loan_id, monthly_reporting_period, reporting_month, is_seriously_delinquent, pd, prediction, pd_band
FROM scored"""

SCORECARD_EXPECTED_LOSS_SQL = f"""WITH {SCORECARD_CTES}
SELECT loan_id, monthly_reporting_period, reporting_month, pd, pd_band, ead, lgd, expected_loss FROM scored"""

EXPECTED_LOSS_BY_MONTH_BAND_SQL = f"""WITH {SCORECARD_CTES}
SELECT reporting_month, pd_band, COUNT(*) AS records, AVG(pd) AS avg_pd, SUM(ead) AS total_ead,
       SUM(expected_loss) AS total_expected_loss
FROM scored GROUP BY 1, 2"""

STRESSED_EXPECTED_LOSS_SQL = f"""WITH {SCORECARD_CTES}
SELECT reporting_month, COUNT(*) AS records, SUM(ead) AS total_ead, SUM(expected_loss) AS total_expected_loss,
       SUM(pd * LEAST(lgd + 0.10, 0.75)::DOUBLE * ead) AS stressed_expected_loss
FROM scored GROUP BY 1"""

PD_CALIBRATION_BY_BAND_SQL = f"""WITH {SCORECARD_CTES}
SELECT pd_band, COUNT(*) AS records, AVG(pd) AS mean_pd, SUM(pd) AS expected_defaults,
       COUNT(*) FILTER (WHERE is_seriously_delinquent = 1) AS observed_defaults,
       COUNT(*) FILTER (WHERE is_seriously_delinquent = 1) / COUNT(*) AS observed_rate
FROM scored GROUP BY 1"""

POPULATION_STABILITY_INDEX_SQL = f"""WITH {SCORECARD_CTES},
months AS (SELECT reporting_month, COUNT(*) AS records FROM base WHERE reporting_month IS NOT NULL GROUP BY 1),
bands(band) AS (VALUES ('Poor'), ('Fair'), ('Good'), ('Very Good'), ('Excellent'), ('Missing')),
cnt AS (SELECT reporting_month, credit_score_band AS band, COUNT(*) AS n FROM base
        WHERE reporting_month IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT m.reporting_month, m.records, b.band, GREATEST(COALESCE(c.n, 0) / m.records, 0.0001) AS p
         FROM months m CROSS JOIN bands b
         LEFT JOIN cnt c ON c.reporting_month = m.reporting_month AND c.band = b.band),
first AS (SELECT band, p AS q FROM grid WHERE reporting_month = (SELECT MIN(reporting_month) FROM months))
SELECT g.reporting_month, g.records, SUM((g.p - f.q) * ln(g.p / f.q)) AS psi
FROM grid g JOIN first f ON f.band = g.band GROUP BY 1, 2"""

_CUMULATIVE = """
agg AS (SELECT pd, COUNT(*) FILTER (WHERE is_seriously_delinquent = 1) AS pos,
               COUNT(*) FILTER (WHERE is_seriously_delinquent = 0) AS neg FROM scored GROUP BY pd),
cum AS (SELECT pd, pos, neg, SUM(pos) OVER (ORDER BY pd) AS cp, SUM(neg) OVER (ORDER BY pd) AS cn FROM agg),
tot AS (SELECT SUM(pos) AS P, SUM(neg) AS N FROM agg)"""

KS_STATISTIC_SQL = f"""WITH {SCORECARD_CTES}, {_CUMULATIVE}
SELECT CASE WHEN P > 0 AND N > 0 THEN MAX(ABS(cp / P - cn / N)) END AS ks,
       CAST(P AS BIGINT) AS positives, CAST(N AS BIGINT) AS negatives
FROM cum, tot GROUP BY P, N"""

ROC_AUC_EXACT_SQL = f"""WITH {SCORECARD_CTES}, {_CUMULATIVE}
SELECT CASE WHEN P > 0 AND N > 0 THEN SUM(pos * (cn - neg * 0.5)) / (CAST(P AS DOUBLE) * N) END AS area_under_curve,
       CAST(P AS BIGINT) AS positives, CAST(N AS BIGINT) AS negatives
FROM cum, tot GROUP BY P, N"""

MODEL_ACCURACY_SQL = f"""WITH {SCORECARD_CTES}
SELECT AVG(CASE WHEN prediction = is_seriously_delinquent THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy,
       COUNT(*) AS rows FROM scored"""

MODEL_WEIGHTED_PRECISION_SQL = f"""WITH {SCORECARD_CTES},
classes AS (SELECT is_seriously_delinquent AS c, COUNT(*) AS labelled,
                   COUNT(*) FILTER (WHERE prediction = is_seriously_delinquent) AS tp
            FROM scored GROUP BY 1),
predicted AS (SELECT prediction AS c, COUNT(*) AS n FROM scored GROUP BY 1)
SELECT SUM(l.labelled * COALESCE(l.tp / p.n, 0.0)) / SUM(l.labelled) AS weighted_precision
FROM classes l LEFT JOIN predicted p ON p.c = l.c"""

CONFUSION_MATRIX_SQL = f"""WITH {SCORECARD_CTES}
SELECT is_seriously_delinquent, prediction, COUNT(*) AS count FROM scored GROUP BY 1, 2 ORDER BY 1, 2"""

GROWTH_ADJUSTED_PORTFOLIO_LOSS_SQL = f"""WITH {PANEL_CTES}, {EVENTS_CTES},
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY loan_id ORDER BY reporting_date DESC, {DELIVERY_RANK_EXPR} DESC,
                                line_number DESC, source_file DESC) AS rn
  FROM panel_lines WHERE loan_id IS NOT NULL AND reporting_date IS NOT NULL),
book AS (SELECT * FROM ranked WHERE rn = 1),
first_events AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY loan_id ORDER BY feed_offset) AS k
                                FROM parsed WHERE ok AND loan_id IS NOT NULL) WHERE k = 1),
new_loans AS (SELECT * FROM first_events WHERE loan_id NOT IN (SELECT loan_id FROM book)),
{SCORED_TEMPLATE.format(name="book_scored", src="book")},
{SCORED_TEMPLATE.format(name="new_scored", src="new_loans")},
both_sides AS (SELECT 'book' AS portfolio, pd_band, ead, expected_loss FROM book_scored
               UNION ALL SELECT 'new', pd_band, ead, expected_loss FROM new_scored)
SELECT portfolio, pd_band, COUNT(*) AS loans, SUM(ead) AS total_ead, SUM(expected_loss) AS total_expected_loss
FROM (SELECT * FROM both_sides UNION ALL SELECT 'total', pd_band, ead, expected_loss FROM both_sides)
GROUP BY 1, 2"""
