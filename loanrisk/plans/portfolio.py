"""Portfolio reports over the modelling base, and the job that publishes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanrisk.config import RISK_STATES
from loanrisk.operators import portfolio
from loanrisk.plans import inputs, prepare
from loanrisk.plans.inputs import BASE_CTES, MONTHLY_RECORDS_CTE, PANEL_CTES
from loanrisk.session import new_run_folder
from loanrisk.sources import storage, tables


def publish_portfolio_reports(base: DataFrame, out_dir: str) -> DataFrame:
    """Write each report as a CSV folder with header, replacing the previous one; return all of them stacked.

    The stored base is read once; the reports come from the few stacked rows.
    """
    storage.write_table(portfolio.stacked_reports(base), f"{out_dir}/stacked")
    stacked = base.sparkSession.read.parquet(f"{out_dir}/stacked")
    for name in portfolio.REPORTS:
        storage.write_csv_report(portfolio.single_report(stacked, name), f"{out_dir}/{name}")
    return stacked


def portfolio_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish six summaries of the stored modelling base and return them as one table."""
    out = new_run_folder(spark, "portfolio_reports")
    paths = prepare.prepare_modelling_base_job(spark, tables.tape_lines(spark, data_dir),
                                               tables.macro_observations(spark, data_dir), out)
    return publish_portfolio_reports(spark.read.parquet(paths["base"]), f"{out}/reports")


def portfolio_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month: opening balance, loans that entered, returned or left, change on the others, closing balance."""
    columns = ["loan_id", "reporting_month", "current_actual_upb", "original_upb"]
    return portfolio.portfolio_rollforward(inputs.monthly_records(spark, data_dir, columns))


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.modelling_base(spark, data_dir)


def delinquency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base records per raw delinquency value, NULL first."""
    return portfolio.delinquency_counts(_base(spark, data_dir))


def risk_state_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base records per reporting month and risk state."""
    return portfolio.risk_state_by_month(_base(spark, data_dir))


def risk_state_by_month_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base records per month as a month x risk-state table, absent cells 0."""
    return portfolio.risk_state_by_month_wide(portfolio.risk_state_by_month(_base(spark, data_dir)), RISK_STATES)


def portfolio_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base records per property state, largest first."""
    return portfolio.portfolio_by_state(_base(spark, data_dir))


def delinquency_by_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and serious-delinquency rate per credit-score band."""
    return portfolio.delinquency_by_band(_base(spark, data_dir), "credit_score_band")


def delinquency_by_ltv_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and serious-delinquency rate per LTV band."""
    return portfolio.delinquency_by_band(_base(spark, data_dir), "ltv_band")


def monthly_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: records, balance, mean score, mean LTV, delinquency rate (through Spark SQL)."""
    return portfolio.monthly_portfolio_summary(_base(spark, data_dir))


def risk_grid_score_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, balance and delinquency rate for every score band x LTV band pair."""
    return portfolio.risk_grid(_base(spark, data_dir))


def servicer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten servicers by balance per month with their share of the month's balance."""
    return portfolio.servicer_concentration(_base(spark, data_dir))


def vintage_delinquency_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serious-delinquency rate by origination year and loan age."""
    return portfolio.vintage_delinquency_curve(_base(spark, data_dir))


def state_balance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outstanding and seriously delinquent balance per property state and month."""
    return portfolio.state_balance_by_month(_base(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of score and LTV per month."""
    return portfolio.approx_score_quantiles(_base(spark, data_dir))


def approx_distinct_loans_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records (exact) and distinct loans (HyperLogLog++) per reporting month."""
    return portfolio.approx_distinct_loans_by_month(inputs.loan_panel(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)


DELINQUENCY_COUNTS_SQL = f"""WITH {BASE_CTES}
SELECT current_loan_delinquency, COUNT(*) AS count FROM base GROUP BY 1 ORDER BY 1 NULLS FIRST"""

RISK_STATE_BY_MONTH_SQL = f"""WITH {BASE_CTES}
SELECT reporting_month, risk_state, COUNT(*) AS count FROM base GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2"""

PORTFOLIO_BY_STATE_SQL = f"""WITH {BASE_CTES}
SELECT property_state, COUNT(*) AS count FROM base GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST"""

DELINQUENCY_BY_SCORE_BAND_SQL = f"""WITH {BASE_CTES}
SELECT credit_score_band, COUNT(*) AS loan_records, AVG(is_seriously_delinquent) AS serious_delinquency_rate
FROM base GROUP BY 1 ORDER BY 1"""

DELINQUENCY_BY_LTV_BAND_SQL = f"""WITH {BASE_CTES}
SELECT ltv_band, COUNT(*) AS loan_records, AVG(is_seriously_delinquent) AS serious_delinquency_rate
FROM base GROUP BY 1 ORDER BY 1"""

MONTHLY_PORTFOLIO_SUMMARY_REFERENCE_SQL = f"""WITH {BASE_CTES}
SELECT reporting_month, COUNT(*) AS loan_records, COALESCE(SUM(current_actual_upb), 0.0) AS total_current_upb,
       AVG(borrower_credit_score) AS average_credit_score, AVG(original_ltv) AS average_original_ltv,
       AVG(is_seriously_delinquent) AS serious_delinquency_rate
FROM base GROUP BY 1 ORDER BY 1"""

RISK_GRID_SCORE_LTV_SQL = f"""WITH {BASE_CTES}
SELECT credit_score_band, ltv_band, COUNT(*) AS loan_records,
       COALESCE(SUM(current_actual_upb), 0.0) AS total_current_upb,
       AVG(is_seriously_delinquent) AS serious_delinquency_rate
FROM base GROUP BY 1, 2"""

SERVICER_CONCENTRATION_SQL = f"""WITH {BASE_CTES},
per AS (SELECT reporting_month, servicer_name, COALESCE(SUM(current_actual_upb), 0.0) AS balance
        FROM base WHERE reporting_month IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY reporting_month ORDER BY balance DESC, servicer_name ASC NULLS LAST)
                AS rnk,
             SUM(balance) OVER (PARTITION BY reporting_month) AS total
      FROM per)
SELECT reporting_month, CAST(rnk AS INTEGER) AS rank, servicer_name, balance,
       CASE WHEN total <> 0 THEN balance / total END AS share
FROM r WHERE rnk <= 10"""

VINTAGE_DELINQUENCY_CURVE_SQL = f"""WITH {BASE_CTES},
v AS (SELECT CASE WHEN regexp_full_match(origination_date, '(0[1-9]|1[0-2])[0-9]{{4}}')
                  THEN CAST(substr(origination_date, 3, 4) AS INTEGER) END AS vintage_year,
             loan_age, is_seriously_delinquent FROM base)
SELECT vintage_year, loan_age, COUNT(*) AS loan_records,
       COUNT(*) FILTER (WHERE is_seriously_delinquent = 1) AS seriously_delinquent,
       COUNT(*) FILTER (WHERE is_seriously_delinquent = 1) / COUNT(*) AS serious_delinquency_rate
FROM v GROUP BY 1, 2"""

STATE_BALANCE_BY_MONTH_SQL = f"""WITH {BASE_CTES}
SELECT reporting_month, property_state, COUNT(*) AS loan_records,
       COALESCE(SUM(current_actual_upb), 0.0) AS total_current_upb,
       COALESCE(SUM(current_actual_upb) FILTER (WHERE is_seriously_delinquent = 1), 0.0) AS delinquent_upb
FROM base GROUP BY 1, 2"""

RISK_STATE_BY_MONTH_WIDE_SQL = f"""WITH {BASE_CTES}
SELECT reporting_month,
  COUNT(*) FILTER (WHERE risk_state = 'Current') AS "Current",
  COUNT(*) FILTER (WHERE risk_state = '30 DPD') AS "30 DPD",
  COUNT(*) FILTER (WHERE risk_state = '60 DPD') AS "60 DPD",
  COUNT(*) FILTER (WHERE risk_state = '90+ DPD') AS "90+ DPD",
  COUNT(*) FILTER (WHERE risk_state = 'Missing') AS "Missing"
FROM base GROUP BY 1 ORDER BY 1 NULLS FIRST"""

PORTFOLIO_REPORTS_SQL = f"""WITH {BASE_CTES}
SELECT 'delinquency_counts' AS report, CAST(current_loan_delinquency AS VARCHAR) AS group_value, NULL AS risk_state,
       COUNT(*) AS loan_records, NULL AS serious_delinquency_rate, NULL AS total_current_upb,
       NULL AS average_credit_score, NULL AS average_original_ltv FROM base GROUP BY 2
UNION ALL SELECT 'risk_state_by_month', reporting_month, risk_state, COUNT(*), NULL, NULL, NULL, NULL FROM base GROUP BY 2, 3
UNION ALL SELECT 'portfolio_by_state', property_state, NULL, COUNT(*), NULL, NULL, NULL, NULL FROM base GROUP BY 2
UNION ALL SELECT 'delinquency_by_score_band', credit_score_band, NULL, COUNT(*), AVG(is_seriously_delinquent), NULL, NULL, NULL
FROM base GROUP BY 2
UNION ALL SELECT 'delinquency_by_ltv_band', ltv_band, NULL, COUNT(*), AVG(is_seriously_delinquent), NULL, NULL, NULL
FROM base GROUP BY 2
UNION ALL SELECT 'monthly_portfolio_summary', reporting_month, NULL, COUNT(*), AVG(is_seriously_delinquent),
       SUM(current_actual_upb), AVG(borrower_credit_score), AVG(original_ltv) FROM base GROUP BY 2"""

PORTFOLIO_ROLLFORWARD_SQL = f"""WITH {PANEL_CTES}, {MONTHLY_RECORDS_CTE},
r AS (SELECT loan_id, CAST(reporting_month || '-01' AS DATE) AS m, COALESCE(current_actual_upb, original_upb, 0) AS b
      FROM monthly_records),
firsts AS (SELECT loan_id, MIN(m) AS first FROM r GROUP BY 1),
months AS (SELECT DISTINCT m FROM r),
own AS (
  SELECT r.m, COUNT(*) AS closing_loans, SUM(r.b) AS closing_balance,
    COUNT(*) FILTER (WHERE r.m = first) AS entered_loans, COALESCE(SUM(r.b) FILTER (WHERE r.m = first), 0) AS entered_balance,
    COUNT(*) FILTER (WHERE r.m > first AND o.m IS NULL) AS returned_loans,
    COALESCE(SUM(r.b) FILTER (WHERE r.m > first AND o.m IS NULL), 0) AS returned_balance,
    COALESCE(SUM(r.b - o.b), 0) AS change_balance
  FROM r JOIN firsts USING (loan_id) LEFT JOIN r o ON o.loan_id = r.loan_id AND o.m = r.m - INTERVAL 1 MONTH GROUP BY 1
), old AS (
  SELECT months.m, COUNT(o.m) AS opening_loans, COALESCE(SUM(o.b), 0) AS opening_balance,
    COUNT(o.m) FILTER (WHERE r.m IS NULL) AS left_loans, COALESCE(SUM(o.b) FILTER (WHERE r.m IS NULL), 0) AS left_balance
  FROM months LEFT JOIN r o ON o.m = months.m - INTERVAL 1 MONTH
  LEFT JOIN r ON r.loan_id = o.loan_id AND r.m = months.m GROUP BY 1
)
SELECT strftime(m, '%Y-%m') AS reporting_month, opening_loans, entered_loans, returned_loans, left_loans, closing_loans,
  opening_balance, entered_balance, returned_balance, left_balance, change_balance, closing_balance
FROM own JOIN old USING (m)"""
