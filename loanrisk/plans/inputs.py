"""Frames every job starts from, built lazily from the raw tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.config import DEFAULT_MACRO_YEAR
from loanrisk.operators import deliveries, loss, model, panel
from loanrisk.session import new_run_folder
from loanrisk.sources import feed, macro, storage, tables


def loan_panel(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """The typed loan-month panel: one row per non-empty tape line, repeats kept."""
    return panel.loan_panel(tables.tape_lines(spark, data_dir), keep=keep)


def monthly_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    return macro.macro_monthly(tables.macro_observations(spark, data_dir))


def modelling_base(spark: SparkSession, data_dir: str, year: str = DEFAULT_MACRO_YEAR) -> DataFrame:
    return panel.modelling_base(loan_panel(spark, data_dir), monthly_macro(spark, data_dir), year)


def scorecard_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base rows scored with the fixed scorecard, with EAD, LGD and expected loss."""
    return loss.with_expected_loss(loss.score_with_scorecard(modelling_base(spark, data_dir)))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.prepare_training_rows(modelling_base(spark, data_dir))


def parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_events(tables.origination_feed(spark, data_dir),
                             keep=["feed_offset", "batch_file", "arrived_at"])


def latest_snapshot(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return panel.latest_loan_snapshot(tables.tape_lines(spark, data_dir), columns)


def monthly_records(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """One record per loan and month, as restated by the last delivery that has it."""
    return deliveries.monthly_records(tables.tape_lines(spark, data_dir), columns)


def stored_monthly_records(spark: SparkSession, data_dir: str, job: str, columns: list[str]) -> DataFrame:
    """``monthly_records`` written once to a run folder, for jobs that read them several times."""
    path = f"{new_run_folder(spark, job)}/records"
    storage.write_table(monthly_records(spark, data_dir, columns), path)
    return spark.read.parquet(path)


def parseable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed feed rows whose payload is one JSON object."""
    raw = feed.with_payload_variant(tables.origination_feed(spark, data_dir))
    ok = raw.filter(F.expr("schema_of_variant(_payload_variant)").startswith("OBJECT")).drop("_payload_variant")
    return feed.parse_events(ok, keep=["feed_offset", "batch_file", "arrived_at"])


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, registered as views under
# their names. Each fragment is a list of common table expressions that the
# reference queries of the reports build on; tests compare the Spark jobs with
# these independent formulations.

PANEL_CTES = """
tape_fields AS (
  SELECT source_file, line_number, record, string_split(record, '|') AS f
  FROM loan_tape WHERE record <> ''
), typed AS (
  SELECT source_file, line_number, record,
    NULLIF(f[2], '') AS loan_id,
    NULLIF(f[3], '') AS monthly_reporting_period,
    NULLIF(f[4], '') AS channel,
    NULLIF(f[5], '') AS seller_name,
    NULLIF(f[6], '') AS servicer_name,
    TRY_CAST(NULLIF(f[8], '') AS DOUBLE) AS current_interest_rate,
    TRY_CAST(NULLIF(f[9], '') AS DOUBLE) AS original_interest_rate,
    TRY_CAST(NULLIF(f[10], '') AS DOUBLE) AS original_upb,
    TRY_CAST(NULLIF(f[12], '') AS DOUBLE) AS current_actual_upb,
    TRY_CAST(NULLIF(f[13], '') AS INTEGER) AS original_loan_term,
    NULLIF(f[14], '') AS origination_date,
    NULLIF(f[15], '') AS first_payment_date,
    TRY_CAST(NULLIF(f[16], '') AS INTEGER) AS loan_age,
    TRY_CAST(NULLIF(f[18], '') AS INTEGER) AS remaining_months_to_maturity,
    NULLIF(f[19], '') AS maturity_date,
    TRY_CAST(NULLIF(f[20], '') AS DOUBLE) AS original_ltv,
    TRY_CAST(NULLIF(f[21], '') AS DOUBLE) AS original_cltv,
    TRY_CAST(NULLIF(f[22], '') AS INTEGER) AS number_of_borrowers,
    TRY_CAST(NULLIF(f[23], '') AS DOUBLE) AS dti,
    TRY_CAST(NULLIF(f[24], '') AS INTEGER) AS borrower_credit_score,
    NULLIF(f[26], '') AS first_time_homebuyer_flag,
    NULLIF(f[27], '') AS loan_purpose,
    NULLIF(f[28], '') AS property_type,
    NULLIF(f[30], '') AS occupancy_status,
    NULLIF(f[31], '') AS property_state,
    TRY_CAST(NULLIF(f[40], '') AS INTEGER) AS current_loan_delinquency
  FROM tape_fields
), dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(monthly_reporting_period, '(0[1-9]|1[0-2])[0-9]{4}')
         THEN make_date(CAST(substr(monthly_reporting_period, 3, 4) AS INTEGER),
                        CAST(substr(monthly_reporting_period, 1, 2) AS INTEGER), 1) END AS reporting_date
  FROM typed
), panel_lines AS (
  SELECT *,
    CASE WHEN current_loan_delinquency >= 3 THEN 1 ELSE 0 END AS is_seriously_delinquent,
    strftime(reporting_date, '%Y-%m') AS reporting_month,
    CASE WHEN borrower_credit_score IS NULL OR borrower_credit_score < 0 THEN 'Missing'
         WHEN borrower_credit_score < 620 THEN 'Poor' WHEN borrower_credit_score < 680 THEN 'Fair'
         WHEN borrower_credit_score < 720 THEN 'Good' WHEN borrower_credit_score < 760 THEN 'Very Good'
         ELSE 'Excellent' END AS credit_score_band,
    CASE WHEN original_ltv IS NULL THEN 'Missing' WHEN original_ltv <= 60 THEN '<=60'
         WHEN original_ltv <= 80 THEN '61-80' WHEN original_ltv <= 90 THEN '81-90'
         WHEN original_ltv <= 97 THEN '91-97' ELSE '>97' END AS ltv_band,
    CASE WHEN dti IS NULL THEN 'Missing' WHEN dti <= 20 THEN '<=20' WHEN dti <= 35 THEN '21-35'
         WHEN dti <= 45 THEN '36-45' ELSE '46+' END AS dti_band,
    CASE WHEN loan_age IS NULL THEN 'Missing' WHEN loan_age <= 12 THEN '0-12 months'
         WHEN loan_age <= 36 THEN '13-36 months' WHEN loan_age <= 60 THEN '37-60 months'
         ELSE '60+ months' END AS loan_age_band,
    CASE WHEN current_actual_upb IS NULL THEN 'Missing' WHEN current_actual_upb < 100000 THEN '<100K'
         WHEN current_actual_upb < 250000 THEN '100K-249K' WHEN current_actual_upb < 500000 THEN '250K-499K'
         ELSE '500K+' END AS upb_band,
    CASE WHEN current_loan_delinquency IS NULL THEN 'Missing' WHEN current_loan_delinquency = 0 THEN 'Current'
         WHEN current_loan_delinquency = 1 THEN '30 DPD' WHEN current_loan_delinquency = 2 THEN '60 DPD'
         ELSE '90+ DPD' END AS risk_state
  FROM dated
), panel AS (
  SELECT loan_id, monthly_reporting_period, channel, seller_name, servicer_name, current_interest_rate,
    original_interest_rate, original_upb, current_actual_upb, original_loan_term, origination_date,
    first_payment_date, loan_age, remaining_months_to_maturity, maturity_date, original_ltv, original_cltv,
    number_of_borrowers, dti, borrower_credit_score, first_time_homebuyer_flag, loan_purpose, property_type,
    occupancy_status, property_state, current_loan_delinquency, is_seriously_delinquent, reporting_date,
    reporting_month, credit_score_band, ltv_band, dti_band, loan_age_band, upb_band, risk_state
  FROM panel_lines
)"""

# One record per loan and month: the last delivery's, then the highest line.
MONTHLY_RECORDS_CTE = """
monthly_records AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY loan_id, reporting_month
                                 ORDER BY regexp_extract(source_file, '([0-9]{4}Q[1-4]S?)', 1) DESC,
                                          line_number DESC, source_file DESC) AS version
    FROM panel_lines WHERE loan_id IS NOT NULL AND reporting_month IS NOT NULL)
  WHERE version = 1
)"""

MACRO_CTES = """
macro_rows AS (
  SELECT DISTINCT series_id, observation_date, obs_value FROM macro_observations
), macro_values AS (
  SELECT series_id, CAST(TRY_STRPTIME(observation_date, '%Y-%m-%d') AS DATE) AS date,
         TRY_CAST(obs_value AS DOUBLE) AS value
  FROM macro_rows
), macro_monthly AS (
  SELECT strftime(date, '%Y-%m') AS reporting_month,
    AVG(value) FILTER (WHERE series_id = 'CSUSHPISA') AS house_price_index,
    AVG(value) FILTER (WHERE series_id = 'MORTGAGE30US') AS mortgage_rate_30yr,
    AVG(value) FILTER (WHERE series_id = 'UNRATE') AS unemployment_rate,
    AVG(value) FILTER (WHERE series_id = 'CPIAUCSL') AS cpi,
    AVG(value) FILTER (WHERE series_id = 'FEDFUNDS') AS fed_funds_rate
  FROM macro_values
  WHERE series_id IN ('CSUSHPISA', 'MORTGAGE30US', 'UNRATE', 'CPIAUCSL', 'FEDFUNDS')
  GROUP BY 1
), macro_year AS (
  SELECT * FROM macro_monthly WHERE reporting_month LIKE '2025%'
)"""

BASE_CTES = PANEL_CTES + "," + MACRO_CTES + """,
base AS (
  SELECT p.reporting_month, p.loan_id, p.monthly_reporting_period, p.channel, p.seller_name, p.servicer_name,
    p.current_interest_rate, p.original_interest_rate, p.original_upb, p.current_actual_upb,
    p.original_loan_term, p.origination_date, p.first_payment_date, p.loan_age,
    p.remaining_months_to_maturity, p.maturity_date, p.original_ltv, p.original_cltv, p.number_of_borrowers,
    p.dti, p.borrower_credit_score, p.first_time_homebuyer_flag, p.loan_purpose, p.property_type,
    p.occupancy_status, p.property_state, p.current_loan_delinquency, p.is_seriously_delinquent,
    p.reporting_date, p.credit_score_band, p.ltv_band, p.dti_band, p.loan_age_band, p.upb_band, p.risk_state,
    m.house_price_index, m.mortgage_rate_30yr, m.unemployment_rate, m.cpi, m.fed_funds_rate
  FROM panel p LEFT JOIN macro_year m ON p.reporting_month = m.reporting_month
)"""

# Scorecard PD, band, EAD, LGD and expected loss of any rows named ``src``.
SCORED_TEMPLATE = """
{name}_z AS (
  SELECT *, -3.0 + (720.0 - COALESCE(CAST(borrower_credit_score AS DOUBLE), 720.0)) / 64.0
               + (COALESCE(CAST(original_ltv AS DOUBLE), 75.0) - 75.0) / 32.0 AS z
  FROM {src}
), {name} AS (
  SELECT *,
    CASE WHEN pd > 0.5 THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction,
    CASE WHEN pd < 0.01 THEN 'A: <1%' WHEN pd < 0.03 THEN 'B: 1%-3%' WHEN pd < 0.07 THEN 'C: 3%-7%'
         WHEN pd < 0.15 THEN 'D: 7%-15%' ELSE 'E: 15%+' END AS pd_band,
    COALESCE(current_actual_upb, original_upb, 0.0)::DOUBLE AS ead,
    CASE WHEN original_ltv IS NULL THEN 0.35 WHEN original_ltv <= 60 THEN 0.20 WHEN original_ltv <= 80 THEN 0.30
         WHEN original_ltv <= 90 THEN 0.40 WHEN original_ltv <= 97 THEN 0.50 ELSE 0.60 END::DOUBLE AS lgd,
    pd * (CASE WHEN original_ltv IS NULL THEN 0.35 WHEN original_ltv <= 60 THEN 0.20 WHEN original_ltv <= 80 THEN 0.30
         WHEN original_ltv <= 90 THEN 0.40 WHEN original_ltv <= 97 THEN 0.50 ELSE 0.60 END::DOUBLE)
       * COALESCE(current_actual_upb, original_upb, 0.0)::DOUBLE AS expected_loss
  FROM (SELECT *, 1.0 / (1.0 + exp(-z)) AS pd FROM {name}_z)
)"""

SCORECARD_CTES = BASE_CTES + "," + SCORED_TEMPLATE.format(name="scored", src="base")

# Consecutive records of each loan (NULL id is one loan), ties by state then score band.
TRANSITION_CTES = PANEL_CTES + """,
ordered AS (
  SELECT loan_id, reporting_date, reporting_month, risk_state, credit_score_band,
    LEAD(reporting_date) OVER w AS to_date, LEAD(reporting_month) OVER w AS to_month,
    LEAD(risk_state) OVER w AS to_state
  FROM panel WHERE reporting_date IS NOT NULL
  WINDOW w AS (PARTITION BY loan_id ORDER BY reporting_date, risk_state, credit_score_band)
), transitions AS (
  SELECT loan_id, reporting_date AS from_date, to_date, reporting_month AS from_month, to_month,
         risk_state AS from_state, to_state, credit_score_band
  FROM ordered WHERE to_state IS NOT NULL
), matrix AS (
  SELECT from_state, to_state, COUNT(*) AS transition_count,
         CAST(SUM(COUNT(*)) OVER (PARTITION BY from_state) AS BIGINT) AS from_state_total,
         COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY from_state) AS transition_probability
  FROM transitions GROUP BY from_state, to_state
), states(state, i) AS (
  VALUES ('Current', 0), ('30 DPD', 1), ('60 DPD', 2), ('90+ DPD', 3), ('Missing', 4)
), p AS (
  SELECT a.state AS from_state, b.state AS to_state,
    CASE WHEN a.state NOT IN (SELECT from_state FROM matrix) THEN (CASE WHEN a.state = b.state THEN 1.0 ELSE 0.0 END)
         ELSE COALESCE(m.transition_probability, 0.0) END::DOUBLE AS prob
  FROM states a CROSS JOIN states b
  LEFT JOIN matrix m ON m.from_state = a.state AND m.to_state = b.state
)"""

# Feed payloads parsed by their JSON types; 'ok' marks a payload that is one JSON object.
EVENTS_CTES = """
feed_json AS (
  SELECT feed_offset, batch_file, arrived_at, payload, ok, CASE WHEN ok THEN payload ELSE '{}' END AS j
  FROM (SELECT *, COALESCE(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, FALSE) AS ok
        FROM origination_feed)
), events AS (
  SELECT feed_offset, batch_file, CAST(arrived_at AS TIMESTAMP) AS arrived_at, ok,
    CASE WHEN json_type(j, '$.loan_id') = 'VARCHAR' THEN j ->> '$.loan_id' END AS loan_id,
    CASE WHEN json_type(j, '$.event_time') = 'VARCHAR' THEN j ->> '$.event_time' END AS event_time,
    CASE WHEN json_type(j, '$.channel') = 'VARCHAR' THEN j ->> '$.channel' END AS channel,
    CASE WHEN json_type(j, '$.first_time_homebuyer_flag') = 'VARCHAR' THEN j ->> '$.first_time_homebuyer_flag' END AS first_time_homebuyer_flag,
    CASE WHEN json_type(j, '$.loan_purpose') = 'VARCHAR' THEN j ->> '$.loan_purpose' END AS loan_purpose,
    CASE WHEN json_type(j, '$.property_type') = 'VARCHAR' THEN j ->> '$.property_type' END AS property_type,
    CASE WHEN json_type(j, '$.occupancy_status') = 'VARCHAR' THEN j ->> '$.occupancy_status' END AS occupancy_status,
    CASE WHEN json_type(j, '$.property_state') = 'VARCHAR' THEN j ->> '$.property_state' END AS property_state,
    CASE WHEN json_type(j, '$.credit_score_band') = 'VARCHAR' THEN j ->> '$.credit_score_band' END AS credit_score_band,
    CASE WHEN json_type(j, '$.ltv_band') = 'VARCHAR' THEN j ->> '$.ltv_band' END AS ltv_band,
    CASE WHEN json_type(j, '$.dti_band') = 'VARCHAR' THEN j ->> '$.dti_band' END AS dti_band,
    CASE WHEN json_type(j, '$.loan_age_band') = 'VARCHAR' THEN j ->> '$.loan_age_band' END AS loan_age_band,
    CASE WHEN json_type(j, '$.upb_band') = 'VARCHAR' THEN j ->> '$.upb_band' END AS upb_band,
    CASE WHEN json_type(j, '$.current_interest_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j ->> '$.current_interest_rate' AS DOUBLE) END AS current_interest_rate,
    CASE WHEN json_type(j, '$.original_interest_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j ->> '$.original_interest_rate' AS DOUBLE) END AS original_interest_rate,
    CASE WHEN json_type(j, '$.original_upb') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j ->> '$.original_upb' AS DOUBLE) END AS original_upb,
    CASE WHEN json_type(j, '$.current_actual_upb') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j ->> '$.current_actual_upb' AS DOUBLE) END AS current_actual_upb,
    CASE WHEN json_type(j, '$.original_loan_term') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.original_loan_term' AS INTEGER) END AS original_loan_term,
    CASE WHEN json_type(j, '$.loan_age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.loan_age' AS INTEGER) END AS loan_age,
    CASE WHEN json_type(j, '$.remaining_months_to_maturity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.remaining_months_to_maturity' AS INTEGER) END AS remaining_months_to_maturity,
    CASE WHEN json_type(j, '$.original_ltv') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j ->> '$.original_ltv' AS DOUBLE) END AS original_ltv,
    CASE WHEN json_type(j, '$.original_cltv') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j ->> '$.original_cltv' AS DOUBLE) END AS original_cltv,
    CASE WHEN json_type(j, '$.number_of_borrowers') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.number_of_borrowers' AS INTEGER) END AS number_of_borrowers,
    CASE WHEN json_type(j, '$.dti') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j ->> '$.dti' AS DOUBLE) END AS dti,
    CASE WHEN json_type(j, '$.borrower_credit_score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.borrower_credit_score' AS INTEGER) END AS borrower_credit_score
  FROM feed_json
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_STRPTIME(event_time, '%Y-%m-%d %H:%M:%S') END AS event_timestamp
  FROM events
)"""
