"""Migration jobs and reports: transition matrices and their projections."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.operators import migration
from loanrisk.plans import inputs
from loanrisk.session import new_run_folder
from loanrisk.sources import storage
from loanrisk.plans.inputs import EVENTS_CTES, MONTHLY_RECORDS_CTE, PANEL_CTES, TRANSITION_CTES


def risk_migration_job(panel: DataFrame, out_dir: str) -> DataFrame:
    """Estimate the transition matrix and publish transitions, long and wide reports as CSV.

    The transitions report is panel-sized and keeps its partitioning; the two
    matrix reports have at most 25 rows and are written as one file each. The
    compressed pairs (one row per run of identical transitions) are computed
    once and persisted while the three reports are written.
    """
    pairs = migration.weighted_transitions(panel).persist(StorageLevel.MEMORY_AND_DISK)
    matrix = migration.matrix_from_pairs(pairs).persist()
    # Sorted by state pair; the loan, the months and the number of the copy break ties, so the
    # range partitioning behind the sort can split even a single transition that has very many copies.
    transitions = migration.transitions_from_pairs(pairs, unit="copy").orderBy(
        "from_state", "to_state", "loan_id", "from_month", "to_month", "copy").drop("copy")
    storage.write_csv_report(transitions, f"{out_dir}/transitions", single_file=False)
    storage.write_csv_report(matrix.orderBy("from_state", "to_state"), f"{out_dir}/transition_matrix_long")
    storage.write_csv_report(migration.transition_matrix_wide(matrix), f"{out_dir}/transition_matrix_wide")
    matrix.unpersist()
    pairs.unpersist()
    return matrix


def loan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a loan's consecutive dated records: the observed state transitions."""
    return migration.loan_transitions(inputs.loan_panel(spark, data_dir))


def risk_migration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the migration job (transitions, long and wide CSV reports) and return the long matrix read back."""
    out = new_run_folder(spark, "risk_migration")
    risk_migration_job(inputs.loan_panel(spark, data_dir), out)
    schema = ("from_state string, to_state string, transition_count bigint, from_state_total bigint, "
              "transition_probability double")
    return storage.read_csv_report(spark, f"{out}/transition_matrix_long", schema=schema)


def transition_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled transition probabilities as a from-state x to-state table."""
    return migration.transition_matrix_wide(migration.transition_matrix(inputs.loan_panel(spark, data_dir)))


def monthly_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transition counts and probabilities per starting month."""
    return migration.monthly_roll_rates(inputs.loan_panel(spark, data_dir))


def vintage_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transition counts and probabilities per origination year, to compare how vintages migrate."""
    columns = ["loan_id", "origination_date", "reporting_date", "reporting_month", "risk_state"]
    return migration.vintage_roll_rates(inputs.loan_panel(spark, data_dir).select(*columns))


def default_forecast_backtest(spark: SparkSession, data_dir: str, start_month: str = "2025-06") -> DataFrame:
    """Default rates that the migration matrix would have forecast from a past month, and what those loans then did."""
    records = inputs.monthly_records(spark, data_dir, ["loan_id", "reporting_month", "risk_state"])
    return migration.default_forecast_backtest(inputs.loan_panel(spark, data_dir), records, start_month)


def delinquency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each loan fell behind, how far, for how long, and whether it cured, is still open or left."""
    return migration.delinquency_episodes(inputs.stored_monthly_records(
        spark, data_dir, "delinquency_episodes", ["loan_id", "reporting_month", "risk_state"]))


def cure_rates_by_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often delinquent records return to Current, by state and credit-score band."""
    return migration.cure_rates_by_score_band(inputs.loan_panel(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitions between records more than one calendar month apart, with the months skipped."""
    return migration.reporting_gaps(inputs.loan_panel(spark, data_dir))


def _matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return migration.transition_matrix(inputs.loan_panel(spark, data_dir))


def multi_step_migration(spark: SparkSession, data_dir: str, steps: int = 12) -> DataFrame:
    """Transition probabilities over 1..steps months: powers of the pooled matrix."""
    return migration.multi_step_migration(_matrix(spark, data_dir), steps)


def state_distribution_forecast(spark: SparkSession, data_dir: str, steps: int = 12) -> DataFrame:
    """The latest month's state mix projected month by month through the matrix."""
    panel = inputs.loan_panel(spark, data_dir)
    return migration.state_distribution_forecast(panel, migration.transition_matrix(panel), steps)


def lifetime_default_curve(spark: SparkSession, data_dir: str, months: int = 36) -> DataFrame:
    """Probability of reaching 90+ DPD within k months, by starting state."""
    return migration.lifetime_default_curve(_matrix(spark, data_dir), months)


def new_loan_migration(spark: SparkSession, data_dir: str, steps: int = 12) -> DataFrame:
    """New originations (distinct loan ids of parseable feed payloads) migrated through the matrix."""
    events = inputs.parseable_events(spark, data_dir)
    new = events.agg(F.count_distinct("loan_id").alias("loans"))
    return migration.new_loan_migration(_matrix(spark, data_dir), new, steps)


# ---------------------------------------------------------------- reference SQL (DuckDB)



def _matrix_power_sql(steps: int, matrix: str = "p") -> tuple[str, str]:
    """CTEs m1..m{steps} (powers of ``matrix``) and a UNION of their entries by step."""
    ctes = [f"m1 AS (SELECT from_state, to_state, prob FROM {matrix})"]
    for k in range(2, steps + 1):
        ctes.append(f"m{k} AS (SELECT a.from_state, b.to_state, SUM(a.prob * b.prob) AS prob "
                    f"FROM m{k - 1} a JOIN {matrix} b ON a.to_state = b.from_state GROUP BY a.from_state, b.to_state)")
    union = " UNION ALL ".join(
        f"SELECT CAST({k} AS INTEGER) AS step, from_state, to_state, prob FROM m{k}" for k in range(1, steps + 1))
    return ",\n".join(ctes), union


def _vector_chain_sql(steps: int) -> tuple[str, str]:
    """CTEs v1..v{steps} from a start vector ``v0(state, value)`` and a UNION by step."""
    ctes = [f"v{k} AS (SELECT b.to_state AS state, SUM(a.value * b.prob) AS value "
            f"FROM v{k - 1} a JOIN p b ON a.state = b.from_state GROUP BY b.to_state)" for k in range(1, steps + 1)]
    union = " UNION ALL ".join(
        f"SELECT CAST({k} AS INTEGER) AS step, state AS risk_state, value FROM v{k}" for k in range(0, steps + 1))
    return ",\n".join(ctes), union


LOAN_TRANSITIONS_SQL = f"WITH {TRANSITION_CTES} SELECT loan_id, from_month, to_month, from_state, to_state FROM transitions"

RISK_MIGRATION_REPORT_SQL = f"WITH {TRANSITION_CTES} SELECT * FROM matrix"

TRANSITION_MATRIX_WIDE_SQL = f"""
WITH {TRANSITION_CTES}
SELECT from_state,
  MAX(CASE WHEN to_state = 'Current' THEN transition_probability END) AS "Current",
  MAX(CASE WHEN to_state = '30 DPD' THEN transition_probability END) AS "30 DPD",
  MAX(CASE WHEN to_state = '60 DPD' THEN transition_probability END) AS "60 DPD",
  MAX(CASE WHEN to_state = '90+ DPD' THEN transition_probability END) AS "90+ DPD",
  MAX(CASE WHEN to_state = 'Missing' THEN transition_probability END) AS "Missing"
FROM matrix GROUP BY from_state ORDER BY from_state
"""

MONTHLY_ROLL_RATES_SQL = f"""
WITH {TRANSITION_CTES}
SELECT from_month, from_state, to_state, COUNT(*) AS transition_count,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY from_month, from_state) AS transition_probability
FROM transitions GROUP BY from_month, from_state, to_state
"""

CURE_RATES_BY_SCORE_BAND_SQL = f"""
WITH {TRANSITION_CTES}
SELECT from_state, credit_score_band, COUNT(*) AS delinquent_transitions,
       COUNT(*) FILTER (WHERE to_state = 'Current') AS cures,
       COUNT(*) FILTER (WHERE to_state = 'Current') / COUNT(*) AS cure_rate
FROM transitions WHERE from_state IN ('30 DPD', '60 DPD', '90+ DPD')
GROUP BY from_state, credit_score_band
"""

REPORTING_GAPS_SQL = f"""
WITH {TRANSITION_CTES}
SELECT loan_id, from_month, to_month, CAST(date_diff('month', from_date, to_date) - 1 AS INTEGER) AS missing_months
FROM transitions WHERE date_diff('month', from_date, to_date) > 1
"""

_POW12 = _matrix_power_sql(12)
MULTI_STEP_MIGRATION_SQL = f"""
WITH {TRANSITION_CTES},
{_POW12[0]}
SELECT step, from_state, to_state, prob AS probability FROM ({_POW12[1]})
"""

_LIFETIME = _matrix_power_sql(36, matrix="q")
LIFETIME_DEFAULT_CURVE_SQL = f"""
WITH {TRANSITION_CTES},
q AS (
  SELECT from_state, to_state,
         CASE WHEN from_state = '90+ DPD' THEN (CASE WHEN to_state = '90+ DPD' THEN 1.0 ELSE 0.0 END) ELSE prob END
           ::DOUBLE AS prob
  FROM p
),
{_LIFETIME[0]}
SELECT from_state AS start_state, step AS months, prob AS cumulative_default_probability
FROM ({_LIFETIME[1]}) WHERE to_state = '90+ DPD' AND from_state <> '90+ DPD'
"""

_FORECAST = _vector_chain_sql(12)
STATE_DISTRIBUTION_FORECAST_SQL = f"""
WITH {TRANSITION_CTES},
latest AS (SELECT risk_state, COUNT(*) AS n FROM panel
           WHERE reporting_month = (SELECT MAX(reporting_month) FROM panel) GROUP BY risk_state),
v0 AS (SELECT s.state, COALESCE(l.n, 0) / (SELECT SUM(n) FROM latest) AS value
       FROM states s LEFT JOIN latest l ON l.risk_state = s.state),
{_FORECAST[0]}
SELECT step, risk_state, value AS share FROM ({_FORECAST[1]})
"""

NEW_LOAN_MIGRATION_SQL = f"""
WITH {TRANSITION_CTES}, {EVENTS_CTES},
v0 AS (SELECT s.state, CASE WHEN s.state = 'Current'
              THEN (SELECT COUNT(DISTINCT loan_id) FROM events WHERE ok) ELSE 0 END::DOUBLE AS value
       FROM states s),
{_FORECAST[0]}
SELECT step, risk_state, value AS expected_loans FROM ({_FORECAST[1]})
"""

VINTAGE_ROLL_RATES_SQL = f"""WITH {TRANSITION_CTES},
vintages AS (
  SELECT loan_id, MIN(CASE WHEN regexp_full_match(origination_date, '(0[1-9]|1[0-2])[0-9]{{4}}')
                           THEN CAST(substr(origination_date, 3, 4) AS INTEGER) END) AS vintage_year
  FROM panel GROUP BY 1
), counts AS (
  SELECT v.vintage_year, from_state, to_state, COUNT(*) AS transition_count
  FROM transitions t JOIN vintages v ON t.loan_id IS NOT DISTINCT FROM v.loan_id GROUP BY 1, 2, 3
)
SELECT *, CAST(SUM(transition_count) OVER w AS BIGINT) AS from_state_total,
       transition_count / SUM(transition_count) OVER w AS transition_probability
FROM counts WINDOW w AS (PARTITION BY vintage_year, from_state)"""

_UNTIL_START = TRANSITION_CTES.replace("FROM transitions GROUP BY", "FROM transitions WHERE to_month <= '2025-06' GROUP BY")

DEFAULT_FORECAST_BACKTEST_SQL = f"""WITH RECURSIVE {_UNTIL_START}, {MONTHLY_RECORDS_CTE},
chance(months, state, reached) AS (
  SELECT 0, state, CASE WHEN state = '90+ DPD' THEN 1.0 ELSE 0.0 END::DOUBLE FROM states
  UNION ALL
  SELECT c.months + 1, p.from_state, CASE WHEN p.from_state = '90+ DPD' THEN 1.0 ELSE SUM(p.prob * c.reached) END::DOUBLE
  FROM chance c JOIN p ON p.to_state = c.state WHERE c.months < 6 GROUP BY 1, 2
), cohort AS (SELECT loan_id, risk_state FROM monthly_records WHERE reporting_month = '2025-06'),
defaults AS (SELECT loan_id, reporting_month FROM monthly_records WHERE risk_state = '90+ DPD' AND reporting_month > '2025-06')
SELECT start_state, months, loans, observed_defaults, observed_defaults / NULLIF(loans, 0) AS observed_rate, forecast_rate
FROM (SELECT state AS start_state, months, reached AS forecast_rate,
  (SELECT COUNT(*) FROM cohort WHERE risk_state = state) AS loans,
  (SELECT COUNT(*) FROM cohort WHERE risk_state = state AND loan_id IN (
     SELECT loan_id FROM defaults WHERE reporting_month <= strftime(DATE '2025-06-01' + to_months(months), '%Y-%m'))) AS observed_defaults
  FROM chance WHERE months > 0 AND state <> '90+ DPD')"""

DELINQUENCY_EPISODES_SQL = f"""WITH {PANEL_CTES}, {MONTHLY_RECORDS_CTE},
late AS (
  SELECT loan_id, reporting_month, risk_state,
    (SELECT MIN(c.reporting_month) FROM monthly_records c
     WHERE c.loan_id = r.loan_id AND c.risk_state = 'Current' AND c.reporting_month > r.reporting_month) AS cured_month
  FROM monthly_records r WHERE risk_state IN ('30 DPD', '60 DPD', '90+ DPD')
)
SELECT loan_id, MIN(reporting_month) AS first_month, MAX(reporting_month) AS last_month, COUNT(*) AS delinquent_records,
  MAX(risk_state) AS worst_state, cured_month,
  CASE WHEN cured_month IS NOT NULL THEN 'cured'
       WHEN loan_id IN (SELECT loan_id FROM monthly_records
                        WHERE reporting_month = (SELECT MAX(reporting_month) FROM monthly_records)) THEN 'open'
       ELSE 'left' END AS outcome
FROM late GROUP BY loan_id, cured_month"""
