"""Preparation jobs: tape and macro inputs to the typed panel and the modelling base."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.config import DEFAULT_MACRO_YEAR, MACRO_COLUMNS, PANEL_COLUMNS
from loanrisk.operators import deliveries, panel
from loanrisk.plans import inputs
from loanrisk.session import new_run_folder
from loanrisk.sources import macro, storage, tables, tape
from loanrisk.plans.inputs import BASE_CTES, MACRO_CTES, PANEL_CTES


def prepare_modelling_base_job(spark: SparkSession, lines: DataFrame, observations: DataFrame,
                               out_dir: str, year: str = DEFAULT_MACRO_YEAR) -> dict[str, str]:
    """Type and band the tape, resample the macro series, join them, and store every layer.

    Writes (replacing earlier runs): ``panel`` and ``base`` Parquet tables, the
    year's ``macro_monthly`` table and a one-file ``macro_monthly_csv`` report.
    The base is built from the stored panel and macro tables, so the tape is
    parsed once.
    """
    storage.write_table(panel.loan_panel(lines), f"{out_dir}/panel")
    return {"panel": f"{out_dir}/panel"} | store_modelling_base(spark.read.parquet(f"{out_dir}/panel"), observations,
                                                                out_dir, year)


def store_modelling_base(stored_panel: DataFrame, observations: DataFrame, out_dir: str,
                         year: str = DEFAULT_MACRO_YEAR) -> dict[str, str]:
    """Store the year's monthly macro table (also as a CSV report) and the panel joined to it."""
    spark = stored_panel.sparkSession
    paths = {name: f"{out_dir}/{name}" for name in ("macro_monthly", "macro_monthly_csv", "base")}
    storage.write_table(macro.macro_for_year(macro.macro_monthly(observations), year), paths["macro_monthly"])
    monthly = spark.read.parquet(paths["macro_monthly"])
    storage.write_csv_report(monthly.orderBy("reporting_month"), paths["macro_monthly_csv"])
    storage.write_table(panel.modelling_base(stored_panel.select(*PANEL_COLUMNS), monthly, year), paths["base"])
    return paths


def store_checked_lines(lines: DataFrame, path: str) -> tuple[str, str]:
    """Check and type tape lines in one pass; well-formed ones go to the panel, others to the quarantine.

    Both are tables of their own under ``path``, which earlier lines leave. ``lines`` has ``source_file``,
    ``record`` and, if known, ``line_number``. Returns the folders of the panel and of the quarantined
    lines; the latter keep their whole text and the ``reason``.
    """
    keep = [c for c in ("source_file", "line_number") if c in lines.columns]
    rows = panel.add_panel_columns(tape.checked_fields(lines, keep))
    passed = F.col("reason").isNull()
    storage.write_table(rows.select(*keep, *PANEL_COLUMNS, "reason", F.when(~passed, F.col("record")).alias("record"),
                                    F.when(passed, "panel").otherwise("quarantine").alias("table")), path, ["table"])
    # A table without rows has no folder of its own.
    for name in ("panel", "quarantine"):
        if not storage.path_exists(lines.sparkSession, f"{path}/table={name}"):
            storage.write_table(lines.sparkSession.read.parquet(path).limit(0).drop("table"), f"{path}/table={name}")
    return f"{path}/table=panel", f"{path}/table=quarantine"


def ingest_delivered_files(spark: SparkSession, tape_folder: str, series_folder: str, out_dir: str,
                           year: str = DEFAULT_MACRO_YEAR) -> DataFrame:
    """Ingest all tape files of a folder into the modelling base and log what became of their lines.

    Under ``out_dir`` it writes the checked ``lines`` (panel and quarantine), the monthly macro table, the
    modelling ``base`` and the ``log``; ingesting again replaces them all. The log has a row
    per file: its ``lines``, empty ones included, and how many went to the panel and the quarantine.
    """
    path = f"{out_dir}/lines"
    stored_panel, _ = store_checked_lines(tape.read_tape_files(spark, tape_folder), path)
    store_modelling_base(spark.read.parquet(stored_panel), macro.read_series_folder(spark, series_folder), out_dir, year)
    log = spark.read.parquet(path).groupBy("source_file").agg(
        F.count("*").alias("lines"), F.count_if(F.col("reason").isNull()).alias("panel_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined_lines"))
    storage.write_table(log, f"{out_dir}/log")
    return spark.read.parquet(f"{out_dir}/log")


# ---------------------------------------------------------------- reports

def prepare_modelling_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job into a fresh folder and return the stored base."""
    out = new_run_folder(spark, "prepare_modelling_base")
    paths = prepare_modelling_base_job(spark, tables.tape_lines(spark, data_dir),
                                       tables.macro_observations(spark, data_dir), out)
    return spark.read.parquet(paths["base"])


def tape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the tape as read (empty lines are not rows) and its declared width of 108 columns."""
    return tape.tape_profile(tables.tape_lines(spark, data_dir))


def tape_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the tape, those that the panel leaves out included: how often filled, numeric, and with what."""
    return tape.field_profile(tables.tape_lines(spark, data_dir))


def loan_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed loan-month panel: one row per non-empty tape line, repeats kept."""
    return inputs.loan_panel(spark, data_dir)


def macro_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """The macro series aligned on observation date, one value column per series id."""
    return macro.macro_align(tables.macro_observations(spark, data_dir))


def macro_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means of the five indicators, renamed for the loan panel."""
    return inputs.monthly_macro(spark, data_dir)


def macro_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reporting month: records and how many indicators the macro join left empty."""
    base = inputs.modelling_base(spark, data_dir)
    missing = sum((F.when(F.col(c).isNull(), 1).otherwise(0) for c in MACRO_COLUMNS), F.lit(0))
    return (base.groupBy("reporting_month")
            .agg(F.count(F.lit(1)).alias("loan_records"), F.max(missing).cast("int").alias("missing_indicators"))
            .withColumn("matched", F.col("missing_indicators") < 5))


def quarterly_macro_join(spark: SparkSession, data_dir: str, year: str = DEFAULT_MACRO_YEAR) -> DataFrame:
    """Base rows with the quarterly GDP growth of their reporting quarter (the macro year only).

    The quarterly table has at most four rows for one year, so it is broadcast.
    """
    base = inputs.modelling_base(spark, data_dir, year)
    quarterly = (macro.macro_quarterly(tables.macro_observations(spark, data_dir))
                 .filter(F.col("reporting_quarter").startswith(year)))
    keyed = base.withColumn("reporting_quarter", macro.quarter_key("reporting_date"))
    joined = keyed.join(F.broadcast(quarterly), "reporting_quarter", "left")
    return joined.select("loan_id", "monthly_reporting_period", "reporting_month", "reporting_quarter",
                         "gdp_growth")


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan-months delivered on more than one line, with line and version counts and their files."""
    return panel.duplicate_records(tables.tape_lines(spark, data_dir))


def delivery_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: lines, undated lines, lines older than the delivery's quarter, month range."""
    return panel.delivery_lateness(tables.tape_lines(spark, data_dir))


def latest_loan_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan's most recent record (latest month, then the line delivered last)."""
    return inputs.latest_snapshot(spark, data_dir)


def tape_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed tape lines with their first failing check; the other lines go on to a panel table."""
    _, quarantine = store_checked_lines(tables.tape_lines(spark, data_dir), new_run_folder(spark, "tape_validation"))
    return spark.read.parquet(quarantine).select("source_file", "line_number", "reason")


def panel_monthly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every delivery of the tape into a new stored panel and return the stored table.

    This is a backfill, so all pending deliveries are merged in one pass;
    the version rule makes that the same table as applying them one by one,
    which is what an incremental run does as each delivery lands.
    """
    table = new_run_folder(spark, "panel_upsert")
    return deliveries.apply_deliveries(spark, table, tables.tape_lines(spark, data_dir), one_by_one=False)


def delivery_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How published default rates were revised: each month's figures as known after every tape delivery."""
    path = f"{new_run_folder(spark, 'delivery_revisions')}/changes"
    storage.write_table(deliveries.delivery_changes(tables.tape_lines(spark, data_dir)), path)
    return deliveries.delivery_revisions(spark.read.parquet(path))


# ---------------------------------------------------------------- reference SQL (DuckDB)


TAPE_PROFILE_SQL = """
SELECT COUNT(*) AS row_count, CAST(108 AS INTEGER) AS column_count FROM loan_tape WHERE record <> ''
"""

LOAN_PANEL_SQL = f"WITH {PANEL_CTES} SELECT * FROM panel"

MACRO_MONTHLY_SQL = f"WITH {MACRO_CTES} SELECT * FROM macro_monthly ORDER BY reporting_month"

MACRO_ALIGN_SQL = f"""
WITH {MACRO_CTES},
s1 AS (SELECT date, value AS CPIAUCSL FROM macro_values WHERE series_id = 'CPIAUCSL'),
s2 AS (SELECT date, value AS CSUSHPISA FROM macro_values WHERE series_id = 'CSUSHPISA'),
s3 AS (SELECT date, value AS FEDFUNDS FROM macro_values WHERE series_id = 'FEDFUNDS'),
s4 AS (SELECT date, value AS MORTGAGE30US FROM macro_values WHERE series_id = 'MORTGAGE30US'),
s5 AS (SELECT date, value AS RGDPGR FROM macro_values WHERE series_id = 'RGDPGR'),
s6 AS (SELECT date, value AS UNRATE FROM macro_values WHERE series_id = 'UNRATE')
SELECT COALESCE(s1.date, s2.date, s3.date, s4.date, s5.date, s6.date) AS date,
       CSUSHPISA, CPIAUCSL, FEDFUNDS, MORTGAGE30US, RGDPGR, UNRATE
FROM s1
FULL OUTER JOIN s2 ON s2.date = s1.date
FULL OUTER JOIN s3 ON s3.date = COALESCE(s1.date, s2.date)
FULL OUTER JOIN s4 ON s4.date = COALESCE(s1.date, s2.date, s3.date)
FULL OUTER JOIN s5 ON s5.date = COALESCE(s1.date, s2.date, s3.date, s4.date)
FULL OUTER JOIN s6 ON s6.date = COALESCE(s1.date, s2.date, s3.date, s4.date, s5.date)
"""

PREPARE_MODELLING_BASE_SQL = f"WITH {BASE_CTES} SELECT * FROM base"

MACRO_GAP_REPORT_SQL = f"""
WITH {BASE_CTES}
SELECT reporting_month, COUNT(*) AS loan_records,
  CAST(MAX((house_price_index IS NULL)::INT + (mortgage_rate_30yr IS NULL)::INT + (unemployment_rate IS NULL)::INT
      + (cpi IS NULL)::INT + (fed_funds_rate IS NULL)::INT) AS INTEGER) AS missing_indicators,
  MAX((house_price_index IS NULL)::INT + (mortgage_rate_30yr IS NULL)::INT + (unemployment_rate IS NULL)::INT
      + (cpi IS NULL)::INT + (fed_funds_rate IS NULL)::INT) < 5 AS matched
FROM base GROUP BY reporting_month
"""

DUPLICATE_RECORD_REPORT_SQL = f"""
WITH {PANEL_CTES}
SELECT loan_id, monthly_reporting_period, COUNT(*) AS line_count, COUNT(DISTINCT record) AS distinct_records,
       list_sort(list_distinct(list(source_file))) AS source_files
FROM panel_lines
WHERE loan_id IS NOT NULL AND monthly_reporting_period IS NOT NULL
GROUP BY loan_id, monthly_reporting_period
HAVING COUNT(*) > 1
"""

DELIVERY_LATENESS_REPORT_SQL = f"""
WITH {PANEL_CTES}, d AS (
  SELECT source_file, reporting_date, reporting_month,
         regexp_extract(source_file, '([0-9]{{4}}Q[1-4]S?)', 1) AS tok
  FROM panel_lines
), counted AS (
SELECT source_file, COUNT(*) AS line_count,
  COUNT(*) FILTER (WHERE reporting_date IS NULL) AS undated_lines,
  COUNT(*) FILTER (WHERE reporting_date IS NOT NULL AND tok <> '' AND reporting_month <
      substr(tok, 1, 4) || '-' || lpad(CAST((CAST(substr(tok, 6, 1) AS INTEGER) - 1) * 3 + 1 AS VARCHAR), 2, '0'))
    AS late_lines,
  MIN(reporting_month) AS earliest_month, MAX(reporting_month) AS latest_month
FROM d GROUP BY source_file
)
SELECT source_file, COALESCE(line_count, 0) AS line_count, COALESCE(undated_lines, 0) AS undated_lines,
       COALESCE(late_lines, 0) AS late_lines, earliest_month, latest_month
FROM (SELECT DISTINCT source_file FROM loan_tape) LEFT JOIN counted USING (source_file)
"""

# The names of deliveries sort in the order of their arrival.
DELIVERY_RANK_EXPR = "regexp_extract(source_file, '([0-9]{4}Q[1-4]S?)', 1)"

PANEL_COLUMN_LIST = ", ".join(PANEL_COLUMNS)

LATEST_LOAN_SNAPSHOT_SQL = f"""
WITH {PANEL_CTES}, ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY loan_id ORDER BY reporting_date DESC, {DELIVERY_RANK_EXPR} DESC,
                                line_number DESC, source_file DESC) AS rn
  FROM panel_lines WHERE loan_id IS NOT NULL AND reporting_date IS NOT NULL
)
SELECT {PANEL_COLUMN_LIST} FROM ranked WHERE rn = 1
"""

PANEL_MONTHLY_UPSERT_SQL = f"""
WITH {PANEL_CTES}, ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY loan_id, reporting_month ORDER BY {DELIVERY_RANK_EXPR} DESC,
                                line_number DESC, source_file DESC) AS rn
  FROM panel_lines WHERE loan_id IS NOT NULL AND reporting_month IS NOT NULL
)
SELECT {PANEL_COLUMN_LIST} FROM ranked WHERE rn = 1
"""

TAPE_VALIDATION_QUARANTINE_SQL = """
WITH l AS (SELECT source_file, line_number, record, string_split(record, '|') AS f FROM loan_tape),
c AS (
  SELECT source_file, line_number,
    CASE WHEN record = '' THEN 'empty'
         WHEN len(f) <> 109 THEN 'field_count'
         WHEN NOT regexp_full_match(f[2], '[0-9]{12}') THEN 'bad_loan_id'
         WHEN NOT regexp_full_match(f[3], '(0[1-9]|1[0-2])[0-9]{4}') THEN 'bad_period'
         WHEN list_bool_or([f[i] <> '' AND NOT regexp_full_match(f[i], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                            FOR i IN [8, 9, 10, 12, 20, 21, 23]])
           OR list_bool_or([f[i] <> '' AND NOT regexp_full_match(f[i], '[+-]?[0-9]+')
                            FOR i IN [13, 16, 18, 22, 24]]) THEN 'bad_number'
         WHEN NOT (f[40] = '' OR f[40] = 'XX' OR regexp_full_match(f[40], '[0-9]+')) THEN 'bad_delinquency'
    END AS reason
  FROM l
)
SELECT source_file, line_number, reason FROM c WHERE reason IS NOT NULL
"""

QUARTERLY_MACRO_JOIN_SQL = f"""
WITH {BASE_CTES},
q AS (
  SELECT CAST(year(date) AS VARCHAR) || '-Q' || CAST(quarter(date) AS VARCHAR) AS reporting_quarter,
         AVG(value) AS gdp_growth
  FROM macro_values WHERE series_id = 'RGDPGR' GROUP BY 1
)
SELECT b.loan_id, b.monthly_reporting_period, b.reporting_month,
       CAST(year(b.reporting_date) AS VARCHAR) || '-Q' || CAST(quarter(b.reporting_date) AS VARCHAR)
         AS reporting_quarter,
       q.gdp_growth
FROM base b
LEFT JOIN q ON q.reporting_quarter = CAST(year(b.reporting_date) AS VARCHAR) || '-Q'
                                     || CAST(quarter(b.reporting_date) AS VARCHAR)
           AND q.reporting_quarter LIKE '2025%'
"""

TAPE_FIELD_PROFILE_SQL = """
WITH l AS (SELECT string_split(record, '|') AS f FROM loan_tape WHERE record <> ''),
texts AS (SELECT UNNEST(range(1, len(f))) AS position, UNNEST(f[2:]) AS text FROM l),
counts AS (SELECT position, text, COUNT(*) AS n, ROW_NUMBER() OVER (PARTITION BY position ORDER BY COUNT(*) DESC, text) AS place
           FROM texts WHERE text <> '' GROUP BY 1, 2),
filled AS (SELECT position, COUNT(*) AS distinct_values, MAX(text) FILTER (WHERE place = 1) AS top_value, MAX(n) AS top_count
           FROM counts GROUP BY 1)
SELECT CAST(t.position AS INTEGER) AS position, COUNT(*) AS lines, COUNT(*) FILTER (WHERE text <> '') AS filled_lines,
  COUNT(*) FILTER (WHERE regexp_full_match(text, '-?[0-9]+(\\.[0-9]+)?')) AS numeric_lines,
  COALESCE(ANY_VALUE(distinct_values), 0) AS distinct_values, ANY_VALUE(top_value) AS top_value,
  COALESCE(ANY_VALUE(top_count), 0) AS top_count
FROM texts t LEFT JOIN filled f ON f.position = t.position GROUP BY t.position
"""

# The stored panel after each delivery, built anew from all lines delivered until then.
DELIVERY_REVISIONS_SQL = f"""
WITH {PANEL_CTES}, lines AS (SELECT *, {DELIVERY_RANK_EXPR} AS token FROM panel_lines),
deliveries AS (SELECT token AS delivery, LAG(token) OVER (ORDER BY token) AS previous FROM (SELECT DISTINCT token FROM lines)),
stored AS (
  SELECT delivery, loan_id, reporting_month, current_loan_delinquency AS late, is_seriously_delinquent AS bad
  FROM (SELECT d.delivery, l.*, ROW_NUMBER() OVER (PARTITION BY d.delivery, loan_id, reporting_month
                                                   ORDER BY token DESC, line_number DESC, source_file DESC) AS version
        FROM deliveries d JOIN lines l ON l.token <= d.delivery
        WHERE loan_id IS NOT NULL AND reporting_month IS NOT NULL)
  WHERE version = 1
)
SELECT s.delivery, s.reporting_month, COUNT(*) AS loans, CAST(SUM(s.bad) AS BIGINT) AS defaults, SUM(s.bad) / COUNT(*) AS default_rate,
  COUNT(*) FILTER (WHERE o.loan_id IS NULL) AS added_loans,
  COUNT(*) FILTER (WHERE o.loan_id IS NOT NULL AND o.late IS DISTINCT FROM s.late) AS restated_loans
FROM stored s JOIN deliveries d ON d.delivery = s.delivery
LEFT JOIN stored o ON o.delivery = d.previous AND o.loan_id = s.loan_id AND o.reporting_month = s.reporting_month
GROUP BY 1, 2
"""
