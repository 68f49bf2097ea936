"""Delinquency migration: transitions between a loan's consecutive records.

A loan's dated records are ordered by reporting_date, then risk_state text
(and then any extra attributes asked for); each record is paired with the next
one. Records of one loan that share date and state (repeats and restatements)
are indistinguishable in a transition, so the work is done on *runs*: one row
per (loan, date, state[, extras]) with its record count n. A run contributes
n - 1 transitions to itself and one transition to the next run. The window
that finds the next run therefore sees at most (months x states x extras) rows
per loan, however many lines a single loan id (or the NULL id) carries, and
every count below is a plain sum over runs with map-side partial aggregation.

Multi-step projections use the 5 x 5 matrix over the fixed state list. It is
gathered into a single array value by one aggregate (25 entries at most) and
raised to powers with SQL higher-order functions, so the projection runs as
one JVM expression without a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.config import DEFAULT_STATE, DELINQUENT_STATES, RISK_STATES
from loanrisk.operators.portfolio import vintage_year

_N = len(RISK_STATES)


# --------------------------------------------------------------------------- runs

def transition_runs(panel: DataFrame, extras: list[str] | None = None) -> DataFrame:
    """One row per run of a loan's dated records, with its successor run.

    Columns: loan_id, reporting_date, reporting_month, risk_state, extras..., n,
    next_date, next_month, next_state.
    """
    extras = extras or []
    runs = (panel.filter(F.col("reporting_date").isNotNull())
            .groupBy("loan_id", "reporting_date", "reporting_month", "risk_state", *extras)
            .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("loan_id").orderBy("reporting_date", "risk_state", *extras)
    return (runs.withColumn("next_date", F.lead("reporting_date").over(w))
                .withColumn("next_month", F.lead("reporting_month").over(w))
                .withColumn("next_state", F.lead("risk_state").over(w)))


def weighted_transitions(panel: DataFrame, extras: list[str] | None = None) -> DataFrame:
    """Transitions in compressed form: identical transitions of a run share a row with a weight.

    Each run yields up to two rows from one pass: n - 1 transitions to itself
    and one to the next run. Columns: loan_id, from_date, to_date, from_month,
    to_month, from_state, to_state, extras (of the from record)..., weight.
    """
    extras = extras or []
    runs = transition_runs(panel, extras)
    within = F.struct(F.col("reporting_date").alias("to_date"), F.col("reporting_month").alias("to_month"),
                      F.col("risk_state").alias("to_state"), (F.col("n") - 1).alias("weight"))
    onward = F.struct(F.col("next_date").alias("to_date"), F.col("next_month").alias("to_month"),
                      F.col("next_state").alias("to_state"),
                      F.when(F.col("next_state").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long")
                      .alias("weight"))
    pairs = runs.select("loan_id", "reporting_date", "reporting_month", "risk_state", *extras,
                        F.explode(F.array(within, onward)).alias("p"))
    return (pairs.filter(F.col("p.weight") > 0)
            .select("loan_id", F.col("reporting_date").alias("from_date"), F.col("p.to_date").alias("to_date"),
                    F.col("reporting_month").alias("from_month"), F.col("p.to_month").alias("to_month"),
                    F.col("risk_state").alias("from_state"), F.col("p.to_state").alias("to_state"),
                    *extras, F.col("p.weight").alias("weight")))


def expand_weights(df: DataFrame, weight: str = "weight", chunk: int = 100_000, unit: str | None = None) -> DataFrame:
    """One output row per unit of weight; ``unit`` names a column that numbers the copies of a row.

    Light rows explode in place. Rows heavier than ``chunk`` are first cut into
    chunks that are spread over partitions, so one hot run never makes a single
    task emit its whole expansion.
    """
    keys = [c for c in df.columns if c != weight]
    light = df.filter(F.col(weight) <= chunk)
    heavy = (df.filter(F.col(weight) > chunk)
             .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.ceil(F.col(weight) / chunk).cast("long") - 1)))
             .withColumn(weight, F.least(F.lit(chunk).cast("long"), F.col(weight) - F.col("_chunk") * chunk))
             .repartition(*keys[:1], "_chunk")
             .drop("_chunk"))
    both = light.unionByName(heavy)
    units = F.explode(F.sequence(F.lit(1), F.col(weight).cast("long")))
    return both.withColumn(unit or "_unit", units).select(*keys, *([unit] if unit else []))


def loan_transitions(panel: DataFrame) -> DataFrame:
    """Every observed transition, one row per pair of consecutive records."""
    return transitions_from_pairs(weighted_transitions(panel))


def transitions_from_pairs(pairs: DataFrame, unit: str | None = None) -> DataFrame:
    """Expand weighted pairs (``weighted_transitions``) to one row per transition."""
    columns = ["loan_id", "from_month", "to_month", "from_state", "to_state", "weight"]
    return expand_weights(pairs.select(*columns), unit=unit)


# ------------------------------------------------------------------ aggregates

def transition_matrix(panel: DataFrame) -> DataFrame:
    """Transition counts and probabilities per (from_state, to_state) pooled over months.

    Pairs never seen are absent. from_state_total is a window sum over the
    aggregated pairs (at most 25 rows), which replaces the self-join.
    """
    return matrix_from_pairs(weighted_transitions(panel))


def matrix_from_pairs(pairs: DataFrame) -> DataFrame:
    """Pooled transition counts and probabilities from weighted pairs."""
    counts = pairs.groupBy("from_state", "to_state").agg(F.sum("weight").alias("transition_count"))
    total = F.sum("transition_count").over(Window.partitionBy("from_state"))
    return (counts.withColumn("from_state_total", total)
            .withColumn("transition_probability", F.col("transition_count") / F.col("from_state_total"))
            .select("from_state", "to_state", "transition_count", "from_state_total", "transition_probability"))


def transition_matrix_wide(matrix: DataFrame) -> DataFrame:
    """Probabilities pivoted to one column per to-state; unseen cells stay NULL."""
    return (matrix.groupBy("from_state").pivot("to_state", RISK_STATES)
            .agg(F.first("transition_probability")).orderBy("from_state"))


def monthly_roll_rates(panel: DataFrame) -> DataFrame:
    """Transition counts and probabilities per starting month."""
    counts = (weighted_transitions(panel).groupBy("from_month", "from_state", "to_state")
              .agg(F.sum("weight").alias("transition_count")))
    total = F.sum("transition_count").over(Window.partitionBy("from_month", "from_state"))
    return counts.withColumn("transition_probability", F.col("transition_count") / total)


def vintage_roll_rates(panel: DataFrame) -> DataFrame:
    """Transition counts and probabilities per origination year of the loan.

    A loan's vintage is the least valid origination year of all its records, dated or not; NULL without one.
    """
    vintages = panel.groupBy(F.col("loan_id").alias("_loan")).agg(F.min(vintage_year()).alias("vintage_year"))
    pairs = (weighted_transitions(panel).groupBy("loan_id", "from_state", "to_state").agg(F.sum("weight").alias("weight"))
             .join(vintages, F.col("loan_id").eqNullSafe(F.col("_loan"))))
    counts = pairs.groupBy("vintage_year", "from_state", "to_state").agg(F.sum("weight").alias("transition_count"))
    total = F.sum("transition_count").over(Window.partitionBy("vintage_year", "from_state"))
    return counts.withColumn("from_state_total", total).withColumn(
        "transition_probability", F.col("transition_count") / F.col("from_state_total"))


def cure_rates_by_score_band(panel: DataFrame) -> DataFrame:
    """Share of delinquent records whose next record is Current, by state and score band."""
    pairs = weighted_transitions(panel, extras=["credit_score_band"])
    delinquent = pairs.filter(F.col("from_state").isin("30 DPD", "60 DPD", "90+ DPD"))
    return (delinquent.groupBy("from_state", "credit_score_band")
            .agg(F.sum("weight").alias("delinquent_transitions"),
                 F.sum(F.when(F.col("to_state") == "Current", F.col("weight")).otherwise(0)).alias("cures"))
            .withColumn("cure_rate", F.col("cures") / F.col("delinquent_transitions")))


def reporting_gaps(panel: DataFrame) -> DataFrame:
    """Transitions whose records are more than one calendar month apart."""
    pairs = weighted_transitions(panel)
    gap = F.months_between("to_date", "from_date").cast("int")
    return (pairs.filter(gap > 1)
            .select("loan_id", "from_month", "to_month", (gap - 1).alias("missing_months"), "weight")
            .transform(expand_weights))


# -------------------------------------------------------------- matrix powers

def _state_index(c: Column) -> Column:
    return F.array_position(F.array(*[F.lit(s) for s in RISK_STATES]), c).cast("int") - 1


def _matmul(a: str, b: str) -> str:
    return (f"transform(sequence(0, {_N - 1}), r -> transform(sequence(0, {_N - 1}), c -> "
            f"aggregate(sequence(0, {_N - 1}), 0D, (s, m) -> s + {a}[r][m] * {b}[m][c])))")


def _vecmul(v: str, a: str) -> str:
    return (f"transform(sequence(0, {_N - 1}), c -> "
            f"aggregate(sequence(0, {_N - 1}), 0D, (s, m) -> s + {v}[m] * {a}[m][c]))")


def _identity() -> str:
    return (f"transform(sequence(0, {_N - 1}), r -> transform(sequence(0, {_N - 1}), "
            f"c -> IF(r = c, 1D, 0D)))")


def matrix_entries(matrix: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Long entries (kind 'P', i, j, value) of the transition matrix for ``projection_inputs``."""
    return matrix.select(*by, F.lit("P").alias("kind"), _state_index(F.col("from_state")).alias("i"),
                         _state_index(F.col("to_state")).alias("j"),
                         F.col("transition_probability").cast("double").alias("value"))


def vector_entries(shares: DataFrame, state: str = "risk_state", value: str = "n") -> DataFrame:
    """Long entries (kind 'v', 0, j, value) of a row vector over the states."""
    return shares.select(F.lit("v").alias("kind"), F.lit(0).alias("i"),
                         _state_index(F.col(state)).alias("j"), F.col(value).cast("double").alias("value"))


def projection_inputs(entries: DataFrame, absorbing: str | None = None, normalize: bool = False,
                      by: tuple[str, ...] = ()) -> DataFrame:
    """One row, or one per value of ``by``, with ``P`` (dense 5 x 5, unseen pairs 0) and ``v`` (dense vector).

    A state that is never left keeps its whole mass (P[a][a] = 1). With
    ``absorbing``, that state's row is replaced by staying put. With
    ``normalize`` the vector is scaled to sum to one.
    """
    gathered = entries.groupBy(*by).agg(
        F.collect_list(F.when(F.col("kind") == "P", F.struct("i", "j", "value"))).alias("pe"),
        F.collect_list(F.when(F.col("kind") == "v", F.struct("j", "value"))).alias("ve"))
    dense = (f"transform(sequence(0, {_N - 1}), r -> transform(sequence(0, {_N - 1}), c -> "
             f"coalesce(aggregate(filter(pe, x -> x.i = r AND x.j = c), CAST(NULL AS DOUBLE), "
             f"(acc, x) -> coalesce(acc, 0D) + x.value), 0D)))")
    fill = (f"transform(raw, (row, r) -> IF(aggregate(row, 0D, (s, x) -> s + x) = 0D, "
            f"transform(sequence(0, {_N - 1}), c -> IF(c = r, 1D, 0D)), row))")
    out = gathered.select(*by, F.expr(dense).alias("raw"), "ve").select(*by, F.expr(fill).alias("P"), "ve")
    if absorbing is not None:
        k = RISK_STATES.index(absorbing)
        out = out.withColumn("P", F.expr(
            f"transform(P, (row, r) -> IF(r = {k}, transform(sequence(0, {_N - 1}), c -> IF(c = r, 1D, 0D)), row))"))
    vector = (f"transform(sequence(0, {_N - 1}), c -> coalesce(aggregate(filter(ve, x -> x.j = c), "
              f"CAST(NULL AS DOUBLE), (acc, x) -> coalesce(acc, 0D) + x.value), 0D))")
    out = out.select(*by, "P", F.expr(vector).alias("v"))
    if normalize:
        out = out.withColumn("v", F.expr("transform(v, x -> x / aggregate(v, 0D, (s, y) -> s + y))"))
    return out


def with_powers(inputs: DataFrame, steps: int) -> DataFrame:
    """Adds ``powers``: P^0 .. P^steps as an array of matrices."""
    expr = (f"aggregate(sequence(1, {steps}), array({_identity()}), "
            f"(acc, k) -> concat(acc, array({_matmul('element_at(acc, -1)', 'P')})))")
    return inputs.withColumn("powers", F.expr(expr))


def _state_name(i: Column) -> Column:
    return F.element_at(F.array(*[F.lit(s) for s in RISK_STATES]), i + 1)


def power_entries(inputs: DataFrame, steps: int, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows (step, from_state, to_state, probability) of P^1 .. P^steps, zeros included."""
    powered = with_powers(inputs, steps)
    by_step = powered.select(*by, F.posexplode("powers").alias("step", "mat")).filter(F.col("step") >= 1)
    by_row = by_step.select(*by, "step", F.posexplode("mat").alias("r", "row"))
    cells = by_row.select(*by, "step", "r", F.posexplode("row").alias("c", "probability"))
    return cells.select(*by, F.col("step").cast("int").alias("step"), _state_name(F.col("r")).alias("from_state"),
                        _state_name(F.col("c")).alias("to_state"), "probability")


def projected_vectors(inputs: DataFrame, steps: int) -> DataFrame:
    """Rows (step, risk_state, value) of v P^k for k = 0..steps."""
    powered = with_powers(inputs, steps)
    vecs = powered.select(F.posexplode("powers").alias("step", "mat"), "v")
    vecs = vecs.select("step", F.expr(_vecmul("v", "mat")).alias("x"))
    cells = vecs.select("step", F.posexplode("x").alias("c", "value"))
    return cells.select(F.col("step").cast("int").alias("step"), _state_name(F.col("c")).alias("risk_state"),
                        "value")


def multi_step_migration(matrix: DataFrame, steps: int = 12) -> DataFrame:
    """Transition probabilities over 1..steps months (entries of P^k)."""
    return power_entries(projection_inputs(matrix_entries(matrix)), steps)


def lifetime_default_curve(matrix: DataFrame, months: int = 36, default_state: str = DEFAULT_STATE,
                           by: tuple[str, ...] = ()) -> DataFrame:
    """Probability of having reached the default state within k months, per start state.

    ``by`` names columns that tell several matrices apart; each gets a curve of its own.
    """
    inputs = projection_inputs(matrix_entries(matrix, by), absorbing=default_state, by=by)
    cells = power_entries(inputs, months, by)
    return (cells.filter((F.col("to_state") == default_state) & (F.col("from_state") != default_state))
            .select(*by, F.col("from_state").alias("start_state"), F.col("step").alias("months"),
                    F.col("probability").alias("cumulative_default_probability")))


def default_forecast_backtest(panel: DataFrame, records: DataFrame, start_month: str, months: int = 6) -> DataFrame:
    """Default rates forecast from ``start_month`` beside those that the month's loans then had.

    The forecast knows only transitions of ``panel`` that ended by then. ``records`` (one per loan and month)
    tell which loans were in a state in that month, and when each first reached the default state
    within the next ``months``. Loans that leave before count as not defaulted.
    """
    known = weighted_transitions(panel).where(F.col("to_month") <= start_month)
    forecast = lifetime_default_curve(matrix_from_pairs(known), months)
    start = F.to_date(F.lit(f"{start_month}-01"))
    later = F.months_between(F.to_date(F.concat("reporting_month", F.lit("-01"))), start).cast("int")
    followed = records.withColumn("_later", later).where(F.col("_later").between(0, months))
    loans = followed.groupBy("loan_id").agg(
        F.max(F.when(F.col("_later") == 0, F.col("risk_state"))).alias("start_state"),
        F.min(F.when((F.col("_later") > 0) & (F.col("risk_state") == DEFAULT_STATE), F.col("_later"))).alias("_defaulted"))
    # A row per state and month of default: few, whatever the book's size.
    outcomes = loans.groupBy("start_state", "_defaulted").agg(F.count("*").alias("_loans"))
    defaulted = F.when(F.col("_defaulted") <= F.col("months"), F.col("_loans")).otherwise(0)
    return (forecast.join(F.broadcast(outcomes), "start_state", "left")
            .groupBy("start_state", "months", F.col("cumulative_default_probability").alias("forecast_rate"))
            .agg(F.coalesce(F.sum("_loans"), F.lit(0)).alias("loans"), F.coalesce(F.sum(defaulted), F.lit(0)).alias("observed_defaults"))
            .select("start_state", "months", "loans", "observed_defaults",
                    F.try_divide("observed_defaults", "loans").alias("observed_rate"), "forecast_rate"))


def state_counts(panel: DataFrame, month: Column) -> DataFrame:
    """Records per risk state among the panel rows of one month."""
    rows = panel.filter(F.col("reporting_month") == month)
    return rows.groupBy("risk_state").agg(F.count(F.lit(1)).alias("n"))


def state_distribution_forecast(panel: DataFrame, matrix: DataFrame, steps: int = 12) -> DataFrame:
    """The latest month's state mix projected forward month by month.

    The latest month is a scalar subquery, so it is found by its own small
    aggregate and used as a literal filter.
    """
    latest = panel.select(F.max("reporting_month")).scalar()
    counts = state_counts(panel, latest)
    inputs = projection_inputs(matrix_entries(matrix).unionByName(vector_entries(counts, value="n")),
                               normalize=True)
    return projected_vectors(inputs, steps).withColumnRenamed("value", "share")


def new_loan_migration(matrix: DataFrame, new_loans: DataFrame, steps: int = 12) -> DataFrame:
    """Expected counts per state of new loans, all starting Current, over ``steps`` months.

    ``new_loans`` is a one-row frame with the start count in column ``loans``.
    """
    start = new_loans.select(F.lit("Current").alias("risk_state"), F.col("loans").alias("n"))
    inputs = projection_inputs(matrix_entries(matrix).unionByName(vector_entries(start, value="n")))
    return projected_vectors(inputs, steps).withColumnRenamed("value", "expected_loans")


def delinquency_episodes(records: DataFrame) -> DataFrame:
    """One row per episode of delinquency: when it began, how far it went, how long it took, and how it ended.

    ``records`` has one row per loan and month. An episode is all that a loan is behind between two 'Current'
    records; unknown states and skipped months don't end it. One without a later 'Current' record is 'open' while
    the loan still reports in the last month of all records, else 'left'.
    """
    loan = Window.partitionBy("loan_id")
    before = loan.orderBy("reporting_month").rowsBetween(Window.unboundedPreceding, -1)
    current = F.col("risk_state") == "Current"
    behind = F.col("risk_state").isin(DELINQUENT_STATES)
    # The record that cures an episode carries the episode's number, the records after it the next one.
    numbered = records.select("*", F.count_if(current).over(before).alias("_episode"),
                              F.max("reporting_month").over(loan).alias("_last_report"))
    severity = F.array_position(F.array(*map(F.lit, DELINQUENT_STATES)), F.col("risk_state"))
    episodes = numbered.groupBy("loan_id", "_episode").agg(
        F.min(F.when(behind, F.col("reporting_month"))).alias("first_month"),
        F.max(F.when(behind, F.col("reporting_month"))).alias("last_month"),
        F.count_if(behind).alias("delinquent_records"), F.max(severity).alias("_worst"),
        F.max(F.when(current, F.col("reporting_month"))).alias("cured_month"), F.max("_last_report").alias("_last_report"))
    last_month = records.select(F.max("reporting_month")).scalar()
    outcome = F.when(F.col("cured_month").isNotNull(), "cured").when(F.col("_last_report") == last_month, "open").otherwise("left")
    return episodes.where("delinquent_records > 0").select(
        "loan_id", "first_month", "last_month", "delinquent_records",
        F.element_at(F.array(*map(F.lit, DELINQUENT_STATES)), F.col("_worst").cast("int")).alias("worst_state"), "cured_month",
        outcome.alias("outcome"))
