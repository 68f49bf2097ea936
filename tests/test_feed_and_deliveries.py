"""Origination payload parsing and quarantine, and the order-free delivery upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loanrisk.operators import deliveries
from loanrisk.session import new_run_folder
from loanrisk.sources import feed

# Payloads below are made up for the test; they mimic messages of the origination feed.
GOOD = ('{"loan_id":"100000000001","event_time":"2025-11-01 04:19:25","channel":"C","property_state":" ca",'
        '"original_upb":263000,"current_actual_upb":263000.5,"original_ltv":87,"borrower_credit_score":768,'
        '"loan_age":0,"dti":null}')
PAYLOADS = [
    (1, GOOD, None),
    (2, '{"loan_id":"100000000002","event_time":"2025-11-01 04:19:25","borrower_credit_score":"720"}', "bad_type"),
    (3, '{"loan_id":"100000000003","event_time":"2025-11', "not_json"),
    (4, '{"event_time":"2025-11-01 04:19:25"}', "no_loan_id"),
    (5, '{"loan_id":"","event_time":"2025-11-01 04:19:25"}', "no_loan_id"),
    (6, '{"loan_id":"100000000006","event_time":"11/01/2025 04:19:25"}', "bad_event_time"),
    (7, '{"loan_id":123,"event_time":"2025-11-01 04:19:25"}', "bad_type"),
    (8, '[1,2]', "not_json"),
    (9, '{"loan_id":"100000000009","event_time":"2025-11-01 04:19:25","loan_age":1.5}', "bad_type"),
]


def _feed(spark):
    rows = [(o, "f.json", dt.datetime(2025, 11, 1, 5), p) for o, p, _ in PAYLOADS]
    return spark.createDataFrame(rows, feed.FEED_SCHEMA)


def test_parse_follows_declared_types(spark):
    parsed = {r.feed_offset: r for r in feed.parse_events(_feed(spark)).collect()}
    a = parsed[1]
    assert a.loan_id == "100000000001" and a.property_state == " ca" and a.original_upb == 263000.0
    assert a.current_actual_upb == 263000.5 and a.borrower_credit_score == 768 and a.dti is None
    assert a.event_timestamp == dt.datetime(2025, 11, 1, 4, 19, 25) and a.reporting_month == "2025-11"
    assert parsed[2].borrower_credit_score is None and parsed[2].loan_id == "100000000002"
    assert parsed[3].loan_id is None and parsed[3].event_time is None
    assert parsed[6].event_timestamp is None and parsed[7].loan_id is None and parsed[9].loan_age is None


def test_quarantine_reasons_in_order(spark):
    got = {r.feed_offset: r.reason for r in feed.quarantine_events(_feed(spark)).collect()}
    assert got == {o: reason for o, _, reason in PAYLOADS if reason is not None}


def _line(loan: str, period: str, delinquency: str) -> str:
    cells = [""] * 109
    cells[1], cells[2], cells[39] = loan, period, delinquency
    return "|".join(cells)


def _tape(spark):
    rows = [
        ("loan_perf_2025Q1_000.psv", 1, _line("000000000001", "012025", "00")),
        ("loan_perf_2025Q1_000.psv", 2, _line("000000000001", "022025", "00")),
        ("loan_perf_2025Q1_000.psv", 3, _line("", "022025", "00")),  # no loan id: quarantined
        ("loan_perf_2025Q2_000.psv", 1, _line("000000000001", "022025", "01")),  # restated
        ("loan_perf_2025Q2_000.psv", 2, _line("000000000002", "042025", "00")),
        ("loan_perf_2025Q2_000.psv", 3, _line("000000000002", "042025", "03")),  # later line wins
        ("loan_perf_2025Q4S_000.psv", 1, _line("000000000002", "042025", "02")),  # supplement wins
        ("loan_perf_2025Q4_000.psv", 1, _line("000000000002", "042025", "05")),
    ]
    return spark.createDataFrame(rows, "source_file string, line_number bigint, record string")


def _as_set(df):
    return {(r.loan_id, r.reporting_month, r.current_loan_delinquency) for r in df.collect()}


def test_upsert_is_order_free_and_idempotent(spark):
    lines = _tape(spark)
    expected = {("000000000001", "2025-01", 0), ("000000000001", "2025-02", 1), ("000000000002", "2025-04", 2)}
    one = new_run_folder(spark, "upsert-test")
    assert _as_set(deliveries.apply_deliveries(spark, one, lines)) == expected
    every = new_run_folder(spark, "upsert-test")
    assert _as_set(deliveries.apply_deliveries(spark, every, lines, one_by_one=False)) == expected
    again = deliveries.apply_deliveries(spark, one, lines, deliveries=["2025Q4S"], reapply=True)
    assert _as_set(again) == expected
    older = deliveries.apply_deliveries(spark, one, lines, deliveries=["2025Q1"], reapply=True)
    assert _as_set(older) == expected
    applied = [r.delivery for r in deliveries.applied_log(spark, one).orderBy("step").collect()]
    assert applied[:4] == ["2025Q1", "2025Q2", "2025Q4", "2025Q4S"]
    quarantine = deliveries.quarantined_lines(spark, one).filter(F.col("line_number") == 3).collect()
    assert [r.source_file for r in quarantine] == ["loan_perf_2025Q1_000.psv"]  # once, though applied twice


def test_next_year_follows_the_supplement(spark):
    newer = spark.createDataFrame([("loan_perf_2026Q1_000.psv", 1, _line("000000000002", "042025", "00"))],
                                  "source_file string, line_number bigint, record string")
    table = new_run_folder(spark, "upsert-test")
    panel = deliveries.apply_deliveries(spark, table, _tape(spark).union(newer), one_by_one=False)
    assert ("000000000002", "2025-04", 0) in _as_set(panel)
