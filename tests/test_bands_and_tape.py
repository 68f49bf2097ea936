"""Band ladders at their edges, tape typing, validation reasons and the text-file reader."""

from __future__ import annotations

import math
import os
import tempfile

from loanrisk.functions import bands, credit
from loanrisk.operators.panel import loan_panel
from loanrisk.sources import tape


def _ladder(spark, fn, values, kind="double"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_credit_score_band_edges(spark):
    values = [-1, 0, 619, 620, 679, 680, 719, 720, 759, 760, 9999, None]
    assert _ladder(spark, bands.credit_score_band, values, "int") == [
        "Missing", "Poor", "Poor", "Fair", "Fair", "Good", "Good", "Very Good", "Very Good", "Excellent",
        "Excellent", "Missing"]


def test_ltv_band_edges_include_upper_edge(spark):
    values = [60.0, 60.5, 80.0, 80.5, 90.0, 90.5, 97.0, 97.5, None, math.nan]
    assert _ladder(spark, bands.ltv_band, values) == [
        "<=60", "61-80", "61-80", "81-90", "81-90", "91-97", "91-97", ">97", "Missing", ">97"]


def test_dti_age_upb_and_state_edges(spark):
    assert _ladder(spark, bands.dti_band, [20.0, 20.5, 35.0, 35.5, 45.0, 45.5, None]) == [
        "<=20", "21-35", "21-35", "36-45", "36-45", "46+", "Missing"]
    assert _ladder(spark, bands.loan_age_band, [-1, 12, 13, 36, 37, 60, 61, None], "int") == [
        "0-12 months", "0-12 months", "13-36 months", "13-36 months", "37-60 months", "37-60 months",
        "60+ months", "Missing"]
    assert _ladder(spark, bands.upb_band, [0.0, 99999.99, 100000.0, 249999.99, 250000.0, 499999.99, 500000.0,
                                           None]) == [
        "<100K", "<100K", "100K-249K", "100K-249K", "250K-499K", "250K-499K", "500K+", "Missing"]
    assert _ladder(spark, bands.risk_state, [-1, 0, 1, 2, 3, 12, None], "int") == [
        "90+ DPD", "Current", "30 DPD", "60 DPD", "90+ DPD", "90+ DPD", "Missing"]
    assert _ladder(spark, bands.serious_delinquency, [-1, 0, 2, 3, None], "int") == [0, 0, 0, 1, 0]


def test_pd_band_and_lgd_edges(spark):
    assert _ladder(spark, credit.pd_band, [0.0099, 0.01, 0.03, 0.07, 0.15, None, math.nan]) == [
        "A: <1%", "B: 1%-3%", "C: 3%-7%", "D: 7%-15%", "E: 15%+", "E: 15%+", "E: 15%+"]
    assert _ladder(spark, credit.loss_given_default, [60.0, 80.0, 90.0, 97.0, 97.5, None]) == [
        0.20, 0.30, 0.40, 0.50, 0.60, 0.35]


def test_reporting_period_parsing(spark):
    df = spark.createDataFrame([("012025",), ("122025",), ("132025",), ("12025",), ("2025-07",), (None,)], "p string")
    out = [r[0] for r in df.select(bands.month_key(bands.reporting_date("p"))).collect()]
    assert out == ["2025-01", "2025-12", None, None, None, None]


def _line(fields: dict[int, str], width: int = 109) -> str:
    cells = [""] * width
    for pos, text in fields.items():
        cells[pos] = text
    return "|".join(cells)


def test_typed_panel_from_made_up_lines(spark):
    good = _line({1: "000000000001", 2: "012025", 7: "N/A", 9: "184000.00", 11: "", 15: "7", 19: "80",
                  23: "9999", 30: " ca", 39: "XX"})
    short = "|000000000002|022025|R"
    lines = spark.createDataFrame([("f", 1, good), ("f", 2, short), ("f", 3, "")],
                                  "source_file string, line_number bigint, record string")
    rows = {r["loan_id"]: r for r in loan_panel(lines).collect()}
    assert len(rows) == 2  # the empty line is not a row
    a = rows["000000000001"]
    assert a["current_interest_rate"] is None and a["original_upb"] == 184000.0
    assert a["current_actual_upb"] is None and a["upb_band"] == "Missing"
    assert a["current_loan_delinquency"] is None and a["risk_state"] == "Missing"
    assert a["is_seriously_delinquent"] == 0 and a["credit_score_band"] == "Excellent"
    assert a["property_state"] == " ca" and a["reporting_month"] == "2025-01"
    b = rows["000000000002"]
    assert b["channel"] == "R" and b["original_upb"] is None and b["reporting_month"] == "2025-02"


def test_fields_after_the_last_used_one_stay_unsplit(spark):
    lines = spark.createDataFrame([("|a||c|d||",), ("|a",), ("|a||",)], "record string")
    found = [r[0] for r in lines.select(tape.split_record("record", last=2)).collect()]
    assert found == [["", "a", "", "c|d||"], ["", "a"], ["", "a", "", ""]]


def test_validation_reasons_in_order(spark):
    ok = _line({1: "000000000001", 2: "012025", 7: "5.", 12: "360", 39: "00"})
    cases = [
        ("", "empty"),
        ("|000000000001|012025", "field_count"),
        (_line({1: "00000000001", 2: "012025"}), "bad_loan_id"),
        (_line({1: "000000000001", 2: "132025"}), "bad_period"),
        (_line({1: "000000000001", 2: "012025", 8: "N/A"}), "bad_number"),
        (_line({1: "000000000001", 2: "012025", 21: "1.5"}), "bad_number"),
        (_line({1: "000000000001", 2: "012025", 39: "X1"}), "bad_delinquency"),
        (ok, None),
        (_line({1: "000000000001", 2: "012025", 39: "XX"}), None),
    ]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "i int, record string")
    got = {r["i"]: r["reason"] for r in tape.checked_fields(df, keep=["i"]).collect()}
    assert [got[i] for i in range(len(cases))] == [reason for _, reason in cases]


def test_tape_files_are_read_line_by_line(spark):
    folder = tempfile.mkdtemp(prefix="tape-files-")
    lines = [_line({1: "000000000001", 4: 'Quote "Bank', 39: "01"}), "", _line({1: "2"}) + "|more|", 'short "|line\r', ""]
    for name, text in {"loan perf_2025Q1_000.psv": "\n".join(lines) + "\n", "blank.psv": "\n\n", "none.psv": ""}.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    found = {(r.source_file, r.record) for r in tape.read_tape_files(spark, folder).collect()}
    assert found == {("loan perf_2025Q1_000.psv", line) for line in lines} | {("blank.psv", "")}
    assert tape.read_tape_files(spark, folder).count() == 7
    profile = tape.tape_profile(spark.createDataFrame([(x,) for x in lines], "record string")).first()
    assert profile["row_count"] == 3 and profile["column_count"] == 108


def test_delivery_tokens(spark):
    df = spark.createDataFrame([("loan_perf_2025Q1_000.psv",), ("loan_perf_2025Q4S_001.psv",),
                                ("loan_perf_2026Q1_000.psv",), ("other.psv",)],
                               "source_file string")
    out = df.select(tape.delivery_token("source_file"), tape.delivery_rank("source_file"),
                    tape.delivery_start_month("source_file")).collect()
    assert [tuple(r) for r in out] == [("2025Q1", 202510, "2025-01"), ("2025Q4S", 202541, "2025-10"),
                                       ("2026Q1", 202610, "2026-01"), ("", 0, None)]
