"""Ingest of delivered files: every line is accounted for, and a second run changes nothing."""

from __future__ import annotations

import os
import tempfile

from loanrisk.config import PANEL_COLUMNS
from loanrisk.plans import prepare


def _line(loan: str, period: str, more: str = "", **fields: str) -> str:
    values = [""] * 109
    values[1], values[2], values[39] = loan, period, fields.get("delinquency", "00")
    return "|".join(values) + more


# Made-up deliveries with short, long, quoted, empty and repeated lines.
TAPE = {
    "loan_perf_2025Q1_000.psv": [_line("000000000001", "012025"), _line("000000000001", "012025"), 'a "quoted|line',
                                 _line("000000000002", "022025", more="|one more field"), ""],
    "loan_perf_2025Q2_000.psv": ["", ""],
}
SERIES = {"UNRATE": ["2025-01-01,4.0", "2025-01-01,4.0", "2025-02-01,."], "FEDFUNDS": ["2025-01-01,5.0", "2025-01-15,6.0", "2025-02-01,"]}


def _delivered() -> tuple[str, str, str]:
    folder = tempfile.mkdtemp(prefix="ingest-")
    for kind, files in (("tape", TAPE), ("series", {f"{k}.csv": [f"observation_date,{k}", *v] for k, v in SERIES.items()})):
        os.mkdir(f"{folder}/{kind}")
        for name, lines in files.items():
            with open(f"{folder}/{kind}/{name}", "w", encoding="utf-8") as out:
                out.write("".join(line + "\n" for line in lines))
    return f"{folder}/tape", f"{folder}/series", f"{folder}/out"


def _rows(spark, path):
    return sorted(map(str, spark.read.parquet(path).collect()))


def test_every_line_is_logged_and_a_second_run_changes_nothing(spark):
    tape, series, out = _delivered()
    log = {tuple(r) for r in prepare.ingest_delivered_files(spark, tape, series, out).collect()}
    assert log == {("loan_perf_2025Q1_000.psv", 5, 2, 3), ("loan_perf_2025Q2_000.psv", 2, 0, 2)}
    base = spark.read.parquet(f"{out}/base").select("loan_id", "unemployment_rate", "fed_funds_rate").collect()
    assert [tuple(r) for r in base] == [("000000000001", 4.0, 5.5)] * 2
    bad = {(r.source_file, r.record, r.reason) for r in spark.read.parquet(f"{out}/lines/table=quarantine").collect()}
    assert bad == {("loan_perf_2025Q1_000.psv", TAPE["loan_perf_2025Q1_000.psv"][2], "field_count"),
                   ("loan_perf_2025Q1_000.psv", TAPE["loan_perf_2025Q1_000.psv"][3], "field_count"),
                   ("loan_perf_2025Q1_000.psv", "", "empty"), ("loan_perf_2025Q2_000.psv", "", "empty")}
    tables = ("base", "macro_monthly", "lines", "log")
    before = [_rows(spark, f"{out}/{name}") for name in tables]
    prepare.ingest_delivered_files(spark, tape, series, out)
    assert [_rows(spark, f"{out}/{name}") for name in tables] == before


def test_lines_of_one_kind_leave_an_empty_other_table(spark):
    folder = tempfile.mkdtemp(prefix="ingest-")
    for name, text in (("good", _line("000000000001", "012025")), ("bad", "")):
        lines = spark.createDataFrame([("f", 1, text)], "source_file string, line_number long, record string")
        panel, quarantine = prepare.store_checked_lines(lines, f"{folder}/{name}")
        counts = spark.read.parquet(panel).select(*PANEL_COLUMNS).count(), spark.read.parquet(quarantine).count()
        assert counts == ((1, 0) if name == "good" else (0, 1))
