"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """About ``max_rows`` of ``labels`` at most, chosen by a hash of ``doc_id``: repeatable, and all
    rows where there are fewer."""
    share = min(1.0, max_rows / max(1, labels.count()))
    return labels.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
