"""Newly originated loans compared with the tape that later reports them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What the origination feed and the tape both say of a loan when it is made.
TEXT_TERMS = ["channel", "first_time_homebuyer_flag", "loan_purpose", "property_type", "occupancy_status", "property_state"]
NUMBER_TERMS = ["original_interest_rate", "original_upb", "original_loan_term", "original_ltv", "original_cltv",
                "number_of_borrowers", "dti", "borrower_credit_score"]
TERMS = sorted(TEXT_TERMS + NUMBER_TERMS)


def _term(name: str) -> Column:
    return F.nullif(F.col(name), F.lit("")) if name in TEXT_TERMS else F.col(name)


def reconcile_originations(events: DataFrame, book: DataFrame) -> DataFrame:
    """Whether each loan of the feed is in ``book``, and which of its terms differ there.

    A loan's first event counts; events without a loan id don't. Numbers compare by value, text as delivered,
    but empty text is no value. A term that neither side has agrees; ``differing_fields`` is NULL for loans not in the book.
    """
    first = (events.where(F.col("loan_id").isNotNull()).groupBy("loan_id")
             .agg(F.min("feed_offset").alias("feed_offset"),
                  F.min_by(F.struct(*[_term(c).alias(c) for c in TERMS]), "feed_offset").alias("fed")))
    delivered = book.select(F.col("loan_id").alias("_loan"), F.struct(*[_term(c).alias(c) for c in TERMS]).alias("taped"))
    on_tape = F.col("_loan").isNotNull()
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"fed.{c}").eqNullSafe(F.col(f"taped.{c}")), F.lit(c)) for c in TERMS]))
    return first.join(delivered, F.col("loan_id") == F.col("_loan"), "left").select(
        "loan_id", "feed_offset", on_tape.alias("on_tape"), F.when(on_tape, differing).alias("differing_fields"))
