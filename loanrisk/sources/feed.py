"""Origination feed: landed JSON messages of newly originated loans.

Each payload is one JSON object with 25 declared fields. Parsing follows the
declared schema and never infers one: an absent key or JSON null gives NULL;
a value whose JSON type does not fit the declared type (a quoted number for an
integer, a number for a text field) gives NULL for that field only; a payload
that is not a JSON object gives NULL for all fields.

The payload is parsed once into a VARIANT and every field is read from it, so
the exact JSON type of each value is known without a Python UDF. The same
functions serve batch frames and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.config import EVENT_FIELDS

FEED_SCHEMA = T.StructType([
    T.StructField("feed_offset", T.LongType(), True),
    T.StructField("batch_file", T.StringType(), True),
    T.StructField("arrived_at", T.TimestampType(), True),
    T.StructField("payload", T.StringType(), True),
])

EVENT_SCHEMA = T.StructType([
    T.StructField(name, {"string": T.StringType(), "double": T.DoubleType(), "int": T.IntegerType()}[kind], True)
    for name, kind in EVENT_FIELDS
])

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

_V = "_payload_variant"
_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _json_type(name: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get({_V}, '$.{name}'))")


def _fits(name: str, kind: str) -> Column:
    """True when the field's JSON value has a type the declared type accepts."""
    t = _json_type(name)
    if kind == "string":
        return t == "STRING"
    if kind == "int":
        return t.isin(_INTEGRAL)
    return t.isin(_INTEGRAL) | t.startswith("DECIMAL") | (t == "DOUBLE")


def _present(name: str) -> Column:
    """The key is present with a non-null JSON value."""
    t = _json_type(name)
    return t.isNotNull() & (t != "VOID")


def _value(name: str, kind: str) -> Column:
    target = {"string": "string", "int": "int", "double": "double"}[kind]
    return F.when(_fits(name, kind), F.expr(f"try_variant_get({_V}, '$.{name}', '{target}')"))


def _is_object() -> Column:
    return F.expr(f"schema_of_variant({_V})").startswith("OBJECT")


def event_time(event_time_text: Column | str = "event_time") -> Column:
    """Event time read as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session time zone; other text is NULL."""
    c = F.col(event_time_text) if isinstance(event_time_text, str) else event_time_text
    utc = F.concat(c, F.lit(" +0000"))
    return F.when(c.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(utc, F.lit(EVENT_TIME_FORMAT + " Z")))


def event_month(event_time_text: Column | str = "event_time") -> Column:
    """``yyyy-MM`` of a readable event time, taken from its UTC text."""
    c = F.col(event_time_text) if isinstance(event_time_text, str) else event_time_text
    return F.when(event_time(c).isNotNull(), F.substring(c, 1, 7))


def parse_events(feed: DataFrame, payload: str = "payload", keep: list[str] | None = None) -> DataFrame:
    """The 25 declared fields of each payload, plus event_timestamp and reporting_month.

    ``keep`` lists envelope columns (feed_offset, arrived_at, ...) to carry along.
    One output row per input row.
    """
    keep = keep if keep is not None else [c for c in feed.columns if c != payload]
    with_variant = feed.select(*keep, F.expr(f"try_parse_json({payload})").alias(_V))
    fields = [F.when(_is_object(), _value(name, kind)).alias(name) for name, kind in EVENT_FIELDS]
    parsed = with_variant.select(*keep, *fields)
    return (parsed.withColumn("event_timestamp", event_time("event_time"))
                  .withColumn("reporting_month", event_month("event_time")))


def quarantine_reason(payload: str = "payload") -> Column:
    """First failing check of a payload, or NULL when it passes.

    Order: not_json (not one JSON object), no_loan_id (absent, null or empty),
    bad_event_time (not ``yyyy-MM-dd HH:mm:ss``), bad_type (some declared field
    holds a JSON value of the wrong type). Needs the variant column of
    ``with_payload_variant``.
    """
    loan_id = F.expr(f"try_variant_get({_V}, '$.loan_id', 'string')")
    loan_ok = _present("loan_id") & ~(_fits("loan_id", "string") & (loan_id == ""))
    time_text = F.when(_fits("event_time", "string"), F.expr(f"try_variant_get({_V}, '$.event_time', 'string')"))
    time_ok = event_time(time_text).isNotNull()
    bad_type = F.lit(False)
    for name, kind in EVENT_FIELDS:
        bad_type = bad_type | (_present(name) & ~_fits(name, kind))
    return (F.when(~F.coalesce(_is_object(), F.lit(False)), "not_json")
            .when(~F.coalesce(loan_ok, F.lit(False)), "no_loan_id")
            .when(~F.coalesce(time_ok, F.lit(False)), "bad_event_time")
            .when(bad_type, "bad_type"))


def with_payload_variant(feed: DataFrame, payload: str = "payload") -> DataFrame:
    # Out of a one-element generator, so that a filter on parsed values can't repeat the parse.
    return feed.select("*", F.explode(F.array(F.expr(f"try_parse_json({payload})"))).alias(_V))


def quarantine_events(feed: DataFrame, payload: str = "payload") -> DataFrame:
    """Feed rows failing a check, with the first failing reason (payload kept)."""
    return (with_payload_variant(feed, payload)
            .withColumn("reason", quarantine_reason(payload))
            .drop(_V)
            .filter(F.col("reason").isNotNull()))
