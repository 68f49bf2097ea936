"""The raw loan-performance tape: reading, typing and validating lines.

A tape line is pipe-delimited text with no header and no quoting; field 0 is
always empty. Lines arrive either as text files (``read_tape_files``) or as
rows of a lines table with a ``record`` column (``typed_fields``). All parsing
is done with built-in SQL functions so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.config import TAPE_DECLARED_WIDTH, TAPE_FIELD_COUNT, TAPE_FIELDS

_FIELDS = "_fields"


def read_tape_files(spark: SparkSession, folder: str) -> DataFrame:
    """``source_file`` and ``record`` of every line of the tape files in ``folder``.

    Lines end at a line feed and are taken whole, however many fields they have; quote
    marks are ordinary text. Empty lines count as lines; a file of no bytes has none.
    """
    # Spark gives file names as in a URL.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return spark.read.option("lineSep", "\n").text(folder).select(name.alias("source_file"), F.col("value").alias("record"))


def split_record(record: Column | str = "record", last: int | None = None) -> Column:
    """The '|'-separated fields of a tape line, trailing empty fields kept.

    With ``last``, only the fields up to that position are split; one more element holds the rest of the line.
    """
    r = F.col(record) if isinstance(record, str) else record
    return F.split(r, r"\|", -1 if last is None else last + 2)


def field(fields: Column, position: int) -> Column:
    """Text of one field; absent and empty fields are NULL."""
    return F.nullif(F.try_element_at(fields, F.lit(position + 1)), F.lit(""))


def typed_value(text: Column, kind: str) -> Column:
    if kind == "string":
        return text
    return text.try_cast(kind)


def typed_fields(lines: DataFrame, record: str = "record", keep: list[str] | None = None) -> DataFrame:
    """Name and type the 26 used fields of each non-empty tape line.

    Numbers that do not parse become NULL; text stays exactly as delivered.
    ``keep`` lists input columns (such as source_file) to carry along.
    """
    keep = keep or []
    # The split array comes out of a one-element generator. A filter on any
    # typed column can then be pushed down only as far as the generator, so
    # each line is split exactly once, after the lines are spread over tasks.
    # Most of a line's fields come after the last one used; they stay unsplit.
    last = max(position for position, _, _ in TAPE_FIELDS)
    return (lines.filter(F.col(record) != "")
            .select(*keep, F.explode(F.array(split_record(record, last))).alias(_FIELDS))
            .select(*keep, *_typed_columns()))


def _typed_columns() -> list[Column]:
    return [typed_value(field(F.col(_FIELDS), pos), kind).alias(name) for pos, name, kind in TAPE_FIELDS]


def checked_fields(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 26 used fields of every line, empty ones included, with the ``record`` and its ``reason``.

    ``reason`` is the first failing check, in this order: empty, field_count, bad_loan_id, bad_period,
    bad_number, bad_delinquency; NULL for a well-formed line. Text is checked as delivered, without trimming.
    """
    keep = keep or []
    return (lines.select(*keep, "record", F.explode(F.array(split_record("record"))).alias(_FIELDS))
            .select(*keep, "record", _reason_of_fields(F.col("record"), F.col(_FIELDS)).alias("reason"),
                    *_typed_columns()))


def tape_profile(lines: DataFrame, record: str = "record") -> DataFrame:
    """Row count of the tape as read (empty lines are not rows) and its declared width."""
    return (lines.filter(F.col(record) != "")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select("row_count", F.lit(TAPE_DECLARED_WIDTH).cast("int").alias("column_count")))


def field_profile(lines: DataFrame, record: str = "record") -> DataFrame:
    """How each field of the non-empty lines is filled: one row per position, counted from 1 after the empty field 0.

    Texts are counted first, so what is left to profile is one row per position and text.
    """
    fields = lines.where(F.col(record) != "").select(F.posexplode(split_record(record)).alias("position", "text"))
    texts = fields.where("position > 0").groupBy("position", "text").agg(F.count("*").alias("n"))
    filled = F.col("text") != ""
    numeric = filled & F.col("text").rlike(PLAIN_NUMBER_PATTERN)
    profile = texts.groupBy("position").agg(
        F.sum("n").alias("lines"), F.sum(F.when(filled, F.col("n")).otherwise(0)).alias("filled_lines"),
        F.sum(F.when(numeric, F.col("n")).otherwise(0)).alias("numeric_lines"), F.count_if(filled).alias("distinct_values"),
        F.min(F.when(filled, F.struct((-F.col("n")).alias("n"), "text"))).alias("_top"))
    return profile.select("position", "lines", "filled_lines", "numeric_lines", "distinct_values",
                          F.col("_top.text").alias("top_value"), F.coalesce(-F.col("_top.n"), F.lit(0)).alias("top_count"))


def delivery_token(source_file: Column | str = "source_file") -> Column:
    """Delivery named in a tape file name, e.g. ``2025Q4S`` in ``loan_perf_2025Q4S_000.psv``."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, r"([0-9]{4}Q[1-4]S?)", 1)


def delivery_rank(source_file: Column | str = "source_file") -> Column:
    """Number that orders files by their delivery's year, quarter and supplement (0: no delivery named)."""
    token = delivery_token(source_file)
    supplement = F.when(token.endswith("S"), "1").otherwise("0")
    number = F.concat(F.substring(token, 1, 4), F.substring(token, 6, 1), supplement)
    return F.when(token != "", number.cast("int")).otherwise(0)


def delivery_start_month(source_file: Column | str = "source_file") -> Column:
    """First month (yyyy-MM) of the quarter a delivery covers; a supplement belongs to its quarter."""
    token = delivery_token(source_file)
    year = F.substring(token, 1, 4)
    quarter = F.substring(token, 6, 1).try_cast("int")
    return F.when(token != "", F.concat(year, F.lit("-"), F.lpad(((quarter - 1) * 3 + 1).cast("string"), 2, "0")))


# Regular expressions of well-formed field text, as the validation rules define them.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
PLAIN_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
LOAN_ID_PATTERN = r"^[0-9]{12}$"
PERIOD_PATTERN = r"^(0[1-9]|1[0-2])[0-9]{4}$"
DELINQUENCY_PATTERN = r"^[0-9]+$"
DECIMAL_FIELDS = [7, 8, 9, 11, 19, 20, 22]
INTEGER_FIELDS = [12, 15, 17, 21, 23]
DELINQUENCY_FIELD = 39


def _reason_of_fields(r: Column, f: Column) -> Column:
    def raw(pos: int) -> Column:
        return F.try_element_at(f, F.lit(pos + 1))

    def bad(pos: int, pattern: str) -> Column:
        v = raw(pos)
        return (v != "") & ~v.rlike(pattern)

    bad_number = F.lit(False)
    for pos in DECIMAL_FIELDS:
        bad_number = bad_number | bad(pos, DECIMAL_PATTERN)
    for pos in INTEGER_FIELDS:
        bad_number = bad_number | bad(pos, INTEGER_PATTERN)
    delinquency = raw(DELINQUENCY_FIELD)
    return (F.when(r == "", "empty")
            .when(F.size(f) != TAPE_FIELD_COUNT, "field_count")
            .when(~raw(1).rlike(LOAN_ID_PATTERN), "bad_loan_id")
            .when(~raw(2).rlike(PERIOD_PATTERN), "bad_period")
            .when(bad_number, "bad_number")
            .when(~((delinquency == "") | (delinquency == "XX") | delinquency.rlike(DELINQUENCY_PATTERN)),
                  "bad_delinquency"))
