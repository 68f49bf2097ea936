"""Passwords, tokens and keys in documents, with false findings removed by a random forest.

Candidates are long strings with digits and values assigned to secret-sounding
names. The forest judges each by its length, its changes between letters, capitals
and digits, how much of it frequent words of the corpus cover, the document's path
and the words around it. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.labelled import bounded_sample
from loanrisk.llm.storage import stored
from loanrisk.session import new_run_folder
from loanrisk.sources.tables import read_table

#: Labelled findings the forest is grown on, at most.
MAX_ROWS = 50_000
REDACTED = "[SECRET]"
LONG_STRING = r"(?<![\w+/-])(?=[A-Za-z_+/-]*[0-9])[\w+/-]{16,}={0,2}"
SECRET_NAMES = "password|passwd|pwd|secret|token|api_?key|access_?key|private_?key|credential"
ASSIGNED = rf"(?i)(?:{SECRET_NAMES})[\"']?\s?[=:]\s?[\"']?([^\s\"',;]{{6,}})"
#: Formats that issuers of keys fix.
ISSUED = r"^(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_\w{36,}|xox[abprs]-[\w-]{10,}|AIza[\w-]{35}|sk_live_\w{16,})$"
HARMLESS = r"^(?:[0-9]+|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[A-Za-z]+(?:[-_/][A-Za-z]+)+[-_/]?[0-9]{1,4})$"
#: What code and prose put after such a name: a call or lookup, a variable, a placeholder, a plain word.
NO_VALUE = r"^(?:[A-Za-z_]+(?:\.[A-Za-z_]+)*[(\[].*|\$.*|[<{].*|[A-Za-z]?[a-z]+[.!?:)]*)$"
#: How many of the corpus's most frequent words of four letters or more make up the dictionary.
DICTIONARY_WORDS = 2000
FEATURES = ["length", "transitions", "digits", "capitals", "distinct", "dictionary", "test_path", "secret_word",
            "assigned", "harmless_word", "quoted"]


def candidates(text: Column) -> Column:
    """The distinct strings of ``text`` that could be secrets."""
    found = F.array_union(F.regexp_extract_all(text, F.lit(LONG_STRING), F.lit(0)),
                          F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(1)))
    return F.coalesce(F.filter(found, lambda c: c != REDACTED), F.array().cast("array<string>"))


def _running_totals(numbers: Column) -> Column:
    """The sum of ``numbers`` up to each place, in steps that double their reach."""
    steps = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers) + 1)).cast("int")), lambda i: F.pow(F.lit(2), i).cast("int"))
    return F.aggregate(steps, numbers, lambda sums, step: F.transform(
        sums, lambda total, i: total + F.when(i >= step, F.get(sums, i - step)).otherwise(0)))


def _places(text: Column, pattern: str, group: int) -> Column:
    """Where ``group``, which ends each match of ``pattern``, stands in ``text``: its position (from 1)
    in the upper half of a number and its length in the lower."""
    matches, found = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    between = F.slice(F.split(text, pattern), 1, F.size(matches))
    ends = _running_totals(F.zip_with(between, matches, lambda gap, match: (F.length(gap) + F.length(match)).cast("long")))
    places = F.zip_with(ends, found, lambda end, part: F.shiftleft(end - F.length(part) + 1, 32) + F.length(part))
    return F.when(F.regexp_like(text, F.lit(pattern)), places).otherwise(F.array().cast("array<long>"))


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row per occurrence of a candidate: ``doc_id``, ``path``, ``candidate``, its ``position``
    (from 1) and the text ``before`` and ``after`` it. ``docs`` has ``doc_id``, ``text`` and ``source``."""
    text = F.col("text")

    def with_surroundings(place: Column) -> Column:
        position, size = F.shiftright(place, 32).cast("int"), place.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
        lead = F.least(position - 1, F.lit(40))
        return F.struct(position.alias("position"), size.alias("size"), lead.alias("lead"),
                        F.substring(text, position - lead, lead + size + 40).alias("passage"))

    # A string that both patterns find in one place counts once.
    places = F.array_union(_places(text, LONG_STRING, 0), _places(text, ASSIGNED, 1))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("path"),
                       F.inline(F.transform(places, with_surroundings)))
    return rows.select("doc_id", "path", F.substring("passage", F.col("lead") + 1, F.col("size")).alias("candidate"), "position",
                       F.substring("passage", F.lit(1), F.col("lead")).alias("before"),
                       F.substring("passage", F.col("lead") + F.col("size") + 1, F.lit(40)).alias("after")
                       ).where(F.col("candidate") != REDACTED)


def frequent_words(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """The ``size`` words that most texts of ``docs`` contain, in lower case; none for NULL or empty texts."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), F.lit(0)))
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    return [row.word for row in counts.orderBy(F.desc("count"), "word").limit(size).collect()]


def _covered(text: Column, dictionary: list[str]) -> Column:
    """How many characters of ``text`` belong to words of the ``dictionary``, written apart or in camel case."""
    words = F.transform(F.regexp_extract_all(text, F.lit("[A-Z]?[a-z]{3,}|[A-Z]{4,}"), F.lit(0)), F.lower)
    listed = F.lit(f" {' '.join(dictionary)} ")
    known = F.filter(words, lambda word: listed.contains(F.concat(F.lit(" "), word, F.lit(" "))))
    return F.length(F.array_join(known, ""))


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    text, size = F.col("candidate"), F.length("candidate")
    changes = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / size
    near = F.concat_ws(" ", "before", "after")
    flag = lambda column, pattern: column.rlike(pattern).cast("double")
    return findings.withColumns({
        "length": size.cast("double"), "transitions": share(changes), "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "distinct": F.size(F.array_distinct(F.split(text, ""))) / size, "dictionary": _covered(text, dictionary) / size,
        "test_path": flag(F.col("path"), "(?i)test|example|sample|fixture|mock|doc"),
        "secret_word": flag(near, rf"(?i){SECRET_NAMES}"),
        "assigned": flag(F.col("before"), "[=:]\\s?[\"']?$"),
        "harmless_word": flag(near, r"(?i)\b(?:commit|sha\d*|md5|checksum|hash|uuid|id|phone|call|card|order|isbn)\b"),
        "quoted": flag(F.col("before"), "[\"']$")})


def rule_label() -> Column:
    """1 for an issuer's format or a value assigned to a secret-sounding name, 0 for numbers, ids, plain
    names and words, calls and placeholders, NULL for findings that rules can't tell."""
    harmless = F.col("candidate").rlike(HARMLESS) | F.col("candidate").rlike(NO_VALUE)
    named = F.col("before").rlike(rf"(?i)(?:{SECRET_NAMES})[\"']?\s?[=:]\s?[\"']?$")
    return F.when(F.col("candidate").rlike(ISSUED), 1).when(harmless, 0).when(named, 1)


def rule_labels(findings: DataFrame) -> DataFrame:
    """Findings that rules can tell, with their ``label``."""
    return findings.withColumn("label", rule_label()).where("label is not null")


def _assembled(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(findings, dictionary))


def fit_forest(labelled: DataFrame, dictionary: list[str], max_rows: int = MAX_ROWS) -> RandomForestClassificationModel | None:
    """Grow the forest on labelled findings; None unless both labels occur."""
    rows = _assembled(bounded_sample(labelled, max_rows), dictionary).select("features", "label").coalesce(4).cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        return RandomForestClassifier(labelCol="label", numTrees=20, maxDepth=5, seed=7).fit(rows)
    finally:
        rows.unpersist()


def judge(findings: DataFrame, forest: RandomForestClassificationModel | None, dictionary: list[str]) -> DataFrame:
    """``findings`` with the ``probability`` of being a secret. Without a forest the rules decide, and
    what they can't tell gets 0.5, which still counts as a secret."""
    if forest is None:
        return findings.withColumn("probability", F.coalesce(rule_label().cast("double"), F.lit(0.5)))
    scored = forest.transform(_assembled(findings, dictionary))
    return scored.select(*findings.columns, vector_to_array("probability")[1].alias("probability"))


def judged_findings(docs: DataFrame, folder: str, labelled: DataFrame | None = None) -> DataFrame:
    """All candidates of ``docs`` with their probability. ``labelled`` findings (the columns of
    ``find_candidates`` and ``label``) train the forest; without them, rules label some of the found."""
    found = stored(find_candidates(docs), folder)
    dictionary = frequent_words(docs)
    return judge(found, fit_forest(rule_labels(found) if labelled is None else labelled, dictionary), dictionary)


def _without(text: Column, spans: Column) -> Column:
    """``text`` with a mark in place of each of ``spans`` (``start`` from 1, ``candidate``), which are in order and may overlap."""
    def cut(done: Column, span: Column) -> Column:
        end = F.greatest(done["next"], span["start"] + F.length(span["candidate"]))
        before = F.array(F.substring(text, done["next"], span["start"] - done["next"]))
        return F.struct(end.alias("next"), F.when(span["start"] < done["next"], done["kept"]).otherwise(
            F.concat(done["kept"], before)).alias("kept"))

    # Rows that repeat an id with another text have other places.
    found = F.filter(spans, lambda s: F.substring(text, s["start"], F.length(s["candidate"])) == s["candidate"])
    start = F.struct(F.lit(1).alias("next"), F.array().cast("array<string>").alias("kept"))
    return F.aggregate(found, start, cut, lambda done: F.concat_ws(
        REDACTED, F.concat(done["kept"], F.array(F.substring(text, done["next"], F.length(text))))))


def redact_secrets(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; all rows and columns stay, NULL texts too.

    A string that is a secret in one place is cut at each place of the document where it was found as a
    candidate, and nowhere else. Only texts with candidates are moved to meet their findings.
    """
    strings = judged_findings(docs, folder).groupBy("doc_id", "candidate").agg(
        F.max("probability").alias("probability"), F.collect_set("position").alias("positions")).where("probability >= 0.5")
    spans = strings.select("doc_id", "candidate", F.explode("positions").alias("start")).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "candidate"))).alias("spans"))
    suspicious = F.size(candidates(F.col("text"))) > 0
    whole = docs.where(suspicious).select(F.struct("*").alias("doc"))
    touched = whole.join(spans, F.col("doc.doc_id") == F.col("doc_id"), "left")
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(_without(F.col("doc.text"), F.col("spans")))
    return docs.where(~suspicious).union(touched.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occurrence of a candidate in the documents, with its place, its probability and whether it is a secret."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    judged = judged_findings(docs, new_run_folder(spark, "secret-findings"))
    return judged.select("doc_id", "position", "candidate", "probability", (F.col("probability") >= 0.5).alias("is_secret"))
