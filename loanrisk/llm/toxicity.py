"""Toxicity by a chain of linear models.

Each category has a logistic model over the words and word beginnings of a
document. Models run in a fixed order, and each one also gets the probabilities
of the categories before it. In fitting, those are out-of-fold predictions, so a
later model doesn't trust earlier ones more than it can in use.

Where documents are only labelled toxic or not, the other categories are degrees
of it, told by how much of the wording that sets toxic documents apart they have.
So they follow the labelled documents, whatever their language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.decontamination import split_words
from loanrisk.llm.labelled import bounded_sample
from loanrisk.llm.token_store import text_slices
from loanrisk.llm.word_ids import KnownWords
from loanrisk.sources.tables import read_table

#: Labelled documents the chain is fitted on, and word features it looks at, at most.
MAX_ROWS, CANDIDATES, FEATURES = 20_000, 8192, 256
FOLDS = 3
#: Chi-square that one feature in a thousand exceeds by chance.
CHANCE = 10.83
CATEGORIES = ["severe", "explicit", "toxic"]


def word_features(word: bytes) -> set[bytes]:
    """A word and its beginnings, which inflected forms share."""
    return {b"=" + word, *(b"^" + word[:size] for size in (4, 5) if len(word) >= size)}


class _WordFeatures(KnownWords):
    """Numbers of the ``features`` in each word."""

    def __init__(self, features: list[bytes]) -> None:
        super().__init__()
        self.numbers = {feature: i for i, feature in enumerate(features)}

    def code(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = [[self.numbers[f] for f in word_features(word) if f in self.numbers] for word in words]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((n for f in found for n in f), np.uint32), np.cumsum(lengths) - lengths, lengths

    def presence(self, texts: list[str | None]) -> np.ndarray:
        """Which features each text has."""
        numbers, per_text = self.look_up([split_words(text) for text in texts])
        out = np.zeros((len(texts), len(self.numbers)), bool)
        out[np.repeat(np.arange(len(texts)), per_text), numbers] = True
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_linear(rows: np.ndarray, labels: np.ndarray, penalty: float = 0.1, steps: int = 12) -> np.ndarray:
    """Weights (the last is the intercept) of a ridge logistic model, by Newton's method."""
    rows = np.column_stack([rows, np.ones(len(rows))]).astype(np.float32)
    ridge = np.full(rows.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        chance = _sigmoid(rows @ weights)
        slope = rows.T @ (chance - labels) + ridge * weights
        curve = (rows.T * np.maximum(chance * (1 - chance), 1e-4).astype(np.float32)) @ rows + np.diag(ridge)
        weights -= np.linalg.solve(curve.astype(np.float64), slope)
    return weights


class ToxicityChain:
    def __init__(self, features: list[bytes], weights: list[np.ndarray]) -> None:
        self.features, self.weights = features, weights

    def __getstate__(self) -> dict:
        return {"features": self.features, "weights": self.weights}

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of every category for each text."""
        if not hasattr(self, "words"):
            self.words = _WordFeatures(self.features)
        rows = self.words.presence(texts).astype(np.float64)
        for weights in self.weights:
            rows = np.column_stack([rows, _sigmoid(rows @ weights[:-1] + weights[-1])])
        return rows[:, len(self.features):]


def fit_chain(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> ToxicityChain:
    """Fit the chain on ``labels``: ``doc_id`` and a 0/1 column per category of ``CATEGORIES``, or for the
    last alone. Rows with a NULL category and documents without text teach nothing.

    Without labelled documents all probabilities are 0.5.
    """
    given = CATEGORIES if set(CATEGORIES) <= set(labels.columns) else CATEGORIES[-1:]
    known = reduce(Column.__and__, (F.col(c).isin(0, 1) for c in given))
    sample = bounded_sample(labels.where(known).select("doc_id", *given), max_rows)
    # The sample has at most about max_rows short rows, so the texts needn't be shuffled.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where("text is not null").select("text", *given)

    def features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch)):
            for text in part.column("text").to_pylist():
                found = {feature for word in set(split_words(text)) for feature in word_features(word)}
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["feature"])

    frequent = rows.where(F.col(CATEGORIES[-1]) == 1).select("text").mapInArrow(features_of, "feature binary").groupBy(
        "feature").count().where("count > 2").orderBy(F.desc("count"), "feature").limit(CANDIDATES)
    features = [bytes(row.feature) for row in frequent.collect()]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordFeatures(features)
        for part in (part for batch in batches for part in text_slices(batch)):
            packed = np.packbits(words.presence(part.column("text").to_pylist()), axis=1)
            yield part.set_column(0, "text", pa.array([row.tobytes() for row in packed], pa.binary()))

    kinds = ", ".join(f"{c} int" for c in given)
    found = rows.select("text", *(F.col(c).cast("int") for c in given)).mapInArrow(
        encode, f"text binary, {kinds}").toArrow() if features else None
    if not found:
        return ToxicityChain([], [np.zeros(i + 1) for i in range(len(CATEGORIES))])
    # The driver keeps the table packed: a bit for each document and feature.
    table = np.frombuffer(b"".join(found.column("text").to_pylist()), np.uint8).reshape(found.num_rows, -1)
    truth = np.column_stack([found.column(c).to_numpy() for c in given])
    chosen = _most_telling(table, truth[:, -1], len(features))
    rows = table[:, chosen >> 3] >> (7 - (chosen & 7)).astype(np.uint8) & 1
    return ToxicityChain([features[i] for i in chosen], _fit_links(rows, truth if len(given) > 1 else _degrees(rows, truth[:, 0])))


def _degrees(rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """All categories of documents marked ``toxic`` or not: explicit ones have some of the telling
    features, severe ones have more of them than half of the explicit ones."""
    telling = rows.sum(1, dtype=np.int64)
    explicit = (toxic == 1) & (telling > 0)
    severe = explicit & (telling > np.median(telling[explicit])) if explicit.any() else explicit
    return np.column_stack([severe, explicit, toxic]).astype(np.int64)


def _occurrences(table: np.ndarray, features: int) -> np.ndarray:
    """How many rows of the packed ``table`` have each feature."""
    counts = np.zeros(features, np.int64)
    for start in range(0, len(table), 1024):
        counts += np.unpackbits(table[start:start + 1024], axis=1, count=features).sum(0, dtype=np.int64)
    return counts


def _most_telling(table: np.ndarray, labels: np.ndarray, features: int) -> np.ndarray:
    """The features that speak most for the label (by chi-square), without those that chance explains."""
    with_label, total = _occurrences(table[labels == 1], features), _occurrences(table, features)
    expected = total * labels.mean()
    chi = (with_label - expected) ** 2 / np.maximum(expected * (1 - total / len(table)), 1e-9)
    chi = np.where(with_label > expected, chi, 0)
    best = np.argsort(-chi, kind="stable")[:FEATURES]
    return np.sort(best[chi[best] > CHANCE])


def _fit_links(rows: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
    rows, weights = rows.astype(np.float32), []
    fold = np.random.default_rng(7).permutation(len(rows)) % FOLDS
    for labels in truth.T:
        unseen = np.zeros(len(rows))
        for k in range(FOLDS):
            part = _fit_linear(rows[fold != k], labels[fold != k])
            unseen[fold == k] = _sigmoid(rows[fold == k] @ part[:-1] + part[-1])
        weights.append(_fit_linear(rows, labels))
        rows = np.column_stack([rows, unseen.astype(np.float32)])
    return weights


def with_toxicity(docs: DataFrame, chain: ToxicityChain, column: str = "toxicity") -> DataFrame:
    """``docs`` with the chain's probabilities in the array ``column`` (replaced if it exists)."""

    @F.arrow_udf("array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [np.zeros((0, len(CATEGORIES)))]
            for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"])):
                parts.append(chain.score(part.column("text").to_pylist()))
            scores = np.concatenate(parts)
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(scores) + 1) * len(CATEGORIES), pa.int32()),
                                           pa.array(scores.ravel()))

    return docs.withColumn(column, score.asNondeterministic()("text"))


def is_toxic(chain: ToxicityChain, column: str = "toxicity") -> Column:
    """Whether the probabilities in ``column`` mark a document as toxic. A chain without features can't
    tell documents apart, so it marks none."""
    return F.lit(bool(chain.features)) & (F.element_at(column, -1) >= 0.5)


def fitted_chain(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityChain:
    """The chain fitted on the data folder's labels for ``docs``."""
    return fit_chain(docs, read_table(spark, data_dir, "labels").select("doc_id", "toxic"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each category for every document, and whether it is toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    chain = fitted_chain(spark, docs, data_dir)
    scored = with_toxicity(docs, chain)
    return scored.select("doc_id", *(F.col("toxicity")[i].alias(f"{c}_probability") for i, c in enumerate(CATEGORIES)),
                         is_toxic(chain).alias("toxic"))
