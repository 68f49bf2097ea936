"""Quality scores from boosted trees over statistics of a document's text.

Trees are grown on histograms of the statistics by Spark's gradient boosting and
then laid out in flat arrays, one row per tree, which score a whole batch of
documents by stepping down all trees at once.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.labelled import bounded_sample
from loanrisk.llm.storage import stored
from loanrisk.llm.token_store import text_slices
from loanrisk.session import new_run_folder
from loanrisk.sources.tables import read_table

#: Labelled rows the trees are grown on, at most.
MAX_ROWS = 50_000
STATISTICS = ["log_words", "letters", "upper", "digits", "spaces", "stops", "symbols", "high_bytes", "word_length",
              "distinct_words", "repeated_next", "line_words", "distinct_lines", "ended_lines", "symbol_words"]
_KIND = np.full(256, 5)
for _k, _members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n",
                               b".,;:'\"?-()")):
    _KIND[list(_members)] = _k
_KIND[128:] = 6


def text_statistics(text: str | None) -> list[float]:
    """The numbers in ``STATISTICS`` for one whole text; all 0 for a text without words."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    lower, upper, digits, spaces, stops, symbols, high = (
        np.bincount(_KIND[np.frombuffer(raw, np.uint8)], minlength=7) / len(raw)).tolist()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    count = len(words)
    return [float(np.log(count)), lower + upper + high, upper / max(lower + upper, 1e-9), digits, spaces, stops, symbols,
            high, len(raw) / count, len(set(words)) / count ** 0.9, sum(map(operator.eq, words, words[1:])) / count,
            float(np.log(count / len(lines))), len(set(lines)) / len(lines),
            sum(line.rstrip()[-1:] in b".!?" for line in lines) / len(lines), symbols * len(raw) / count]


def document_statistics(docs: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch)):
            table = np.array([text_statistics(text) for text in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, table.T)], ["doc_id", *STATISTICS])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, ", ".join(["doc_id long", *(f"{s} double" for s in STATISTICS)]))


class FlatTrees:
    """Trees as arrays: per node the statistic and bound to compare, the left child (the right one
    follows it) and the value. Leaves are their own children."""

    def __init__(self, model: GBTClassificationModel) -> None:
        trees = [self._nodes(tree._call_java("rootNode")) for tree in model.trees]
        self.depth = max(depth for _, depth in trees)
        size = max(len(nodes) for nodes, _ in trees)
        table = np.zeros((len(trees), size, 4))
        for tree, (nodes, _) in zip(table, trees):
            tree[:len(nodes)] = nodes
        self.statistic, self.child = table[..., 0].astype(np.int64), table[..., 2].astype(np.int64)
        self.bound, self.value = table[..., 1], table[..., 3]
        self.weights = np.array(model.treeWeights)

    @staticmethod
    def _nodes(root) -> tuple[list[tuple], int]:
        nodes: list = [None]
        level, depth = [(0, root)], -1
        while level:
            below = []
            for place, node in level:
                if node.subtreeDepth() == 0:
                    nodes[place] = (0, np.inf, place, node.prediction())
                    continue
                nodes[place] = (node.split().featureIndex(), node.split().threshold(), len(nodes), 0.0)
                below += (len(nodes), node.leftChild()), (len(nodes) + 1, node.rightChild())
                nodes += [None, None]
            level, depth = below, depth + 1
        return nodes, depth

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        trees = np.arange(len(self.weights))
        at = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(self.depth):
            right = np.take_along_axis(rows, self.statistic[trees, at], 1) > self.bound[trees, at]
            at = self.child[trees, at] + right
        return 1 / (1 + np.exp(-2 * self.value[trees, at] @ self.weights))


def fit_quality(statistics: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> FlatTrees | None:
    """Grow trees on the labelled rows (``doc_id``, ``quality``); None without any."""
    rows = statistics.join(bounded_sample(labels.where("quality in (0, 1)"), max_rows), "doc_id")
    rows = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows).select("features", "quality")
    rows = rows.coalesce(4).cache()
    try:
        if rows.isEmpty():
            return None
        trees = GBTClassifier(labelCol="quality", maxIter=20, maxDepth=4, stepSize=0.3, maxBins=64, seed=7,
                              minInstancesPerNode=5)
        return FlatTrees(trees.fit(rows))
    finally:
        rows.unpersist()


def score_quality(statistics: DataFrame, trees: FlatTrees | None) -> DataFrame:
    """``doc_id`` and ``score`` (0.5 for all without trees)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([batch.column(name).to_numpy() for name in STATISTICS])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(
                trees.score(rows) if trees else np.full(len(rows), 0.5))], ["doc_id", "score"])

    return statistics.mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; a third of the ids, told by checksum, is held out from fitting."""
    statistics = stored(document_statistics(read_table(spark, data_dir, "documents")),
                        new_run_folder(spark, "text-statistics"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "quality")
    return score_quality(statistics, fit_quality(statistics, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
