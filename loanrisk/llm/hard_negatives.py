"""Hard negatives: for an anchor and each of its positives, rows of other labels that score nearly as high.

Rows lie in buckets of similar length, which hold every coordinate's values in
order. A row can only reach a wanted score if each of its coordinates is close
enough to the anchor's. For the few focus coordinates where that leaves the
narrowest ranges, the ranges are looked up in the ordered lists and intersected;
what remains is scored exactly. The bucket of the longest rows is searched
first, as its scores raise what the other rows have to reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.llm.storage import stored

#: Rows of a bucket, and anchors that visit it together.
BUCKET, VISITORS = 1 << 15, 1 << 13
#: Coordinates whose ranges are intersected.
FOCUS = 3
#: Products computed at a time.
PRODUCTS = 1 << 22
_FOUND = "anchor_id long, positive_id long, vec_id long, score long"


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), max(1, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


class Bucket:
    """Rows of similar length, with the order of their directions along every coordinate."""

    def __init__(self, rows: np.ndarray) -> None:
        self.rows, lengths = rows, np.linalg.norm(rows, axis=1)
        self.longest = lengths.max(initial=0)
        directions = rows / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = np.argsort(directions, axis=0)
        self.lists = np.take_along_axis(directions, self.order, 0)

    def feasible(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last place (exclusive), per anchor and coordinate, of the list entries that allow a score of ``least``.

        Two directions at angle t to each other differ by at most t in their angles to any axis.
        Without a positive ``least`` every row is feasible.
        """
        lengths = np.linalg.norm(anchors, axis=1)
        reach = lengths * self.longest
        cosine = np.where(least > 0, least / np.where(reach > 0, reach, 1), -1)
        angle = np.arccos(np.clip(cosine - 1e-9, -1, 1))[:, None]
        own = np.arccos(np.clip(anchors / np.where(lengths > 0, lengths, 1)[:, None], -1, 1))
        low, high = np.cos(np.minimum(np.pi, own + angle)) - 1e-9, np.cos(np.maximum(0, own - angle)) + 1e-9
        columns = range(min(anchors.shape[1], self.lists.shape[1]))
        first = np.stack([np.searchsorted(self.lists[:, c], low[:, c], "left") for c in columns], 1)
        last = np.stack([np.searchsorted(self.lists[:, c], high[:, c], "right") for c in columns], 1)
        last[cosine > 1 + 1e-9] = 0  # too short to reach it at all
        return first, np.maximum(first, last)

    def scores(self, anchors: np.ndarray, least: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each anchor's number, with the places and scores of all rows that may reach its ``least``."""
        shared = min(anchors.shape[1], self.rows.shape[1])
        first, last = self.feasible(anchors, least)
        narrowest = (last - first).min(axis=1)
        wide = np.flatnonzero(2 * narrowest > len(self.rows))  # ranges rule out too little to be worth intersecting
        everything, step = np.arange(len(self.rows)), max(1, PRODUCTS // max(1, len(self.rows)))
        for start in range(0, len(wide), step):
            some = wide[start:start + step]
            for anchor, products in zip(some.tolist(), anchors[some, :shared] @ self.rows[:, :shared].T):
                yield anchor, everything, products
        for anchor in np.flatnonzero((narrowest > 0) & (2 * narrowest <= len(self.rows))).tolist():
            focus = np.argsort(last[anchor] - first[anchor], kind="stable")[:FOCUS]
            hits = np.zeros(len(self.rows), np.int8)
            for column in focus:
                hits[self.order[first[anchor, column]:last[anchor, column], column]] += 1
            places = np.flatnonzero(hits == len(focus))
            yield anchor, places, self.rows[places, :shared] @ anchors[anchor, :shared]


def search(rows: DataFrame, goals: DataFrame, same_label: bool, count: int, buckets: range, visits: int) -> DataFrame:
    """For every goal the ``count`` best rows of each of the ``buckets`` with a score from ``low`` to ``high``.

    ``rows`` have ``vec_id, label, vector, bucket``. A goal has ``anchor_id, positive_id, label, vector,
    low, high``; rows of its own or of other labels count, as ``same_label`` says. Anchors come in
    ``visits`` groups.
    """

    def visit(bucket: pa.Table, visitors: pa.Table) -> pa.Table:
        if not len(bucket) or not len(visitors):
            return pa.Table.from_pydict({name: [] for name in ("anchor_id", "positive_id", "vec_id", "score")}, schema)
        ids, labels = bucket["vec_id"].to_numpy(), bucket["label"].to_numpy()
        anchor_ids, positive_ids = visitors["anchor_id"].to_numpy(), visitors["positive_id"].to_numpy()
        low, high, own = (visitors[c].to_numpy() for c in ("low", "high", "label"))
        order = np.argsort(anchor_ids, kind="stable")  # goals of one anchor share its products
        starts = np.flatnonzero(np.diff(anchor_ids[order], prepend=anchor_ids[order[0]] - 1))
        goals_of = np.split(order, starts[1:])
        anchors = _matrix(visitors["vector"].take(pa.array(order[starts])))
        found: list[tuple[np.ndarray, ...]] = []
        for anchor, places, products in Bucket(_matrix(bucket["vector"])).scores(
                anchors, np.minimum.reduceat(low[order], starts)):
            goals = goals_of[anchor]
            fits = (labels[places] == own[goals[0]]) == same_label
            fits &= (ids[places] != anchor_ids[goals[0]]) & (products >= low[goals].min())
            places, products = places[fits], products[fits]
            for goal in goals:
                within = (products >= low[goal]) & (products <= high[goal])
                names, scores = ids[places[within]], products[within]
                if len(scores) > count:
                    best = scores >= -np.partition(-scores, count - 1)[count - 1]
                    names, scores = names[best], scores[best]
                top = np.lexsort((names, -scores))[:count]
                found.append((np.full(len(top), anchor_ids[goal]), np.full(len(top), positive_ids[goal]),
                              names[top], scores[top].astype(np.int64)))
        columns = [np.concatenate([np.zeros(0, np.int64), *column]) for column in zip(*found)] or [np.zeros(0, np.int64)] * 4
        return pa.Table.from_arrays([pa.array(c) for c in columns], schema=schema)

    schema = pa.schema([(name, pa.int64()) for name in ("anchor_id", "positive_id", "vec_id", "score")])
    # Every bucket meets every group of visitors once. There are few groups, so rows are copied few times.
    left = rows.where(F.col("bucket").between(buckets[0], buckets[-1])).withColumn(
        "visit", F.explode(F.sequence(F.lit(0), F.lit(visits - 1))))
    right = goals.withColumn("visit", F.pmod(F.xxhash64("anchor_id"), F.lit(visits)).cast("int")).withColumn(
        "bucket", F.explode(F.sequence(F.lit(buckets[0]), F.lit(buckets[-1]))))
    return left.groupBy("bucket", "visit").cogroup(right.groupBy("bucket", "visit")).applyInArrow(visit, _FOUND)


def ranked(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best rows of every goal with their ``rank``: higher scores first, then smaller ids."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def best_rows(rows: DataFrame, goals: DataFrame, same_label: bool, count: int, buckets: int, visits: int,
              folder: str) -> DataFrame:
    """The ``count`` best rows of every goal. What the longest rows score is what all others have to reach."""
    goals = stored(goals, f"{folder}/goals")
    first = stored(ranked(search(rows, goals, same_label, count, range(1), visits), count), f"{folder}/first")
    if buckets > 1:
        reached = first.where(F.col("rank") == count).select("anchor_id", "positive_id", F.col("score").alias("reached"))
        raised = goals.join(reached, ["anchor_id", "positive_id"], "left").withColumn(
            "low", F.greatest("low", "reached")).drop("reached")
        rest = search(rows, raised, same_label, count, range(1, buckets), visits)
        first = ranked(first.drop("rank").union(rest), count)
    return stored(first, f"{folder}/best")


def mine_hard_negatives(vectors: DataFrame, anchor: Column, folder: str, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (``vec_id, label, vector``) that ``anchor`` holds for.

    A score is the inner product with the anchor. An anchor's positives are its ``positives`` best other rows
    of the same label; a positive's hard negatives are the ``negatives`` best rows of other labels that score
    at least ``least_percent`` percent of what it scores, but not more than it. Ties go to the smaller id.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Vectors hold whole numbers; products are exact below 2**53. Rows with a NULL label, a NULL vector, or NULL
    or infinite components take no part; missing components of shorter vectors count as 0. Of several
    rows with one ``vec_id`` the least one counts. Anchors without positives, and positives without hard
    negatives, give no rows. ``folder`` is a fresh shared folder.
    """
    usable = F.col("label").isNotNull() & F.col("vector").isNotNull() & F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                          F.col("vector").cast("array<double>")).where(usable)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    rows = stored(rows, f"{folder}/rows")
    counted = rows.agg(F.count("*"), F.count_if(anchor)).first()
    if not counted[1]:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                     "positive_score long, negative_score long")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = stored(rows.withColumn("square", square).repartitionByRange(-(-counted[0] // BUCKET), F.desc("square"), "vec_id")
                  .drop("square").withColumn("bucket", F.spark_partition_id()), f"{folder}/buckets")
    buckets, visits = rows.agg(F.max("bucket")).first()[0] + 1, -(-counted[1] // VISITORS)

    anchors = rows.where(anchor).select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    every = anchors.select("anchor_id", F.col("anchor_id").alias("positive_id"), "label", "vector",
                           F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    liked = best_rows(rows, every, True, positives, buckets, visits, f"{folder}/positives").select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    goals = liked.join(anchors, "anchor_id").select(
        "anchor_id", "positive_id", "label", "vector",
        F.ceil(F.col("positive_score") * least_percent / 100).cast("double").alias("low"),
        F.col("positive_score").cast("double").alias("high"))
    found = best_rows(rows, goals, False, negatives, buckets, visits, f"{folder}/negatives")
    return found.join(liked, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
