"""Nearest vectors by inner product, with multiprobe p-stable hashing.

Vectors are scaled by the upper norm of their band, a range of norms, and lengthened
by one component so that all have norm 1. Within a band that makes the largest inner
product the smallest distance, and a few very long vectors don't crowd the others
together. Each table cuts a few random projections into slots; a cell is one slot of
each. A query visits cells in the order of the chance that a near vector lies there,
until the chances add up to ``MASS``, and the candidates of all tables are ranked by
their exact products. A query that finds too few this way visits every cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.llm.storage import stored
from loanrisk.session import new_run_folder
from loanrisk.sources.tables import read_table

#: Tables, projections per table, and slots per projection.
TABLES, PROJECTIONS, SLOTS = 2, 4, 6
#: Slot width and the distance at which near vectors are expected, for vectors of norm 1.
WIDTH, REACH = 1.1, 1.1
#: Chance of a near vector lying in the visited cells of one table.
MASS = 0.88
#: Longest against shortest norm of a band.
BAND = 1.2
#: Vectors and queries of a cell that one task compares, about.
GROUP, QUERY_GROUP = 4096, 32768
_CELLS = np.array(list(product(range(SLOTS), repeat=PROJECTIONS)))


def _positions(vectors: np.ndarray, table: int, longest: float | None = None) -> np.ndarray:
    """Projections in slots: of queries, or of vectors of which the ``longest`` has that norm."""
    rng = np.random.default_rng(table)
    directions = rng.normal(size=(PROJECTIONS, vectors.shape[1] + 1))
    norms = np.maximum(np.linalg.norm(vectors, axis=1), np.finfo(float).tiny)
    if longest is not None:
        bands = np.floor(np.log(np.maximum(longest / norms, 1)) / np.log(BAND))
        norms = np.maximum(longest / BAND ** bands, norms)
    scaled = vectors / norms[:, None]
    rest = np.sqrt(np.maximum(1 - (scaled ** 2).sum(1), 0))
    return np.column_stack([scaled, rest]) @ directions.T / WIDTH + SLOTS / 2 + rng.uniform(-0.5, 0.5, PROJECTIONS)


def _normal_below(x: np.ndarray) -> np.ndarray:
    """Close approximation of the normal distribution function."""
    return 1 / (1 + np.exp(-1.5976 * x - 0.07056 * x ** 3))


def visited_cells(vectors: np.ndarray, table: int) -> list[np.ndarray]:
    """The cells each query visits, likeliest first."""
    bounds = np.arange(1.0, SLOTS)[None, None, :] - _positions(vectors, table)[:, :, None]
    below = _normal_below(bounds * WIDTH / REACH)
    slots = np.diff(below, axis=2, prepend=0, append=1)  # the outer slots are open
    chance = np.prod([slots[:, k, _CELLS[:, k]] for k in range(PROJECTIONS)], axis=0)
    order = np.argsort(-chance, axis=1)
    reached = np.cumsum(np.take_along_axis(chance, order, 1), axis=1)
    return [cells[:np.searchsorted(sums, MASS) + 1] for cells, sums in zip(order, reached)]


def _in_cells(batches: Iterator[pa.RecordBatch], tables: int, cells_of) -> Iterator[pa.RecordBatch]:
    """A row for every table and every cell that ``cells_of`` gives a vector there."""
    for batch in batches:
        for part in (batch.slice(i, GROUP) for i in range(0, len(batch), GROUP)):
            vectors = np.stack(part.column("vector").to_numpy(zero_copy_only=False))
            for table in range(tables):
                cells = cells_of(vectors, table)
                rows = np.repeat(np.arange(len(part)), [len(c) for c in cells])
                cell = table * len(_CELLS) + np.concatenate(cells)
                yield pa.RecordBatch.from_arrays([pa.array(cell), *(part.column(c).take(pa.array(rows)) for c in (
                    "id", "vector"))], ["cell", "id", "vector"])


def own_cell(vectors: np.ndarray, table: int, longest: float) -> np.ndarray:
    """The one cell of each vector."""
    slots = np.clip(np.floor(_positions(vectors, table, longest)), 0, SLOTS - 1).astype(int)
    return (slots @ SLOTS ** np.arange(PROJECTIONS)[::-1])[:, None]


def _every_cell(vectors: np.ndarray, table: int) -> np.ndarray:
    return np.broadcast_to(np.arange(len(_CELLS)), (len(vectors), len(_CELLS)))


def _rank(queries: pd.DataFrame, vectors: pd.DataFrame, best: int) -> pd.DataFrame:
    """The ``best`` vectors of a cell for each query that visits it."""
    if queries.empty or vectors.empty:
        return pd.DataFrame({"query": [], "found": [], "score": []})
    vectors = vectors.sort_values("id")
    ids, table = vectors["id"].to_numpy(), np.stack(vectors["vector"]).astype(np.float64)
    found = []
    for start in range(0, len(queries), 512):
        part = queries.iloc[start:start + 512]
        scores = np.stack(part["vector"]).astype(np.float64) @ table.T
        order = np.argsort(-scores, axis=1, kind="stable")[:, :best]
        found.append(pd.DataFrame({"query": np.repeat(part["id"].to_numpy(), order.shape[1]), "found": ids[order].ravel(),
                                   "score": np.take_along_axis(scores, order, 1).ravel()}))
    return pd.concat(found)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, folder: str, best: int = 20) -> DataFrame:
    """The ``best`` nearest of ``vectors`` for each of ``queries`` (both ``vec_id``, ``embedding``).

    Returns ``query_id``, ``rank`` (from 1; ties go to the smaller id), ``vec_id`` and ``score``. A
    query doesn't find its own id. Vectors that are NULL, all zero, or hold NULL or non-finite
    components take no part, nor do those of another length than most. Copies of a vector are
    compared once; of each, the smallest ids that can be among the results are kept.
    """
    size = vectors.groupBy(F.size("embedding").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(
            (F.size(vector) == size.n) & fine & F.exists(vector, lambda x: x != 0))

    copies = Window.partitionBy("vector").orderBy("vec_id")
    kept = stored(usable(vectors).dropDuplicates(["vec_id", "vector"]).select(
        "vec_id", "vector", F.row_number().over(copies).alias("copy"), F.first("vec_id").over(copies).alias("id")
    ).where(F.col("copy") <= best + 1), f"{folder}/vectors")
    distinct = kept.where("copy = 1").select("id", "vector")
    asked = stored(usable(queries).alias("q").join(distinct.alias("d"), "vector", "left").select(
        "vec_id", F.coalesce("id", -1 - F.col("vec_id")).alias("id"), "vector"), f"{folder}/queries")
    norm = distinct.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    if norm is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    layout = "cell long, id long, vector array<double>"
    index = stored(distinct.mapInArrow(
        lambda b: _in_cells(b, TABLES, partial(own_cell, longest=norm ** 0.5)), layout), f"{folder}/index")
    # Full cells are split, and visitors of a split cell go to each part. There are few cells. Queries are dealt
    # over blocks, and each block meets every part.
    parts = F.create_map(*(F.lit(x) for cell, n in index.groupBy("cell").count().collect() if n > GROUP
                           for x in (cell, -(-n // GROUP))), F.lit(-1), F.lit(1))
    parts = F.coalesce(parts[F.col("cell")], F.lit(1))
    questions = asked.select("id", "vector").dropDuplicates(["id"])
    blocks = max(1, -(-questions.count() // QUERY_GROUP))
    index = index.withColumn("part", F.pmod(F.xxhash64("id"), parts)).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "found")

    def best_of(ranked: DataFrame) -> DataFrame:
        return ranked.dropDuplicates(["query", "found"]).withColumn("place", F.row_number().over(by_score)).where(
            F.col("place") <= best + 1).drop("place")

    def search(some: DataFrame, tables: int, cells_of) -> DataFrame:
        probes = some.mapInArrow(lambda b: _in_cells(b, tables, cells_of), layout).withColumn(
            "part", F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1))).withColumn(
            "block", F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)))
        keys = ["cell", "part", "block"]
        return best_of(probes.groupBy(*keys).cogroup(index.where(F.col("cell") < tables * len(_CELLS)).groupBy(*keys)).applyInPandas(
            lambda q, v: _rank(q, v, best + 1), "query long, found long, score double"))

    likely = stored(search(questions, TABLES, visited_cells), f"{folder}/likely")
    served = likely.groupBy(F.col("query").alias("id")).count().where(F.col("count") > best)
    # One table holds every vector.
    top = best_of(likely.union(search(questions.join(served, "id", "left_anti"), 1, _every_cell)))
    results = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return asked.select(F.col("vec_id").alias("query_id"), F.col("id").alias("query")).join(top, "query").join(
        kept.select(F.col("id").alias("found"), "vec_id"), "found").where("vec_id <> query_id").select(
        "query_id", F.row_number().over(results).alias("rank"), "vec_id", "score").where(F.col("rank") <= best)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), new_run_folder(spark, "nearest-vectors"))
