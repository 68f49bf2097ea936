"""Hard negatives against all inner products of small tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanrisk.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<double>, rank string"


def brute_force(rows, is_anchor, positives=5, negatives=5):
    rows = [r for r in rows if r[1] is not None and r[2] is not None
            and all(x is not None and np.isfinite(x) for x in r[2])]
    found = set()
    for anchor, label, vector, _ in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-int(sum(a * b for a, b in zip(vector, other[2]))), other[0], other[1])
                        for other in rows if other[0] != anchor)
        for high, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 80 * -high <= 100 * -s[0] <= 100 * -high]
            found |= {(anchor, positive, i + 1, n[1], -high, -n[0]) for i, n in enumerate(near[:negatives])}
    return found


def table(seed, size, dims=8, spread=20):
    """Vectors of very different lengths, with many copies, zeros and unusable rows."""
    rng = random.Random(seed)
    rows = []
    for i in range(size):
        scale = rng.choice([1, 3, 30])
        vector = [float(rng.randrange(-spread, spread) * scale) for _ in range(dims)]
        rows.append((i, rng.randrange(3), rows[-1][2] if i % 3 == 1 else vector, "x"))
    odd = [None, [None] * dims, [float("nan")] * dims, [float("inf")] + [0.0] * (dims - 1), [0.0] * dims, [5.0, 6.0], []]
    rows += [(size + i, 1, vector, None) for i, vector in enumerate(odd)] + [(size + 10, None, [1.0] * dims, "x")]
    return rows


@pytest.mark.parametrize("bucket, visitors", [(1 << 15, 1 << 13), (40, 7)])
def test_equals_brute_force(spark, folder, monkeypatch, bucket, visitors):
    monkeypatch.setattr(hard_negatives, "BUCKET", bucket)
    monkeypatch.setattr(hard_negatives, "VISITORS", visitors)
    rows = table(4, 300)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.mine_hard_negatives(docs, F.col("vec_id") % 10 == 0, folder).collect()
    wanted = brute_force(rows, lambda i: i % 10 == 0)
    assert len(found) == len(wanted) > 200
    assert {tuple(r) for r in found} == wanted


def test_repeated_rows_count_once_and_small_tables_work(spark, folder):
    rows = table(5, 12)
    docs = spark.createDataFrame(rows + rows, SCHEMA)
    found = hard_negatives.mine_hard_negatives(docs, F.col("vec_id") % 2 == 0, f"{folder}/a").collect()
    assert sorted(map(tuple, found)) == sorted(brute_force(rows, lambda i: i % 2 == 0))
    for some in (docs.limit(0), docs.where("vec_id = 0"), docs.where("label is null")):
        assert hard_negatives.mine_hard_negatives(some, F.col("vec_id") >= 0, f"{folder}/{id(some)}").collect() == []


def test_ranges_never_lose_a_row_that_reaches_the_score():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(2000, 4))
    rows *= rng.uniform(0.9, 1, (2000, 1)) / np.linalg.norm(rows, axis=1)[:, None]
    anchors = rng.normal(size=(50, 4))
    products = anchors @ rows.T
    least = np.sort(products, axis=1)[:, -10]
    visited = 0
    for anchor, places, scores in hard_negatives.Bucket(rows).scores(anchors, least):
        assert set(np.flatnonzero(products[anchor] >= least[anchor])) <= set(places.tolist())
        assert np.allclose(scores, products[anchor, places])
        visited += len(places)
    assert visited < products.size / 2
