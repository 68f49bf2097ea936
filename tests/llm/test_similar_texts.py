"""Similar documents, benchmark passages and near vectors against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from loanrisk.llm import decontamination, nearest, shingle_join
from loanrisk.llm.components import connected_components


def _groups(texts):
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    smallest = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and smallest[a] < smallest[b]:
                    smallest[b], changed = smallest[a], True
    return {key: (len(sets[key]), smallest[key]) for key in sets}


def test_groups_of_similar_documents(spark, made_up, folder):
    rng = random.Random(8)
    texts = {r.doc_id: r.text for r in made_up.where("doc_id < 30").collect()}
    for base in range(12):  # near copies around the bound, of short and long texts
        words = [f"w{rng.randrange(900)}" for _ in range(rng.choice([8, 14, 40, 200]))]
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randrange(1 + len(words) // 25)):
                copy[rng.randrange(len(copy))] = "changed"
            texts[100 + len(texts)] = " ".join(copy[rng.randrange(2):])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = shingle_join.similar_documents(docs, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(texts)


@pytest.mark.parametrize("links, found", [
    ([], {}),
    ([(4, 4)], {}),
    ([(2, 1), (3, 1), (3, 1), (7, 5)], {1: 1, 2: 1, 3: 1, 5: 5, 7: 5}),
    ([(i, i + 1) for i in range(20)] + [(40, 30), (40, 31), (32, 31)], {**dict.fromkeys(range(21), 0), **dict.fromkeys((30, 31, 32, 40), 30)}),
], ids=["none", "itself", "stars", "chains"])
def test_components_of_links(spark, folder, links, found):
    rows = connected_components(spark.createDataFrame(links, "a long, b long"), folder).collect()
    assert sorted((r.id, r.component) for r in rows) == sorted(found.items())


def test_similar_sets_always_share_a_key():
    """Few segments force deletions and single shingles too."""
    rng, common = np.random.default_rng(5), np.zeros(1 << shingle_join.COUNT_BITS, np.int64)
    for density in (0.02, 0.1, 0.5):
        for size in [4, 5, 7, 8, 11, 15, 16, 30, 63, 64, 200] * 20:
            ours = np.unique(rng.integers(0, 2**63, size).astype(np.uint64) * np.uint64(2))
            gone = rng.integers(0, size // 5 + 1)
            theirs = rng.permutation(ours)[gone:]
            keys = [shingle_join.subset_keys(np.sort(x), common, density) for x in (ours, theirs)]
            assert np.intersect1d(*keys).size, (density, size, gone)


def test_sets_of_one_and_two_segments_share_a_key():
    """Twelve shingles in one segment, against the same and three more, of which one has a segment of its own."""
    common = np.zeros(1 << shingle_join.COUNT_BITS, np.int64)
    ours = np.arange(12, dtype=np.uint64) + np.uint64(1 << 20)
    theirs = np.sort(np.concatenate([ours, np.array([5, 6, 2**64 - 9], np.uint64)]))
    assert np.intersect1d(*(shingle_join.subset_keys(x, common, 0.04) for x in (ours, theirs))).size


def test_benchmark_words_are_hit_wherever_a_window_occurs(spark, folder):
    rng = random.Random(5)
    docs = {i: " ".join(rng.choice("aAbBc,d") for _ in range(rng.randrange(60))) if i % 9 else None for i in range(150)}
    items = [(1, "a b c"), (2, "bb"), (3, "a b c d a b c d a b c d a b"), (4, None), (5, "..."), (6, "c c"), (7, "a b c")]
    windows: dict = {}
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    for item, text in items:
        words = split(text)
        for start in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[start:start + 10]), set()).add(item)
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"), folder)
    for row in found.collect():
        words = split(docs[row.doc_id])
        hit, names = set(), set()
        for start in range(len(words)):
            for size in {len(w) for w in windows}:
                if start + size <= len(words) and tuple(words[start:start + size]) in windows:
                    hit |= set(range(start, start + size))
                    names |= windows[tuple(words[start:start + size])]
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names))


def test_near_vectors_have_exact_scores_and_high_recall(spark, folder):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 16)).round(3)
    vectors[300:360] = vectors[300]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16), (904, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(table, table.where("vec_id % 20 = 0"), folder).collect()
    scores, hits = vectors @ vectors.T, 0
    for query in range(0, 600, 20):
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 21))
        assert all(abs(r.score - scores[query, r.vec_id]) < 1e-9 for r in mine)
        best = sorted((i for i in range(600) if i != query), key=lambda i: (-round(scores[query, i], 9), i))[:20]
        hits += len({r.vec_id for r in mine} & set(best))
    assert hits / 600 >= 0.9
    assert {r.query_id for r in found} == set(range(0, 600, 20))


def test_few_vectors_are_all_found(spark, folder, monkeypatch):
    """Ten vectors of very different lengths: each finds the nine others, also when queries are dealt over blocks."""
    monkeypatch.setattr(nearest, "QUERY_GROUP", 3)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(10, 8)) * 10.0 ** rng.integers(-3, 4, 10)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(table, table, folder).orderBy("query_id", "rank").collect()
    scores = vectors @ vectors.T
    assert [(r.query_id, r.vec_id) for r in found] == [
        (q, v) for q in range(10) for v in sorted(set(range(10)) - {q}, key=lambda v: -scores[q, v])]


def test_a_long_vector_leaves_the_others_cells_apart():
    vectors = np.random.default_rng(2).normal(size=(2000, 32))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    visited = [np.isin(nearest.own_cell(vectors, 0, longest), cells).mean()
               for longest in (1.0, 20.0) for cells in nearest.visited_cells(vectors[:50], 0)]
    assert np.mean(visited[50:]) < np.mean(visited[:50]) + 0.05
