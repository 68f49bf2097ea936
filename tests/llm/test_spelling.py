"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from loanrisk.llm import spelling


def brute_force(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    words = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    found = {}
    for word, n in words.items():
        others = sorted((-words[other], other) for other in words if near(word, other))
        form = others[0][1] if others and -others[0][0] >= 2 * n else None
        found[word] = [form, word, n, len(others), words[form] if form else None]
    for row in found.values():
        while found[row[1]][0]:
            row[1] = found[row[1]][0]
    return {(word, *row) for word, row in found.items()}


def made_up_texts(seed, size):
    """Misspelled made-up words: chains of edits, repeated letters, capitals and accents."""
    rng = random.Random(seed)
    stems = ["aaaaa", "abcabc", "mellow", "Ñandús", "straße", "été×été", "ÿÿÿÿÿÿ"]
    stems += ["".join(rng.choice("abcÉé") for _ in range(rng.randrange(4, 8))) for _ in range(60)]
    for _ in range(size):
        word = rng.choice(stems)
        for _ in range(rng.randrange(3)):
            place = rng.randrange(len(word))
            word = word[:place] + rng.choice(["", "b", "é", word[place] * 2]) + word[place + 1:] or "x"
        stems.append(word)
    return [None, "", "12 ,.", "q" * 3000, ("q" * 2999 + " ") * 4,
            "onwards " * 20 + "onwrds " * 9 + "onwds " * 4] + [
        " ".join(rng.choice(stems) for _ in range(rng.randrange(60))) for _ in range(200)]


@pytest.mark.parametrize("most_blocks", [1 << 19, 1])
def test_equals_comparing_all_words(spark, folder, monkeypatch, most_blocks):
    monkeypatch.setattr(spelling, "MOST_BLOCKS", most_blocks)  # overfull filters must not change the result
    monkeypatch.setattr(spelling, "COUNTED", 50)
    texts = made_up_texts(2, 500)
    docs = spark.createDataFrame([(t, "x", None) for t in texts], "text string, word string, n string").repartition(4)
    found = spelling.spelling_variants(docs, folder).collect()
    wanted = brute_force(texts)
    assert len(found) == len(wanted) > 200
    assert {tuple(r) for r in found} == wanted
    assert sum(r.root not in (r.word, r.form) for r in found) > 2


def test_no_texts_have_no_words(spark, folder):
    docs = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(docs, f"{folder}/a").collect() == []
    docs = spark.createDataFrame([(None,), ("short",)], "text string")
    assert spelling.spelling_variants(docs, f"{folder}/b").collect() == []


def test_filters_hold_all_their_words_and_few_others(spark):
    words = [f"{a}{b}{c}{d}xyz" for a in "abcdefghij" for b in "abcdefghij" for c in "klmnopqrst" for d in "klmnopqrst"]
    vocabulary = spark.createDataFrame([(w, len(w)) for w in words[::2]], "word string, length long")
    (blocks,) = spelling.build_filters(vocabulary).values()
    codes = np.array([list(map(ord, w)) for w in words], np.uint32)
    inside = spelling.held(blocks, spelling._terms(codes, np.arange(7)).sum(axis=1, dtype=np.uint64))
    assert inside[::2].all() and inside[1::2].mean() < 0.02
