"""Documents made up for the tests, with NULL, empty, repeated and long texts."""

from __future__ import annotations

import os
import random
import tempfile

import pytest


@pytest.fixture(scope="session")
def made_up(spark):
    rng = random.Random(3)
    words = ["the", "Of", "and,", "hearth.", "stone", "über", "ñandú", "river", "12", "don't", "lamp", "中文"]
    long = " ".join(rng.choice(words) + str(rng.randrange(400)) for _ in range(6000))
    texts = [None, "", "   ", "one", "two  spaces\n\nand\ttabs ", "same text as the next one here", "same text as the next one here",
             long, long + " end", "<|endoftext|> </s> ▁mark"]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randrange(40))) for _ in range(60)]
    rows = [(i, text, "x", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, items string, source string").repartition(3)


@pytest.fixture
def folder():
    return os.path.join(tempfile.mkdtemp(prefix="text-tests-"), "run")


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
