"""Byte-level BPE against the tiktoken library and exact round trips."""

from __future__ import annotations

import hashlib
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from loanrisk.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks(tokenizers):
    return f"{tokenizers}/byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(ranks),
                             special_tokens={})


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 70_000), st.integers(0, 3)), max_size=200))
def test_queue_gives_the_lowest_rank_and_leftmost_position(entries):
    queue, left = byte_pairs.RankQueue(70_001), []
    for rank, position in entries:
        queue.push(rank, position)
        left.append((rank, position))
        if position == 3:
            assert queue.pop() == min(left)
            left.remove(min(left))
    assert [queue.pop() for _ in left] == sorted(left)
    assert not queue.top and not any(queue.words) and not queue.buckets


def test_ids_equal_the_library_for_every_character(ranks, library):
    coder = byte_pairs.BytePairs(byte_pairs.read_ranks(ranks))
    every = [chr(i) for i in range(0x30000) if not 0xD800 <= i < 0xE000]
    for start in range(0, len(every), 500):
        text = "a ".join(every[start:start + 500]) + " ".join(every[start:start + 500])
        assert coder.encode(text).tolist() == library.encode_ordinary(text)


def test_ids_equal_the_library_for_mixed_and_very_long_words(ranks, library):
    rng = random.Random(5)
    coder = byte_pairs.BytePairs(byte_pairs.read_ranks(ranks))
    texts = ["a" * 5000, "abab" * 3000, "".join(rng.choice("etaoin") for _ in range(60_000)), "=-" * 4000 + " " * 999]
    texts += ["".join(rng.choice("the ing'sé中 \n\t.,12") for _ in range(rng.randrange(300))) for _ in range(500)]
    for text in texts:
        ids = coder.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        assert coder.decode(ids).decode() == text


def test_texts_cut_in_several_steps_give_the_same_ids(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "CUT_WORDS", 7)
    monkeypatch.setattr(byte_pairs, "KNOWN_BYTES", 20)
    text = "Some words, 12 marks and   spaces that aren't cut at once. " * 5
    assert byte_pairs.BytePairs(byte_pairs.read_ranks(ranks)).encode(text).tolist() == library.encode_ordinary(text)


def test_documents_with_odd_texts_and_clashing_columns(spark, made_up, ranks, library):
    docs = made_up.withColumnsRenamed({"items": "ids", "source": "decoded"})
    docs = docs.union(docs.where("doc_id < 8"))  # repeated rows
    found = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, ranks), ranks).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(found) == docs.count()
    for row in found:
        assert row.ids == library.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded).decode() == texts[row.doc_id]
    assert byte_pairs.encode_documents(docs.limit(0), ranks).collect() == []


def test_digests_of_a_table(spark, made_up, ranks, library, folder):
    made_up.write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r for r in byte_pairs.token_digests(spark, folder).collect()}
    for row in made_up.collect():
        ids = library.encode_ordinary(row.text or "")
        assert found[row.doc_id].n_tokens == len(ids)
        assert found[row.doc_id].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[row.doc_id].decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
