"""Byte-level BPE: texts to token ids and back, also for words of any length.

A split pattern cuts the text; each cut is merged on its own, always at the
pair of neighbours with the lowest rank. A queue of ranks finds that pair: a
bitmap over all ranks, with a coarser bitmap above it, leads to the lowest rank in
use in two steps, so a word of n bytes takes about n steps however long it is.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.storage import open_store
from loanrisk.llm.token_store import text_slices
from loanrisk.sources.tables import read_table

#: How texts are cut before merging: contractions, letters, digits, other marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of the words that a worker keeps with their ids before it starts afresh.
KNOWN_BYTES = 8 << 20
#: Longer words are merged each time they come up.
KNOWN_WORD = 256
#: Words cut from a text at a time.
CUT_WORDS = 1 << 18


class RankQueue:
    """Positions filed under ranks below ``size``; the lowest rank leaves first, and in it the leftmost position.

    ``words`` hold a bit for every rank in use, and ``top`` a bit for every word that isn't zero.
    """

    def __init__(self, size: int) -> None:
        self.width = max(1, (size.bit_length() + 1) // 2)
        self.bits = [1 << i for i in range(1 << self.width)]
        self.words = [0] * ((size >> self.width) + 1)
        self.top = 0
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        if rank in self.buckets:
            heappush(self.buckets[rank], position)
            return
        self.buckets[rank] = [position]
        word = rank >> self.width
        self.words[word] |= self.bits[rank & len(self.bits) - 1]
        self.top |= 1 << word

    def pop(self) -> tuple[int, int]:
        place = (self.top & -self.top).bit_length() - 1
        word = self.words[place]
        lowest = word & -word
        rank = place << self.width | lowest.bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        del self.buckets[rank]
        self.words[place] = word ^ lowest
        if word == lowest:
            self.top &= self.top - 1
        return rank, bucket[0]


class BytePairs(dict):
    """Encodes and decodes with a table of token ranks. The dictionary holds the ids of words seen before."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        super().__init__()
        self.ranks, self.pattern, self.held = ranks, regex.compile(pattern), 0
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.queue = RankQueue(max(ranks.values(), default=0) + 1)

    def __missing__(self, word: str) -> tuple[int, ...]:
        raw = word.encode()
        whole = self.ranks.get(raw)
        ids = tuple(self.merge(raw)) if whole is None else (whole,)
        if len(raw) <= KNOWN_WORD:
            if self.held > KNOWN_BYTES:
                self.clear()
                self.held = 0
            self[word] = ids
            self.held += len(raw)
        return ids

    def merge(self, raw: bytes) -> list[int]:
        """Ids of one cut of the text. Parts form a linked list, each known by the place it starts at."""
        size, rank_of, queue = len(raw), self.ranks.get, self.queue
        ends, before = list(range(1, size + 2)), list(range(-1, size))
        # The rank that each part would merge with its successor at.
        filed = [rank_of(raw[start:start + 2]) for start in range(size - 1)] + [None]
        for start, rank in enumerate(filed):
            if rank is not None:
                queue.push(rank, start)
        while queue.top:
            rank, start = queue.pop()
            if filed[start] != rank:
                continue  # one of the two parts has been merged since
            middle = ends[start]
            end = ends[start] = ends[middle]
            before[end] = start
            filed[middle] = filed[start] = None
            if end < size and (rank := rank_of(raw[start:ends[end]])) is not None:
                filed[start] = rank
                queue.push(rank, start)
            if start:
                left = before[start]
                filed[left] = rank = rank_of(raw[left:end])
                if rank is not None:
                    queue.push(rank, left)
        ids, start = [], 0
        while start < size:
            ids.append(rank_of(raw[start:ends[start]]))
            start = ends[start]
        return ids

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= CUT_WORDS:
            return np.fromiter(chain.from_iterable(map(self.__getitem__, self.pattern.findall(text))), np.int32)
        words = (match[0] for match in self.pattern.finditer(text))
        parts = [np.zeros(0, np.int32)]
        while cut := list(islice(words, CUT_WORDS)):
            parts.append(np.fromiter(chain.from_iterable(map(self.__getitem__, cut)), np.int32))
        return np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_coders: dict[str, BytePairs] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """The token ranks of a file that holds a base64 token and its rank on each line."""
    store, place = open_store(path)
    with store.open_input_stream(place) as file:
        lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def byte_pairs(path: str) -> BytePairs:
    """The worker's coder for the ranks in ``path``."""
    if path not in _coders:
        _coders[path] = BytePairs(read_ranks(path))
    return _coders[path]


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole ``text``, for every row of ``docs``.

    NULL and empty texts have no ids. Rows with equal ``doc_id`` or text each give a row; other columns
    aren't read. ``ranks`` is a rank file that every executor can read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(ranks)
        for part in (part for batch in batches for part in text_slices(batch)):
            coded = [coder.encode(text or "") for text in part.column("text").to_pylist()]
            offsets = np.cumsum([0, *map(len, coded)]).astype(np.int32)
            ids = np.concatenate([np.zeros(0, np.int32), *coded])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``decoded``, the bytes that the ids stand for. NULL ids give no bytes."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(ranks)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                rows = (part.column("ids")[i] for i in range(len(part)))
                decoded = [coder.decode(row.values.to_numpy()) if row.is_valid else b"" for row in rows]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())],
                                                 ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def token_digests(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Tokens per document, with digests of its ids and of the text they decode to.

    ``ranks`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = decode_documents(encode_documents(read_table(spark, data_dir, "documents"), ranks), ranks)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
