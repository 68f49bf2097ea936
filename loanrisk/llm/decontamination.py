"""Find and remove passages of benchmark items in training documents.

Each shard of documents gets a full-text index, in which all windows of the
benchmark's words are searched. Only words that the benchmark knows can be part
of a match, so the index holds the runs of such words that are long enough and
nothing else. Matches are merged into the spans to remove.

Words are runs of letters and digits after lower-casing A-Z; any character
outside ASCII belongs to a word. A window is ``WINDOW`` consecutive words of an
item; an item with fewer words is one window, and one without words has none.
"""

from __future__ import annotations

import pickle
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.fm_index import FmIndex
from loanrisk.llm.storage import open_store, stored
from loanrisk.llm.token_store import text_slices
from loanrisk.session import new_run_folder
from loanrisk.sources.tables import read_table

WINDOW = 10
#: Words of benchmark items that a task holds at a time.
BLOCK_WORDS = 1_000_000
_LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyz"
_FOLD = bytes(b if b >= 128 or b in _LETTERS else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


def _block(items: list[tuple[int, list[bytes]]]) -> dict:
    """The windows of ``items`` by length, as symbols, and the items each window comes from."""
    vocabulary: dict[bytes, int] = {}
    windows: dict[tuple, set] = {}
    for item_id, words in items:
        symbols = [vocabulary.setdefault(word, len(vocabulary) + 1) for word in words]
        for start in range(max(1, len(symbols) - WINDOW + 1)):
            windows.setdefault(tuple(symbols[start:start + WINDOW]), set()).add(item_id)
    by_length: dict[int, list] = {}
    for window in windows:
        by_length.setdefault(len(window), []).append(window)
    return {"vocabulary": vocabulary, "phrases": [
        (np.array(found), [sorted(windows[w]) for w in found]) for found in by_length.values()]}


def store_benchmark(benchmark: DataFrame, folder: str) -> list[str]:
    """Write the items' windows in blocks of bounded size to ``folder``; returns the file names.
    Items without id or words are left out."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)

        def save(items: list) -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.windows"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(pickle.dumps(_block(items)))
            return pa.RecordBatch.from_arrays([pa.array([name])], ["file"])

        items, held = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            words = split_words(row["text"])
            if row["item_id"] is None or not words:
                continue
            if items and held + len(words) > BLOCK_WORDS:
                yield save(items)
                items, held = [], 0
            items.append((row["item_id"], words))
            held += len(words)
        if items:
            yield save(items)

    files = benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(write, "file string")
    return [row.file for row in stored(files, f"{folder}/blocks").collect()]


class _Shard:
    """The words of some documents, and which of them benchmark windows cover."""

    def __init__(self, texts: list[str | None]) -> None:
        words = [split_words(text) for text in texts]
        self.counts = np.fromiter(map(len, words), np.int64, len(words))
        self.ends = np.cumsum(self.counts)
        self.words = words
        self.covered = np.zeros(int(self.counts.sum()), bool)
        self.items: dict[int, set] = {}

    def search(self, block: dict) -> None:
        known = block["vocabulary"]
        symbols = np.zeros(len(self.covered) + len(self.words), np.int64)
        at = 0
        for words in self.words:  # a 0 after each document
            symbols[at:at + len(words)] = [known.get(word, 0) for word in words]
            at += len(words) + 1
        shortest = min((phrases.shape[1] for phrases, _ in block["phrases"]), default=0)
        breaks = np.flatnonzero(symbols == 0)
        runs = np.diff(breaks, prepend=-1) > shortest
        if not shortest or not runs.any():
            return
        keep = np.repeat(runs, np.diff(breaks, prepend=-1))
        places, symbols = np.flatnonzero(keep), symbols[keep]
        index = FmIndex(symbols)
        change = np.zeros(len(self.covered) + 1, np.int64)
        for phrases, items in block["phrases"]:
            low, high = index.search(phrases)
            found = np.flatnonzero(high > low)
            if not len(found):
                continue
            sizes = (high - low)[found]
            rows = np.arange(sizes.sum()) + np.repeat(low[found] - (np.cumsum(sizes) - sizes), sizes)
            places_found = places[index.locate(rows)]
            documents = np.searchsorted(self.ends + np.arange(len(self.ends)), places_found, "right")
            starts = places_found - documents
            np.add.at(change, starts, 1)
            np.add.at(change, starts + phrases.shape[1], -1)
            pairs = np.unique(documents * len(phrases) + np.repeat(found, sizes))
            for document, phrase in zip((pairs // len(phrases)).tolist(), (pairs % len(phrases)).tolist()):
                self.items.setdefault(document, set()).update(items[phrase])
        self.covered |= np.cumsum(change)[:-1] > 0

    def spans(self, text: str, document: int) -> list[tuple[int, int]]:
        """Bytes of ``text`` from the first to the last word of every covered run."""
        end = self.ends[document]
        hit = self.covered[end - self.counts[document]:end]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
        words = [word.span() for word in _WORD.finditer(text.encode())]
        return [(words[a][0], words[b - 1][1]) for a, b in edges.reshape(-1, 2).tolist()]


def _searched(folder: str, files: list[str], batches: Iterator[pa.RecordBatch]
              ) -> Iterator[tuple[pa.RecordBatch, list, _Shard]]:
    store, root = open_store(folder)
    block, loaded = {}, ""
    for part in (part for batch in batches for part in text_slices(batch)):
        texts = part.column("text").to_pylist()
        shard = _Shard(texts)
        for file in files:
            if file != loaded:
                with store.open_input_stream(f"{root}/{file}") as source:
                    block, loaded = pickle.loads(source.read()), file
            shard.search(block)
        yield part, texts, shard


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, folder: str) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any window's occurrence),
    ``items`` (ids of the items with occurring windows, ascending) and ``spans`` (bytes to remove).

    ``folder`` is a fresh shared folder for the benchmark's windows. NULL text has no words.
    """
    files = store_benchmark(benchmark, folder)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts, shard in _searched(folder, files, batches):
            hits = np.diff(np.concatenate([[0], np.cumsum(shard.covered)])[shard.ends], prepend=0)
            spans = [[{"start": a, "end": b} for a, b in shard.spans(text, i)] if hits[i] else []
                     for i, text in enumerate(texts)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(shard.counts), pa.array(hits),
                 pa.array([sorted(shard.items.get(i, ())) for i in range(len(texts))], pa.list_(pa.int64())),
                 pa.array(spans, kind)], ["doc_id", "n_words", "n_hit", "items", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, n_words long, n_hit long, items array<long>, spans array<struct<start: long, end: long>>")


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, folder: str) -> DataFrame:
    """``docs`` with the covered spans cut out of ``text``; all columns and rows stay."""
    files = store_benchmark(benchmark, folder)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts, shard in _searched(folder, files, batches):
            for document in shard.items:
                raw, last, kept = texts[document].encode(), 0, []
                for start, end in shard.spans(texts[document], document):
                    kept.append(raw[last:start])
                    last = end
                texts[document] = b"".join([*kept, raw[last:]]).decode()
            yield part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(clean, docs.schema)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of passages of the benchmark, and of which items."""
    found = find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                                    new_run_folder(spark, "benchmark-windows"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
