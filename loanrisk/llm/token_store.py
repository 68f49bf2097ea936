"""Compressed token files: documents as Simple-8b coded ids, in ascending document order.

A file holds, in this order: the magic bytes; the coded 64-bit words of all
blocks; the number of words, then the number of ids of every block; the document
ids, then the number of ids of every document; and three counts (words, blocks,
documents). All numbers are little-endian 64-bit integers. All ids of a file run on without gaps; a document
ends with its end id.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm import simple8b
from loanrisk.llm.storage import one_row_per_task, open_store, stored
from loanrisk.llm.word_ids import word_ids
from loanrisk.session import new_run_folder
from loanrisk.sources.tables import read_table

MAGIC = b"TOKENS8B"
MANIFEST = "file string, first_doc_id long, documents long, tokens long"
#: Ids decoded at a time when a file is read.
READ_IDS = 4 << 20


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` so that no part with several rows holds over ``limit`` bytes of text."""
    sizes = np.diff(np.frombuffer(batch.column(column).cast(pa.large_string()).buffers()[1], np.int64,
                                  len(batch) + 1)) if len(batch) else np.zeros(0, np.int64)
    start, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if row > start and held + size > limit:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < len(batch):
        yield batch.slice(start)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Code every document's whole text with the tokenizer file ``tokenizer`` into ``folder``.

    Files follow each other in ascending ``doc_id`` (NULL first; equal ids in any
    order); NULL and empty texts give the end id alone. Returns the manifest:
    one row per file. The tokenizer must drop white space.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.tokens"
        doc_ids, lengths, block_words, block_ids = [], [], [], []
        coder = word_ids(tokenizer)
        with store.open_output_stream(f"{root}/{name}") as out:
            out.write(MAGIC)
            for batch in batches:
                for part in text_slices(batch):
                    ids, per_text = coder.encode(part.column("text").to_pylist(), end_id)
                    words, sizes = simple8b.encode(ids)
                    out.write(words.astype("<u8").tobytes())
                    in_blocks = np.full(len(sizes), simple8b.BLOCK)
                    in_blocks[-1] = len(ids) - simple8b.BLOCK * (len(sizes) - 1)
                    block_words.append(sizes)
                    block_ids.append(in_blocks)
                    doc_ids.append(part.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False))
                    lengths.append(per_text)
            if doc_ids:
                tables = [np.concatenate(x).astype("<i8") for x in (block_words, block_ids, doc_ids, lengths)]
                for table in tables:
                    out.write(table.tobytes())
                out.write(np.array([tables[0].sum(), len(tables[0]), len(tables[2])], "<i8").tobytes())
        if doc_ids:
            yield pa.RecordBatch.from_pylist([{
                "file": name, "first_doc_id": int(tables[2][0]), "documents": len(tables[2]),
                "tokens": int(tables[3].sum())}],
                pa.schema([("file", pa.string()), ("first_doc_id", pa.int64()), ("documents", pa.int64()),
                           ("tokens", pa.int64())]))
        else:
            store.delete_file(f"{root}/{name}")

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, MANIFEST), f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files in ``folder``: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    files = sorted(spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").collect(),
                   key=lambda f: (f.first_doc_id, f.tokens))
    starts = np.cumsum([0, *(f.tokens for f in files)]).tolist()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(f"{root}/{row['file']}") as source:
                yield from _documents(source, row["start"])

    return one_row_per_task(spark, [(f.file, s) for f, s in zip(files, starts)], "file string, start long").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")


def _documents(source: pa.NativeFile, start: int) -> Iterator[pa.RecordBatch]:
    """The documents of one file, decoded a run of blocks at a time."""
    size = source.size()

    def table(at: int, count: int) -> np.ndarray:
        return np.frombuffer(source.read_at(8 * count, at), "<i8")

    words, blocks, documents = table(size - 24, 3).tolist()
    at = len(MAGIC) + 8 * words
    block_words, block_ids = table(at, blocks), table(at + 8 * blocks, blocks)
    doc_ids, lengths = table(at + 16 * blocks, documents), table(at + 16 * blocks + 8 * documents, documents)
    offsets, ends = np.concatenate([[0], np.cumsum(block_words)]), np.cumsum(lengths)
    coded = np.cumsum(block_ids)
    held, block, doc = np.zeros(0, "<u4"), 0, 0
    while block < blocks:
        before = int(coded[block - 1]) if block else 0
        upto = max(block + 1, int(np.searchsorted(coded, before + READ_IDS, "right")))
        raw = source.read_at(8 * int(offsets[upto] - offsets[block]), len(MAGIC) + 8 * int(offsets[block]))
        held = np.concatenate([held, simple8b.decode(np.frombuffer(raw, "<u8")).astype("<u4")])
        block = upto
        whole = int(np.searchsorted(ends, coded[block - 1], "right"))
        if whole == doc:
            continue
        mine = lengths[doc:whole]
        cuts = np.concatenate([[0], np.cumsum(mine)])
        data = pa.py_buffer(held[:cuts[-1]].tobytes())
        ids = pa.Array.from_buffers(pa.binary(), len(mine), [None, pa.py_buffer((4 * cuts).astype("<i4")), data])
        yield pa.RecordBatch.from_arrays([pa.array(doc_ids[doc:whole]), pa.array(start + ends[doc:whole] - mine),
                                          pa.array(mine), ids], ["doc_id", "start", "n_tokens", "ids"])
        held, doc = held[cuts[-1]:], whole


def token_file_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Code all documents to token files, read the files back and sum up each document's ids:
    ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``. The tokenizer defaults to the word
    vocabulary in the folder that TOKENIZER_DIR names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_run_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer, end_id)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
