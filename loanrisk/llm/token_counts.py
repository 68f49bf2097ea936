"""Tokens per document of flat token files that have no index.

A flat file is nothing but token ids of one width; an end-of-document id closes
each document. Blocks of a file are searched for that id independently; a
running maximum and a running sum over the short block summaries then tell each
block where the document open at its start began and how many ended before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.llm.storage import one_row_per_task, open_store, stored
from loanrisk.session import new_run_folder

#: Ids per block.
BLOCK_IDS = 4 << 20


def count_tokens(spark: SparkSession, folder: str, files: list[str], end_id: int, dtype: str = "<u2",
                 block_ids: int = BLOCK_IDS) -> DataFrame:
    """Tokens of every document in ``files`` of ``folder``: ``file``, ``document`` (from 0, in
    file order) and ``n_tokens``, with the end id.

    Ids after a file's last end id are a document of their own that isn't closed.
    An empty file has no documents.
    """
    width = np.dtype(dtype).itemsize
    store, root = open_store(folder)
    sizes = {f: store.get_file_info(f"{root}/{f}").size // width for f in files}
    blocks = [(f, b, b * block_ids, min(block_ids, size - b * block_ids), size)
              for f, size in sizes.items() for b in range(-(-size // block_ids))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(f"{root}/{row['file']}") as source:
                ids = np.frombuffer(source.read_at(width * row["ids"], width * row["first"]), dtype)
            ends = np.flatnonzero(ids == end_id) + 1 + row["first"]
            if row["first"] + row["ids"] == row["size"] and (not len(ends) or ends[-1] != row["size"]):
                ends = np.append(ends, row["size"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["file"]]), pa.array([row["block"]], pa.int64()), pa.array([len(ends)], pa.int64()),
                 pa.array([ends[-1] if len(ends) else None], pa.int64()), pa.array([ends], pa.list_(pa.int64()))],
                ["file", "block", "ended", "last_end", "ends"])

    found = stored(
        one_row_per_task(spark, blocks, "file string, block long, first long, ids long, size long").mapInArrow(
            scan, "file string, block long, ended long, last_end long, ends array<long>"),
        new_run_folder(spark, "token-counts"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select(
        "file", "block",
        F.coalesce(F.sum("ended").over(before), F.lit(0)).alias("documents_before"),
        F.coalesce(F.max("last_end").over(before), F.lit(0)).alias("open_since"))
    ends = found.join(carried, ["file", "block"])
    # Each end, less the one before it: the first of a block closes what earlier blocks left open.
    starts = F.concat(F.array("open_since"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0))))
    return ends.where("ended > 0").select(
        "file", "documents_before", F.posexplode(F.zip_with("ends", starts, lambda end, start: end - start))
    ).select("file", (F.col("documents_before") + F.col("pos")).alias("document"), F.col("col").alias("n_tokens"))
