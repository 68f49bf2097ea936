"""Documents whose sets of word shingles are similar, found exactly.

The universe of shingles is cut into segments by hash, with more segments for
larger size bands. Similar sets differ in few shingles, so most of their
segments hold the same subset: two sets link only if they share one of the
subsets indexed for each. A set indexes as few subsets as that guarantee allows,
and the cheapest: those with shingles that are rare in the corpus. A set whose
shingles fall into too few segments indexes each subset with its one-deletion
neighbourhood as well. Candidate pairs whose sizes or sketches already prove too
many differences fall away, and the others are compared in full.

Copies are one set. The members of a subset's posting list are compared with
one of them first; only members that this leaves in different components are
compared with each other. So large groups of near copies cost one comparison
per member, not per pair, and no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.llm.components import connected_components
from loanrisk.llm.storage import stored
from loanrisk.llm.token_store import text_slices
from loanrisk.llm.word_ids import KnownWords
from loanrisk.session import new_run_folder
from loanrisk.sources.tables import read_table

WORDS = 5
#: Linked sets share at least 4/5 of their union, so they differ in at most a quarter of either one's size.
SIMILARITY = (4, 5)
#: Bits of a set's sketch: which cells of the universe hold an odd number of its shingles.
SKETCH_BITS = 11
#: 64-bit parts of the shorter sketch that members of posting lists carry.
LIST_SKETCH = 16
#: Residues of document ids that tell which texts a comparison may need.
RESIDUES = 1 << 18
#: Bits of the table that counts shingles of the whole corpus.
COUNT_BITS = 20
_PRIME = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(32)


class _WordHashes(KnownWords):
    dtype = np.uint64

    def code(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        return hashes, np.arange(len(words)), np.ones(len(words), np.int64)


_hashes = _WordHashes()


def shingle_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's shingles (repeated ones too), and how many each text has.

    Words are what white space separates, with A-Z lower-cased. A text of fewer
    than ``WORDS`` words, but not none, is one shingle.
    """
    words, counts = _hashes.look_up([(text or "").encode().lower().split() for text in texts])
    ends = np.cumsum(counts)
    sizes = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    starts = np.arange(sizes.sum()) + np.repeat(ends - counts - (np.cumsum(sizes) - sizes), sizes)
    lengths = np.repeat(np.minimum(counts, WORDS), sizes)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    hashes = lengths.astype(np.uint64)
    for k in range(WORDS):
        hashes = hashes * np.uint64(_PRIME) + np.where(lengths > k, padded[starts + k], np.uint64(0))
    return _mix(hashes), sizes


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, ascending."""
    hashes, sizes = shingle_hashes(texts)
    for part in np.split(hashes, np.cumsum(sizes)[:-1]) if len(sizes) else ():
        yield np.unique(part)


def common_shingles(docs: DataFrame) -> np.ndarray:
    """About how often shingles occur in the corpus, by the top bits of their hash.

    Each task counts all of its shingles in a table of fixed size; the tables are added up in slices.
    """
    entries, slices = 1 << COUNT_BITS, 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(entries, np.int64)
        for part in (part for batch in batches for part in text_slices(batch)):
            hashes, _ = shingle_hashes(part.column("text").to_pylist())
            counts += np.bincount(hashes >> np.uint64(64 - COUNT_BITS), minlength=entries)
        yield pa.RecordBatch.from_arrays([pa.array(range(slices), pa.int64()), pa.array(
            [part.astype("<i8").tobytes() for part in np.split(counts, slices)])], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            sums[row["slice"]] = sums.get(row["slice"], 0) + np.frombuffer(row["counts"], "<i8")
        for number, counts in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([counts.tobytes()])], ["slice", "counts"])

    layout, table = "slice long, counts binary", np.zeros((slices, entries // slices), np.int64)
    for row in docs.select("text").mapInArrow(count, layout).repartition("slice").mapInArrow(add, layout).collect():
        table[row.slice] = np.frombuffer(row.counts, "<i8")
    return table.ravel()


def subset_keys(shingles: np.ndarray, common: np.ndarray, density: float = 0.5) -> np.ndarray:
    """Keys to index the set ``shingles`` (ascending hashes) under.

    Bands of sizes run from 4**k to 4**(k+1); a set also takes part in the next band if partners
    there can be similar. With ``density`` segments per shingle of the band's largest set, let u
    segments hold some of the set, and let d = size // 4 bound the differences to a partner.
    Each difference changes one segment, so of u > d subsets at least u - d are the partner's
    too, and the first d + 1 in an order that is the same for all sets contain a shared one.
    If u <= d for both, deletions catch a segment that differs by one shingle, and single
    shingles serve as segments besides: the first d + 1 of both sets contain a shared one. If u <= d
    for one set, it indexes all its subsets, so the other's first d + 1 contain one of them. Sets of less
    than 4 shingles have no similar set but their copies, hence no keys.
    """
    size = len(shingles)
    if size < 4:
        return np.zeros(0, np.uint64)
    band = (size.bit_length() - 1) // 2
    differences, keys = size // 4, []
    for scheme in (band, band + 1) if 5 * size >= 4 ** (band + 2) else (band,):
        segments = max(1, int(density * 4 ** (scheme + 1)))
        segment = ((shingles >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(segment, prepend=-1))
        sums = np.add.reduceat(_mix(shingles), starts)
        names = (segment[starts] * 64 + scheme).astype(np.uint64) * np.uint64(_PRIME)
        if len(starts) > differences:
            costs = np.minimum.reduceat(common[shingles >> np.uint64(64 - COUNT_BITS)], starts)
            subsets = _mix(sums ^ names)
            keys.append(subsets[np.lexsort((subsets, costs))[:differences + 1]])
            continue
        of = np.searchsorted(starts, np.arange(size), "right") - 1
        keys += [_mix(sums ^ names), _mix(sums[of] - _mix(shingles) ^ names[of]), shingles[:differences + 1]]
    return np.unique(np.concatenate(keys))


def digest_sets(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the set in two halves, its ``sketch`` and its ``keys``."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch)):
            sizes, first, second, odd, keys = [], [], [], [], []
            for shingles in shingle_sets(part.column("text").to_pylist()):
                sizes.append(len(shingles))
                first.append(int(shingles.sum(dtype=np.uint64)))
                second.append(int(_mix(shingles).sum(dtype=np.uint64)))
                odd.append(np.bincount(shingles >> np.uint64(64 - SKETCH_BITS), minlength=1 << SKETCH_BITS) & 1)
                keys.append(subset_keys(shingles, shared.value))
            sketches = np.packbits(np.array(odd, np.uint8), axis=1).view(np.int64)
            offsets = np.cumsum([0, *map(len, keys)])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(np.array(first, np.uint64).view(np.int64)),
                 pa.array(np.array(second, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * sketches.shape[1], pa.int32()),
                                          pa.array(sketches.ravel())),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                          pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)))],
                ["doc_id", "n_shingles", "first", "second", "sketch", "keys"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_shingles long, first long, second long, sketch array<long>, keys array<long>")


def _odd_cells(sketch: str, other: str, size: int) -> Column:
    return reduce(Column.__add__, (F.bit_count(F.col(sketch)[i].bitwiseXOR(F.col(other)[i])) for i in range(size)))


def _short(sketch: str, size: int) -> Column:
    """The sketch over fewer, larger cells."""
    whole = (1 << SKETCH_BITS) // 64
    return F.array(*(reduce(Column.bitwiseXOR, (F.col(sketch)[i] for i in range(k, whole, size))) for k in range(size)))


def plausible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` that sizes and sketches don't rule out. Every cell that is odd in one of two
    sets alone holds at least one difference, so no similar pair is lost."""
    share, whole = SIMILARITY
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"size_{side}"),
                                       F.col("sketch").alias(f"sketch_{side}")), side)
    odd = _odd_cells("sketch_a", "sketch_b", (1 << SKETCH_BITS) // 64)
    sizes, smaller = F.col("size_a") + F.col("size_b"), F.least("size_a", "size_b")
    return pairs.where((smaller * whole >= F.greatest("size_a", "size_b") * share)
                       & (odd * (whole + share) <= sizes * (whole - share))).select("a", "b").distinct()


def similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of document ids whose shingle sets are similar enough."""
    share, whole = SIMILARITY

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, last = np.zeros(0, np.uint64), None
        for part in (part for batch in batches for part in text_slices(batch, "text_b", 4 << 20)):
            ids, links = part.column("b").to_pylist(), []
            texts = part.column("text_b")
            for i, ours in enumerate(shingle_sets(part.column("text_a").to_pylist())):
                if ids[i] != last:  # pairs arrive sorted by b
                    last, known = ids[i], next(shingle_sets([texts[i].as_py()]))
                both = len(np.intersect1d(ours, known, assume_unique=True))
                links.append(both > 0 and whole * both >= share * (len(ours) + len(known) - both))
            yield part.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    # Few texts take part as a rule. Most others are told by their id's residue, of which there is a fixed number.
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(F.pmod("id", F.lit(RESIDUES)).alias("residue"))
    texts = texts.join(F.broadcast(wanted.distinct()), F.pmod("id", F.lit(RESIDUES)) == F.col("residue"), "left_semi")
    with_a = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_b.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the smallest id reachable over links.

    Texts without words have no shingles and stay alone. Rows with the same
    ``doc_id`` are one document with several texts. ``folder`` is a fresh shared folder.
    """
    sets = stored(digest_sets(docs, common_shingles(docs)), f"{folder}/sets")
    copies = stored(sets.where("n_shingles > 0").groupBy("first", "second").agg(F.min("doc_id").alias("set_id")),
                    f"{folder}/copies")
    keys = sets.join(copies.select(F.col("set_id").alias("doc_id")).distinct(), "doc_id", "left_semi").select(
        F.explode("keys").alias("key"), F.col("doc_id").alias("a"))
    of_key = Window.partitionBy("key")
    postings = stored(keys.select("key", "a", F.min("a").over(of_key).alias("b"), F.max("a").over(of_key).alias("last")
                                  ).where("b <> last").drop("last"), f"{folder}/postings")
    tried = postings.where("a <> b").select("a", "b").distinct()
    links = stored(similar(stored(plausible(tried, sets), f"{folder}/tried"), docs), f"{folder}/links")
    found = stored(connected_components(links, f"{folder}/near"), f"{folder}/found")

    placed = postings.select("key", "a").join(found.withColumnRenamed("id", "a"), "a", "left").select(
        "key", "a", F.coalesce("component", "a").alias("component"))
    sketches = sets.select(F.col("doc_id").alias("a"), F.col("n_shingles").cast("int").alias("size"),
                           _short("sketch", LIST_SKETCH).alias("sketch"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    open_lists = stored(placed.join(mixed.select("key"), "key", "left_semi").join(sketches, "a"), f"{folder}/open")
    # Both sides are the same columns under other names, so the lists are shuffled once for both.
    ours, theirs = (open_lists.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("a", "component", "size", "sketch")))
                    for side in ("a", "b"))
    share, whole = SIMILARITY
    near = (F.least("size_a", "size_b") * whole >= F.greatest("size_a", "size_b") * share) & (
        _odd_cells("sketch_a", "sketch_b", LIST_SKETCH) * (whole + share)
        <= (F.col("size_a") + F.col("size_b")) * (whole - share))
    rest = ours.join(theirs, "key").where("component_a <> component_b and a_b < a_a").where(near).select(
        F.col("a_a").alias("a"), F.col("a_b").alias("b")).distinct()
    rest = stored(plausible(rest, sets), f"{folder}/rest")
    more = stored(similar(rest, docs), f"{folder}/more")

    exact = sets.where("n_shingles > 0").join(copies, ["first", "second"]).select(
        "doc_id", F.col("set_id").alias("id")).where("doc_id <> id")
    if not more.isEmpty():
        # The components found so far stand for their links.
        found = stored(connected_components(found.toDF("a", "b").union(more), f"{folder}/far"), f"{folder}/all")
    linked = exact.join(found, "id", "left").select("doc_id", F.coalesce("component", "id").alias("component")).union(found)
    smallest = linked.groupBy("doc_id").agg(F.min("component").alias("component_id"))
    return sets.select("doc_id", "n_shingles").join(smallest, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and the group of similar documents it is in."""
    return similar_documents(read_table(spark, data_dir, "documents"), new_run_folder(spark, "shingle-join"))
