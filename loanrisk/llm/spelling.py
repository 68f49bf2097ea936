"""Spelling variants: words of a corpus that one edit turns into each other, grouped under the most frequent form.

Every word's single edits are generated and looked up in Bloom filters of the
vocabulary, one filter per word length, of which a task needs two. Each filter is cut into
blocks of 512 bits, so a lookup touches one cache line. Only the edits
that a filter holds are shuffled, to a join with the vocabulary that drops what
the filter took for a word by mistake. Filters have a fixed greatest size: beyond it
more mistakes reach the join, and the result stays the same.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.storage import stored
from loanrisk.llm.token_store import text_slices

#: Words are runs of these letters.
LETTERS = "A-Za-zÀ-ÿ"
#: Distinct words that a task counts before it passes the counts on.
COUNTED = 500_000
#: 64-bit parts of a filter block, and bits set for each word.
PARTS, PROBES = 8, 6
#: Blocks per word, and the most blocks that the filters of all lengths have together (32 MB).
BLOCKS_PER_WORD, MOST_BLOCKS = 1 / 32, 1 << 19
#: Blocks built by one group of words.
SLICE_BLOCKS = 1 << 12
#: Words whose edits are generated at a time.
WORDS_AT_ONCE = 2000
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its number of occurrences in all texts. A-Z count as lower case; NULL texts have no words."""
    find = re.compile(f"[{LETTERS}]+").findall

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                          ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for part in (part for batch in batches for part in text_slices(batch)):
            for text in part.column("text").to_pylist():
                counts.update(find((text or "").encode().lower().decode()))  # bytes have no other capitals
            if len(counts) > COUNTED:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _codes(words: pa.Array, length: int) -> np.ndarray:
    """Code points of words that all have ``length`` of them, one word per row."""
    return np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).reshape(-1, length)


def _terms(codes: np.ndarray, places: np.ndarray | int) -> np.ndarray:
    """What a code point at a place adds to the hash of its word."""
    x = (codes.astype(np.uint64) + np.uint64(1) << np.uint64(32)) + np.asarray(places, np.uint64)
    x = (x ^ x >> np.uint64(15)) * _PRIME
    return (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def _spread(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * _PRIME
    return hashes ^ hashes >> np.uint64(29)


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Each word's block, and the part and bit of the block for each probe."""
    hashes = _spread(hashes)
    block = ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
    rest = _spread(hashes)
    probes = [rest >> np.uint64(9 * i) & np.uint64(511) for i in range(PROBES)]
    return block, [((p >> np.uint64(6)).astype(np.int64), np.uint64(1) << (p & np.uint64(63))) for p in probes]


def held(filter_blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashed words the filter holds: all that went in, and a few others."""
    block, probes = _places(hashes, len(filter_blocks))
    places = np.arange(len(hashes))
    for part, bit in probes:  # most words fall away at the first probes
        hit = filter_blocks[block[places], part[places]] & bit[places] != 0
        places = places[hit]
    found = np.zeros(len(hashes), bool)
    found[places] = True
    return found


def build_filters(vocabulary: DataFrame) -> dict[int, np.ndarray]:
    """A filter for every word length in ``vocabulary`` (``word``, ``length``): blocks of 512 bits."""
    counts = {r.length: r.words for r in vocabulary.groupBy("length").agg(F.count("*").alias("words")).collect()}
    share = min(1.0, MOST_BLOCKS / max(1.0, sum(counts.values()) * BLOCKS_PER_WORD))
    blocks = {length: int(words * BLOCKS_PER_WORD * share) + 1 for length, words in counts.items()}

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths).tolist():
                words = batch.column("word").filter(pa.array(lengths == length))
                hashes = _terms(_codes(words, length), np.arange(length)).sum(axis=1, dtype=np.uint64)
                piece = _places(hashes, blocks[length])[0] // SLICE_BLOCKS
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), length)), pa.array(piece),
                                                  pa.array(hashes.view(np.int64))], ["length", "piece", "hash"])

    def fill(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, piece = (k.as_py() for k in key)
        size = min(SLICE_BLOCKS, blocks[length] - piece * SLICE_BLOCKS)
        bits = np.zeros((size, PARTS), np.uint64)
        for batch in batches:
            block, probes = _places(batch.column("hash").to_numpy().view(np.uint64), blocks[length])
            for part, bit in probes:
                np.bitwise_or.at(bits, (block - piece * SLICE_BLOCKS, part), bit)
        yield pa.RecordBatch.from_arrays([pa.array([length]), pa.array([piece]), pa.array([bits.tobytes()])],
                                         ["length", "piece", "bits"])

    filters = {length: np.zeros((size, PARTS), np.uint64) for length, size in blocks.items()}
    pieces = vocabulary.select("word", "length").mapInArrow(hashed, "length long, piece long, hash long")
    for row in pieces.groupBy("length", "piece").applyInArrow(fill, "length long, piece long, bits binary").toLocalIterator():
        start = row.piece * SLICE_BLOCKS
        bits = np.frombuffer(row.bits, np.uint64).reshape(-1, PARTS)
        filters[row.length][start:start + len(bits)] = bits
    return filters


def probed_edits(vocabulary: DataFrame, filters: dict[int, np.ndarray], alphabet: list[int]) -> DataFrame:
    """``word`` and ``other``: single edits of words that the filters hold.

    Deletions are generated for all words; an insertion is another word's deletion. Of the two
    replacements that lead from one word to another and back, the one that puts in the larger letter is.
    """
    context = vocabulary.sparkSession.sparkContext
    shared = {length: context.broadcast(blocks) for length, blocks in filters.items()}
    letters = np.array(sorted(alphabet), np.uint32)

    def probe(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of words with the code points of one of their edits each."""
        length = codes.shape[1]
        terms = _terms(codes, np.arange(length))
        total = terms.sum(axis=1, dtype=np.uint64)
        shorter = shared.get(length - 1)
        if shorter is not None:
            moved = _terms(codes, np.arange(length) - 1)  # the letters behind the deleted one move up
            before = np.cumsum(terms, axis=1) - terms
            behind = np.cumsum(moved[:, ::-1], axis=1)[:, ::-1] - moved
            fresh = np.ones(codes.shape, bool)  # deleting either of two equal neighbours gives one word
            fresh[:, 1:] = codes[:, 1:] != codes[:, :-1]
            word, place = np.nonzero(fresh)
            hit = held(shorter.value, (before + behind)[word, place])
            word, place = word[hit], place[hit]
            keep = np.arange(length) != place[:, None]
            yield word, codes[word][keep].reshape(-1, length - 1)
        own = shared[length].value
        for place in range(length):
            word, letter = np.nonzero(letters > codes[:, place, None])
            hashes = (total - terms[:, place])[word] + _terms(letters, place)[letter]
            hit = held(own, hashes)
            edits = codes[word[hit]]
            edits[:, place] = letters[letter[hit]]
            yield word[hit], edits

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(i, WORDS_AT_ONCE) for batch in batches for i in range(0, len(batch), WORDS_AT_ONCE)):
            lengths = part.column("length").to_numpy()
            for length in np.unique(lengths).tolist():
                words = part.column("word").filter(pa.array(lengths == length))
                step = max(1, WORDS_AT_ONCE * 16 // length)
                for some in (words.slice(i, step) for i in range(0, len(words), step)):
                    for word, others in probe(_codes(some, length)):
                        text = others.tobytes().decode("utf-32-le")
                        size = others.shape[1]
                        yield pa.RecordBatch.from_arrays(
                            [some.take(pa.array(word)), pa.array([text[i:i + size] for i in range(0, len(text), size)],
                                                                 pa.string())], ["word", "other"])

    return vocabulary.select("word", "length").mapInArrow(edits, "word string, other string")


def spelling_variants(docs: DataFrame, folder: str, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """The words of ``docs`` (``text``) with the more frequent word each may be a misspelling of.

    Words have at least ``least_length`` code points and ``least_count`` occurrences. A word's form is its
    most frequent near word (one code point inserted, deleted or replaced; ties go to the least in
    code-point order), if that occurs ``ratio`` times as often or more. Returns ``word``, ``form`` (NULL without
    one), ``root`` (the last word on the way from form to form), ``n``, ``n_near`` and ``form_n``.
    NULL and empty texts have no words; repeated rows count again; other columns aren't read.
    ``ratio`` is above 1, so forms never lead in a circle. ``folder`` is a fresh shared folder.
    """
    length = F.char_length("word")
    vocabulary = word_counts(docs).where((F.col("n") >= least_count) & (length >= least_length))
    # Words of one length lie together, so a task loads the filters of few lengths.
    vocabulary = stored(vocabulary.withColumn("length", length.cast("long")).repartitionByRange("length", "word"),
                        f"{folder}/vocabulary")
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).where("letter <> ''").distinct()
    alphabet = [ord(r.letter) for r in letters.collect()]  # no more than LETTERS has
    edits = probed_edits(vocabulary, build_filters(vocabulary), alphabet)

    known = vocabulary.select("word", "n")
    pairs = edits.join(known.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other").join(known, "word")
    near = stored(pairs, f"{folder}/near")
    near = near.select("word", "other", "other_n").union(near.select("other", "word", "n"))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"),
                                    F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    has_form = -F.col("best.less") >= F.col("n") * ratio
    forms = stored(vocabulary.join(best, "word", "left").select(
        "word", F.when(has_form, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, -F.col("best.less")).alias("form_n")), f"{folder}/forms")

    # Each step doubles how far a word looks ahead.
    roots, step = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), f"{folder}/roots-0"), 0
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                           F.col("next").isNotNull().alias("moved"))
        step += 1
        further = stored(further, f"{folder}/roots-{step}")
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                                    "n_near", "form_n")
