"""SentencePiece encoding that keeps, for every piece, the bytes of the original text it stands for.

A model normalises text before it cuts pieces: its compiled character map
replaces the longest matching prefix, over and over, and white space turns into
a visible mark. The normaliser here records for each byte it writes where the
source stood; piece bounds are projected back through that record. Pieces never
run on from a word into the next mark, so words are cut once per worker and
looked up after that; models with pieces that do are cut text by text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.token_store import text_slices
from loanrisk.llm.word_ids import KnownWords, close_texts
from loanrisk.sources.tables import read_table

MARK = "▁"
#: Bytes of text encoded at a time: every byte keeps its source position meanwhile.
SLICE = 1 << 20
#: A run of marks with the word behind it.
WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")


def read_character_map(blob: bytes) -> dict[bytes, bytes]:
    """Source and replacement strings of a compiled character map: a 32-bit size, a double-array
    trie of that many bytes, and zero-terminated replacements that the trie's values point to."""
    if not blob:
        return {}
    size = int.from_bytes(blob[:4], "little")
    units, targets = np.frombuffer(blob, "<u4", size // 4, 4).tolist(), blob[4 + size:]

    def children(place: int) -> int:
        unit = units[place]
        return place ^ ((unit >> 10) << ((unit >> 6) & 8))

    found, open_nodes = {}, [(b"", 0)]
    while open_nodes:
        prefix, place = open_nodes.pop()
        base = children(place)
        if units[place] >> 8 & 1:
            start = units[base] & 0x7FFFFFFF
            found[prefix] = targets[start:targets.index(b"\0", start)]
        for byte in range(1, 256):
            child = base ^ byte
            if child < len(units) and units[child] & 0x800000FF == byte:
                open_nodes.append((prefix + bytes([byte]), child))
    return found


class Normaliser:
    """Longest-prefix replacement and white-space rules of a model, with source positions."""

    def __init__(self, spec) -> None:
        self.map = {k.decode(): v.decode() for k, v in read_character_map(spec.precompiled_charsmap).items()}
        self.longest: dict[str, int] = {}
        for key in self.map:
            self.longest[key[0]] = max(len(key), self.longest.get(key[0], 0))
        self.first = re.compile("[" + "".join(map(re.escape, self.longest)) + "]") if self.map else None
        self.dummy, self.trim = spec.add_dummy_prefix, spec.remove_extra_whitespaces

    def replaced(self, text: str) -> Iterator[tuple[int, int]]:
        """Start and end of every prefix that the map replaces, the longest at each place."""
        place = 0
        while self.first and (match := self.first.search(text, place)):
            start = match.start()
            ends = range(min(start + self.longest[match[0]], len(text)), start, -1)
            end = next((end for end in ends if text[start:end] in self.map), None)
            place = end or start + 1
            if end:
                yield start, end

    def apply(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) the source byte."""
        parts, sources, at, last = [], [], 0, 0
        for start, end in (*self.replaced(text), (len(text), len(text))):
            copied, new = text[last:start].encode(), self.map.get(text[start:end], "").encode()
            parts += copied, new
            sources += np.arange(at, at + len(copied)), np.full(len(new), at + len(copied))
            at, last = at + len(copied) + len(text[start:end].encode()), end
        raw, source = np.frombuffer(b"".join(parts), np.uint8), np.concatenate(sources)
        keep = np.ones(len(raw), bool)
        if self.trim:
            space = raw == 32
            keep = ~(space & np.concatenate([[True], space[:-1]]))
            trailing = len(raw) - len(raw.tobytes().rstrip(b" "))
            keep[len(raw) - trailing:] = False
            at = int(source[len(raw) - trailing]) if trailing else at
        raw, source = raw[keep], source[keep]
        if not len(raw):
            return "", np.array([at])
        source = np.repeat(source, np.where(raw == 32, 3, 1))
        normal = raw.tobytes().decode().replace(" ", MARK)
        if self.dummy:
            normal, source = MARK + normal, np.concatenate([np.full(3, source[0]), source])
        return normal, np.append(source, at)


class Pieces(KnownWords):
    """Piece ids and byte spans of texts under the model in ``path``."""

    dtype = np.uint64

    def __init__(self, path: str) -> None:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        super().__init__()
        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.normaliser = Normaliser(model.normalizer_spec)
        self.by_word = not any(re.search(f"[^{MARK}]{MARK}", p.piece) for p in model.pieces)
        # What reaches the cutter is normalised already.
        model.normalizer_spec.Clear()
        model.normalizer_spec.name = "identity"
        model.normalizer_spec.add_dummy_prefix = False
        model.normalizer_spec.remove_extra_whitespaces = False
        self.cutter = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        sizes = [1 if p.type == p.BYTE else len(p.piece.encode()) for p in model.pieces]
        self.sizes, self.unknown = np.array(sizes, np.uint64), self.cutter.unk_id()

    def code(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each piece its id and, in the upper half, its number of normalised bytes."""
        cut = self.cutter.encode(words, num_threads=1)
        lengths = np.fromiter(map(len, cut), np.int64, len(cut))
        starts = np.cumsum(lengths) - lengths
        ids = np.fromiter(chain.from_iterable(cut), np.int64, int(lengths.sum()))
        sizes = self.sizes[ids]
        for word in np.unique(np.searchsorted(starts + lengths, np.flatnonzero(ids == self.unknown), "right")).tolist():
            pieces = self.cutter.encode(words[word], return_type="proto").pieces
            sizes[starts[word]:starts[word] + lengths[word]] = [len(p.surface.encode()) for p in pieces]
        return ids.astype(np.uint64) | sizes << np.uint64(32), starts, lengths

    def _words(self, normal: str) -> list[str]:
        return WORD.findall(normal) if self.by_word else [normal] if normal else []

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids, first and last byte (exclusive) of every piece, and the pieces per text."""
        normal = [self.normaliser.apply(text) for text in texts]
        codes, per_text = self.look_up([self._words(text) for text, _ in normal])
        ends = np.cumsum(codes >> np.uint64(32)).astype(np.int64)
        starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        # Texts follow each other in one row of positions; each has one more position than bytes.
        text_of = np.repeat(np.arange(len(texts)), per_text)
        source = np.concatenate([np.zeros(0, np.int64), *(s for _, s in normal)])
        return ((codes & np.uint64(0xFFFFFFFF)).astype(np.int32), source[starts + text_of].astype(np.int32),
                source[ends + text_of].astype(np.int32), per_text)


_models: dict[str, Pieces] = {}


def _model(path: str) -> Pieces:
    if path not in _models:
        _models[path] = Pieces(path)
    return _models[path]


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Encode every document's whole text with the model file ``model`` and decode it again.

    Returns ``doc_id``, ``ids`` (with the end id), ``starts`` and ``ends`` (each piece's bytes in the
    original text; the end id's span is empty) and ``decoded``. NULL text counts as empty, which
    gives the end id alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(model)
        end = pieces.library.eos_id()
        for part in (part for batch in batches for part in text_slices(batch, limit=SLICE)):
            texts = [text or "" for text in part.column("text").to_pylist()]
            ids, starts, ends, per_text = pieces.encode(texts)
            offsets = pa.array(np.concatenate([[0], np.cumsum(per_text + 1)]), pa.int32())
            sizes = np.fromiter((len(t.encode()) for t in texts), np.int32, len(texts))
            closed = close_texts(ids, per_text, end)
            spans = []
            for bounds in (starts, ends):
                bounds = close_texts(bounds, per_text, -1)
                bounds[np.cumsum(per_text + 1) - 1] = sizes
                spans.append(pa.ListArray.from_arrays(offsets, pa.array(bounds)))
            lists = pa.ListArray.from_arrays(offsets, pa.array(closed))
            decoded = pieces.library.decode(lists.to_pylist(), num_threads=1)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, *spans, pa.array(decoded, pa.string())],
                                             ["doc_id", "ids", "starts", "ends", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, starts array<int>, ends array<int>, decoded string")


def piece_digests(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Number and digest of each document's piece ids, and the digest of the text they decode to.
    The model defaults to the one in the folder that TOKENIZER_DIR names."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return digests(encode_documents(read_table(spark, data_dir, "documents"), model))


def digests(encoded: DataFrame) -> DataFrame:
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
