"""Token ids of whole texts from a tokenizer that never joins what white space separates.

Words recur, so each distinct word is tokenized once per Python worker and
texts are put together from the stored ids with array operations.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa


class _Index(dict):
    """Numbers words in order of first sight; ``fresh`` lists those without ids yet."""

    def __init__(self) -> None:
        self.fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.fresh.append(word)
        return number


class KnownWords:
    """Codes of words, each made once. Subclasses say how words are coded."""

    dtype = np.uint32
    #: Distinct words a worker remembers before it starts afresh.
    max_words = 200_000
    #: The worker's coder in use. Workers outlive a stage; the next stage's coder takes the place of the last one's words.
    in_use: KnownWords | None = None

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self.index = _Index()
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.codes = np.zeros(0, self.dtype)

    def code(self, words: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The codes of all ``words``, and where each word's codes start and how many they are."""
        raise NotImplementedError

    def look_up(self, texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """The codes of all words of ``texts`` in a row, and the number of codes per text."""
        if KnownWords.in_use is not self:
            if KnownWords.in_use:
                KnownWords.in_use._forget()
                pa.default_memory_pool().release_unused()
            KnownWords.in_use = self
        if len(self.index) > self.max_words:
            self._forget()
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.fromiter(map(self.index.__getitem__, chain.from_iterable(texts)), np.int64, int(counts.sum()))
        if self.index.fresh:
            codes, starts, lengths = self.code(self.index.fresh)
            self.index.fresh = []
            self.starts = np.concatenate([self.starts, len(self.codes) + starts])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.codes = np.concatenate([self.codes, codes])
        lengths = self.lengths[order]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        source = np.arange(total) + np.repeat(self.starts[order] - (ends - lengths), lengths)
        return self.codes[source], np.diff(np.concatenate([[0], ends])[np.cumsum(counts)], prepend=0)


def close_texts(codes: np.ndarray, per_text: np.ndarray, end: int) -> np.ndarray:
    """``codes`` with ``end`` put in after each text."""
    out = np.full(len(codes) + len(per_text), end, codes.dtype)
    body = np.ones(len(out), bool)
    body[np.cumsum(per_text) + np.arange(len(per_text))] = False
    out[body] = codes
    return out


def _units(word: str) -> int:
    """Units the tokenizer surely splits ``word`` into: 0 where that isn't plain."""
    if word.isalpha():
        return 1
    return 2 if word[-1] in ",.;:!?|" and word[:-1].isalpha() else 0


class WordIds(KnownWords):
    """Encodes texts with the tokenizer in ``path``; exact for tokenizers that drop white space."""

    max_words = 700_000  # these take longest to code

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.word_end = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.word_end[number] = token.endswith("</w>")

    def code(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Letters, and letters closed by a mark, go through the tokenizer in long lines: they are
        one and two units there, and the last token of every unit carries the end-of-word mark."""
        words = [w.decode() for w in words]
        units = np.fromiter(map(_units, words), np.int64, len(words))
        plain, other = np.flatnonzero(units), np.flatnonzero(units == 0).tolist()
        starts, lengths = np.zeros((2, len(words)), np.int64)
        codes, total = [np.zeros(0, np.uint32)], 0
        lines = [plain[i:i + 500] for i in range(0, len(plain), 500)]
        coded = self.tokenizer.encode_batch_fast([" ".join([words[i] for i in line]) for line in lines],
                                                 add_special_tokens=False)
        for line, code in zip(lines, coded):
            ids = np.array(code.ids, np.uint32)
            ends = np.flatnonzero(self.word_end[ids]) + 1
            last = np.cumsum(units[line]) - 1
            if len(ends) != last[-1] + 1:
                other += line.tolist()
                continue
            lengths[line] = np.diff(ends[last], prepend=0)
            starts[line] = total + ends[last] - lengths[line]
            codes.append(ids)
            total += len(ids)
        for i, code in zip(other, self.tokenizer.encode_batch_fast([words[i] for i in other],
                                                                   add_special_tokens=False)):
            starts[i], lengths[i] = total, len(code.ids)
            codes.append(np.array(code.ids, np.uint32))
            total += len(code.ids)
        return np.concatenate(codes), starts, lengths

    def encode(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, each text closed by ``end_id``, and the ids per text."""
        ids, per_text = self.look_up([(text or "").encode().split() for text in texts])
        return close_texts(ids, per_text, end_id), per_text + 1


_coders: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The worker's coder for the tokenizer in ``path``; its words stay known between tasks."""
    if path not in _coders:
        _coders[path] = WordIds(path)
    return _coders[path]
