"""Simple-8b: word-aligned coding of token ids.

Every 64-bit word holds a 4-bit selector in its top bits and, below it, as many
ids as fit at one width. A value too wide for any packing is escaped: a word
with the escape selector, then the plain value. Ids are coded in blocks whose
word offsets are kept, so any run of blocks can be decoded without the rest and
all blocks are packed and unpacked side by side with array operations.
"""

from __future__ import annotations

import numpy as np

#: Ids per word for selectors 1, 2, ...; each id gets 60 // count bits. Selector 0 is the escape.
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
WIDTHS = 60 // COUNTS
#: Ids per block (the last block of a batch may hold fewer).
BLOCK = 1024


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    """Bits each value needs, from its floating-point exponent (never too few: rounding goes up)."""
    exponents = (values.astype(np.float64).view(np.int64) >> 52) - 1022
    return np.maximum(exponents, 1).astype(np.uint8)


def _packable(bits: np.ndarray, in_block: np.ndarray) -> np.ndarray:
    """For each position, the selector that packs the most of the ids from there on (0: none)."""
    choice = np.zeros(len(bits), np.uint8)
    widest, reach = bits, 1
    for selector, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist()), start=1):
        while reach < count:
            step = min(reach, count - reach)
            ahead = np.full(len(bits), 255, np.uint8)
            ahead[:-step] = widest[step:]
            widest = np.maximum(widest, ahead)
            reach += step
        fits = (widest <= width) & (in_block >= count)
        if not fits.any():
            if widest.min() > width:
                break
            continue
        # Fitting more ids implies fitting fewer, so the last selector that fits is the best one.
        np.maximum(choice, fits.view(np.uint8) * np.uint8(selector), out=choice)
    return choice


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code ``values`` (unsigned integers); returns the words and each block's number of words."""
    values = np.ascontiguousarray(values, np.uint64)
    total = len(values)
    starts = np.arange(0, total, BLOCK)
    if not total:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ends = np.minimum(starts + BLOCK, total)
    left = np.full(total, COUNTS[-1], np.uint8)
    for back in range(1, COUNTS[-1]):
        left[np.maximum(ends - back, starts)] = np.minimum(back, ends - starts)
    choice = _packable(_bit_lengths(values), left)
    taken = np.concatenate([[1], COUNTS])[choice]
    # Walk all blocks at once: each step packs the next word of every unfinished block.
    heads, at, stop = [], starts, ends
    while len(at):
        heads.append(at)
        at = at + taken[at]
        open_blocks = at < stop
        at, stop = at[open_blocks], stop[open_blocks]
    heads = np.sort(np.concatenate(heads))
    selectors = choice[heads].astype(np.int64)
    sizes = 1 + (selectors == 0)
    places = np.cumsum(sizes) - sizes
    words = np.zeros(int(sizes.sum()), np.uint64)
    words[places] = selectors.astype(np.uint64) << np.uint64(60)
    escaped = selectors == 0
    words[places[escaped] + 1] = values[heads[escaped]]
    for selector in np.unique(selectors[~escaped]):
        mine = selectors == selector
        count, width = int(COUNTS[selector - 1]), int(WIDTHS[selector - 1])
        for k in range(count):
            words[places[mine]] |= values[heads[mine] + k] << np.uint64(k * width)
    return words, np.add.reduceat(sizes, np.searchsorted(heads, starts))


def decode(words: np.ndarray) -> np.ndarray:
    """The values coded in ``words``, which begin and end at block bounds."""
    words = np.ascontiguousarray(words, np.uint64)
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    # Only an escape is all zero: packed words have a selector, and escaped values are wide.
    escapes = np.flatnonzero(words == 0)
    selectors[escapes + 1] = 0
    heads = np.flatnonzero(words)
    kinds = selectors[heads]
    counts = np.concatenate([[1], COUNTS])[kinds]
    ends = np.cumsum(counts)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for kind in np.unique(kinds):
        mine = kinds == kind
        first, source = (ends - counts)[mine], words[heads[mine]]
        if kind == 0:
            out[first] = source
            continue
        count, width = int(COUNTS[kind - 1]), int(WIDTHS[kind - 1])
        for k in range(count):
            out[first + k] = source >> np.uint64(k * width) & np.uint64((1 << width) - 1)
    return out
