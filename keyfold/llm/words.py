"""Words of many texts at once: numpy over the UTF-8 bytes that an Arrow column already holds.

A batch of texts is one byte array plus offsets. Words are runs of bytes outside a delimiter set
(all delimiters are ASCII, so a run never splits a character), and each word gets a 64-bit hash of
its bytes, so later steps compare and count numbers instead of strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

#: True for bytes inside a word. `SPACED`: words end at ASCII white space. `PLAIN`: words are
#: letters, digits and everything beyond ASCII.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
PLAIN = np.zeros(256, bool)
PLAIN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Powers(dict):
    """Known powers of each base. A copy sent to another process starts empty."""

    def __reduce__(self):
        return _Powers, ()


_powers = _Powers()


@dataclass
class Texts:
    """Some whole texts: `data[bounds[i]:bounds[i + 1]]` holds text i, which is row `first + i`."""

    data: np.ndarray
    bounds: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words in text order: byte range, hash, and `cuts[i]:cuts[i + 1]` as the words of text i."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    cuts: np.ndarray


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Whole texts of a string column, about `size` bytes at a time; a longer text comes alone.

    A null counts as an empty text. Small slices keep the numpy temporaries within the CPU cache
    and the memory of a task independent of the batch size.
    """
    if not len(column):
        return
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
        yield Texts(data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at], at)
        at = to


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over all output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: int, size: int) -> np.ndarray:
    """`base ** i` modulo 2^64 for i below `size`."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:size]


def split(texts: Texts, inside: np.ndarray, lower: bool = True) -> Words:
    """The words of each text; `lower` makes the hashes blind to the case of A-Z."""
    data, bounds = texts.data, texts.bounds
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(bounds), np.int64))
    word = inside[data]
    opens = word.copy()
    opens[1:] &= ~word[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    opens[first] = word[first]
    closes = word.copy()
    closes[:-1] &= ~word[1:]
    closes[first[1:] - 1] = word[first[1:] - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_CODES[_LOWER] if lower else _CODES)[data] * powers(_BASE, len(data)), out=total[1:])
    code = mix((total[end] - total[start]) * powers(_INVERSE, len(data))[start])
    return Words(start, end, code, np.searchsorted(start, bounds))


def beginnings(texts: Texts, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first `size` characters of all words that have so many, and the cuts between texts."""
    data = texts.data
    first = np.flatnonzero((data & 0xC0) != 0x80)
    at = np.searchsorted(first, words.start) + size
    stop = np.append(first, np.full(size + 1, len(data)))[at]
    long = (stop <= words.end) & (at <= len(first))
    start, stop = words.start[long], stop[long]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[_LOWER][data] * powers(_BASE, len(data)), out=total[1:])
    code = mix((total[stop] - total[start]) * powers(_INVERSE, len(data) + 1)[start] + np.uint64(size))
    return code, np.concatenate([[0], np.cumsum(long)])[words.cuts]


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of `size` consecutive words, and the cuts between texts.

    A text with fewer words, but not none, has one window: its whole sequence of words.
    """
    count = np.diff(words.cuts)
    rows = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    cuts = np.concatenate([[0], np.cumsum(rows)])
    begin = np.arange(cuts[-1]) + np.repeat(words.cuts[:-1] - cuts[:-1], rows)
    left = np.repeat(words.cuts[1:], rows) - begin
    code = np.zeros(len(begin), np.uint64)
    short = bool(len(left)) and int(left.min()) < size
    for k in range(size):
        code *= np.uint64(_BASE)
        if short:
            inside = left > k
            code[inside] += words.hash[begin[inside] + k]
        else:
            code += words.hash[begin + k]
    return mix(code), cuts
