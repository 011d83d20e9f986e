"""Suffix order of many short texts by two-stage sorting, in numpy.

A suffix that is smaller than its successor (the suffix one byte further on) is sorted directly. All
others follow by one scan over the buckets of first bytes: when a suffix comes up in order, its
predecessor, if larger, is the next one in the bucket of the predecessor's first byte.
"""

from __future__ import annotations

import numpy as np


def eight_bytes(data: np.ndarray, order: str = ">u8") -> np.ndarray:
    """The eight bytes from each place as one number; big-endian numbers sort like the bytes."""
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view(order).ravel().astype(np.uint64)


def _sort_directly(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """`at` in the order of the suffixes there, compared eight bytes at a time up to `depth`."""
    at, slots, group = at.copy(), np.arange(len(at)), np.zeros(len(at), np.int64)
    for done in range(0, depth, 8):
        key = words[at[slots] + done]
        order = np.lexsort((key, group)) if done else np.argsort(key, kind="stable")
        at[slots], key = at[slots][order], key[order]
        differs = np.concatenate([[True], (key[1:] != key[:-1]) | (group[1:] != group[:-1]), [True]])
        tied = ~(differs[1:] & differs[:-1])
        group, slots = np.cumsum(differs[:-1])[tied], slots[tied]
        if not len(slots):
            break
    return at


def suffix_order(data: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The places where `wanted` is true, in the order of the next `depth` bytes.

    Ties beyond that depth come in any order. `data` must end in `depth + 8` zero bytes that are not
    wanted; a suffix runs on into the text after its own.
    """
    words = eight_bytes(data)
    data = data[: len(words)]
    turns = np.flatnonzero(data[1:] != data[:-1])
    turn = np.append(turns, len(data) - 1)[np.searchsorted(turns, np.arange(len(data)))]
    smaller = np.concatenate([data[1:] > data[:-1], [True]])[turn]

    # a larger suffix is placed from its successor: take successors in until a smaller one
    ends = np.flatnonzero(wanted[: len(data) - 1] & ~wanted[1 : len(data)])
    ends = ends[~smaller[ends]]
    stop = np.flatnonzero(smaller)
    stop = stop[np.searchsorted(stop, ends)]
    steps = np.zeros(len(data) + 1, np.int64)
    np.add.at(steps, ends, 1)
    np.add.at(steps, stop + 1, -1)
    used = (np.cumsum(steps[:-1]) > 0) | wanted[: len(data)]

    direct = _sort_directly(words, np.flatnonzero(used & smaller), depth)
    cuts = np.searchsorted(data[direct], np.arange(257))
    larger = used & ~smaller
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []

    def place(found: np.ndarray, own: int) -> np.ndarray:
        """Hang the larger predecessors of `found` into their buckets; return those of bucket `own`."""
        before = found[found > 0] - 1
        before = before[larger[before]]
        first = data[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        marks = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]])) if len(first) else []
        same = before[:0]
        for start, end in zip(marks, [*marks[1:], len(first)]):
            if first[start] == own:
                same = before[start:end]
            else:
                buckets[first[start]].append(before[start:end])
        return same

    for byte in range(256):
        wave = np.concatenate(buckets[byte]) if buckets[byte] else direct[:0]
        while len(wave):
            out.append(wave)
            wave = place(wave, byte)
        out.append(direct[cuts[byte] : cuts[byte + 1]])
        place(out[-1], -1)
    order = np.concatenate(out)
    return order[wanted[order]]


def same_as_next(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix but the last shares its first `length` bytes (8 or more) with the next in order."""
    words, left = eight_bytes(data), np.arange(len(order) - 1)
    for skip in [*range(0, length - 7, 8), length - 8]:
        left = left[words[order[left] + skip] == words[order[left + 1] + skip]]
    same = np.zeros(max(0, len(order) - 1), bool)
    same[left] = True
    return same
