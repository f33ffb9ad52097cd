"""Cuckoo filters as numpy arrays: sets of 64-bit hashes that allow deletion.

A hash is kept as a 16-bit mark in one of two buckets of four slots. A
filter may report a hash it never got (about one in 8,000), never miss one it
holds.
"""

from __future__ import annotations

import numpy as np

from pagepulse.llm.words import mix

SLOTS = 4


def _marks(hashes: np.ndarray) -> np.ndarray:
    marks = (hashes >> np.uint64(48)).astype(np.uint16)
    return np.where(marks == 0, np.uint16(1), marks)


def _other(bucket: np.ndarray, marks: np.ndarray, mask: int) -> np.ndarray:
    """The other of a mark's two buckets, from either one."""
    return bucket ^ (mix(marks.astype(np.uint64)) & np.uint64(mask)).astype(np.int64)


def _rank(buckets: np.ndarray) -> np.ndarray:
    """Position of each entry among those of its bucket; ``buckets`` is sorted."""
    first = np.searchsorted(buckets, buckets)
    return np.arange(len(buckets)) - first


def build(hashes: np.ndarray) -> np.ndarray:
    """A filter (buckets x slots) holding each of the distinct hashes, at most 60 % full."""
    size = 1 << int(np.ceil(np.log2(max(len(hashes) / (0.6 * SLOTS), 1))))
    table, rng = np.zeros((size, SLOTS), np.uint16), np.random.default_rng(1)
    hashes = mix(hashes)
    marks = _marks(hashes)
    buckets = (hashes & np.uint64(size - 1)).astype(np.int64)
    for _ in range(500):
        if not len(marks):
            return table
        order = np.argsort(buckets, kind="stable")
        buckets, marks = buckets[order], marks[order]
        rank = _rank(buckets)
        free = table[buckets] == 0
        fits = rank < free.sum(axis=1)
        slot = np.argmax(np.cumsum(free, axis=1) == rank[:, None] + 1, axis=1)
        table[buckets[fits], slot[fits]] = marks[fits]
        buckets, marks, rank = buckets[~fits], marks[~fits], rank[~fits]
        # In each full bucket one waiting mark takes the place of another, which moves on like the rest.
        swaps = np.flatnonzero(np.concatenate([[True], np.diff(buckets) != 0])) if len(buckets) else np.empty(0, int)
        places = rng.integers(0, SLOTS, len(swaps))
        marks[swaps], table[buckets[swaps], places] = table[buckets[swaps], places], marks[swaps].copy()
        buckets = _other(buckets, marks, size - 1)
    raise RuntimeError("the filter is too full")


def contains(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each hash."""
    hashes = mix(hashes)
    marks, buckets = _marks(hashes), (hashes & np.uint64(len(table) - 1)).astype(np.int64)
    found = (table[buckets] == marks[:, None]).any(axis=1)
    return found | (table[_other(buckets, marks, len(table) - 1)] == marks[:, None]).any(axis=1)


def remove(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The filter without the given hashes, each of which it must hold."""
    table, hashes = table.copy(), mix(hashes)
    for mark, bucket in zip(_marks(hashes), (hashes & np.uint64(len(table) - 1)).astype(np.int64)):
        if not (table[bucket] == mark).any():
            bucket = _other(bucket, np.array([mark]), len(table) - 1)[0]
        table[bucket, np.argmax(table[bucket] == mark)] = 0
    return table
