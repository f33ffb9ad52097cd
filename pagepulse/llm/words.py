"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
_SPACE = np.zeros(256, bool)
_SPACE[list(SPACES)] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[c for c in range(33, 127) if not chr(c).isalnum()]] = True

# Odd factors of the multiplicative hashes; all arithmetic is modulo 2**64.
BASE = 0xD1342543DE82EF95
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit code for each byte."""
    return _BYTE_CODES[data]


@functools.lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def powers(count: int, base: int = BASE) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of ``base`` and of its inverse."""
    size = 1 << max(count - 1, 1).bit_length()
    return _powers(size, base)[:count], _powers(size, pow(base, -1, 2**64))[:count]


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """Least or greatest of each ``width`` neighbouring values."""
    span, out = 1, values
    while span * 2 <= width:
        out = best(out[:-span], out[span:])
        span *= 2
    return best(out[: len(out) - (width - span)], out[width - span :]) if width > span else out


class RangeHash:
    """Hashes any range of a sequence of codes from running sums; equal ranges have equal hashes."""

    def __init__(self, codes: np.ndarray, base: int = BASE):
        up, self._down = powers(len(codes) + 1, base)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:-1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def each(self, width: int) -> np.ndarray:
        """The hashes of all ranges of ``width`` codes, in order."""
        count = len(self._sums) - width
        return mix((self._sums[width:] - self._sums[:count]) * self._down[:count] + np.uint64(width))


@dataclass
class Words:
    """The words of a column of texts.

    ``starts`` and ``ends`` are byte positions in ``data``; ``first`` holds,
    for each text and one past the last, the index of its first word.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return RangeHash(byte_codes(self.data))(self.starts, self.ends)

    def runs_left(self) -> np.ndarray:
        """Number of words from each word to the end of its text, itself included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column without NULLs, and each text's start in them plus the end of the last."""
    large = isinstance(texts, pa.LargeStringArray)
    _, offsets, data = texts.buffers()
    kind = np.int64 if large else np.int32
    starts = np.frombuffer(offsets, kind, len(texts) + 1 + texts.offset)[texts.offset :].astype(np.int64)
    if data is None or starts[-1] == starts[0]:
        return np.empty(0, np.uint8), starts - starts[0]
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; all other bytes stay."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def split_words(texts: pa.Array, plain: bool = False) -> Words:
    """Find the words of every text of a column without NULLs.

    ``plain`` words have A-Z in lower case, and ASCII punctuation is white space.
    """
    data, bounds = text_bytes(texts)
    if plain:
        data = lower_ascii(data)
        data[_PUNCTUATION[data]] = 32
    inside = ~_SPACE[data]
    opens = np.zeros(len(data) + 1, bool)  # whether a text starts (or the last one ends) here
    opens[bounds] = True
    begins, stops = inside.copy(), inside.copy()
    if len(data):
        begins[1:] &= ~inside[:-1] | opens[1:-1]
        stops[:-1] &= ~inside[1:] | opens[1:-1]
    starts = np.flatnonzero(begins)
    return Words(data, bounds, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds))
