"""Vectorised word splitting and hashing for batches of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

U64 = np.uint64
STEP = U64(0x9E3779B97F4A7C15)
WORD_BASE = U64(0xD6E8FEB86659FD93)
LONG_BASE = U64(0xA0761D6478BD642F)
SEQ_BASE = U64(0xE7037ED1A0B428DB)
BLOCK = 1 << 16
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, 1024), U64(base), dtype=U64)
        steps[0] = 1
        have = _powers[int(base)] = np.multiply.accumulate(steps)
    return have[:n]


class Words:
    """The words of some texts: maximal runs of bytes other than ASCII white space."""

    def __init__(self, texts: list[bytes]):
        joined = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        space = (joined == 32) | ((joined >= 9) & (joined <= 13))
        before = np.concatenate(([True], space[:-1]))
        self.starts = np.flatnonzero(before & ~space)
        ends = np.flatnonzero(space & ~before)
        self.lengths = ends - self.starts
        self.chars = joined[~space]
        limits = np.cumsum([len(t) + 1 for t in texts])
        #: Index of the first word of each text, and of the end.
        self.first = np.concatenate(([0], np.searchsorted(self.starts, limits)))
        self.counts = np.diff(self.first)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.lengths):
            return np.zeros(0, dtype=U64)
        begin = np.concatenate(([0], np.cumsum(self.lengths)[:-1]))
        at = np.arange(len(self.chars)) - np.repeat(begin, self.lengths)
        weight = powers(WORD_BASE, min(int(self.lengths.max()), BLOCK))[at & (BLOCK - 1)]
        if self.lengths.max() > BLOCK:
            weight = weight * powers(LONG_BASE, int(self.lengths.max()) // BLOCK + 1)[at // BLOCK]
        total = np.add.reduceat((self.chars.astype(U64) + U64(1)) * weight, begin)
        return mix(total + self.lengths.astype(U64) * STEP)


class Sequences:
    """Hashes of any run of consecutive words, each in constant time."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        self.sums = np.concatenate((np.zeros(1, U64), np.cumsum(hashes * powers(SEQ_BASE, n), dtype=U64)))
        self.back = powers(pow(int(SEQ_BASE), -1, 1 << 64), n + 1)

    def of(self, start: np.ndarray, length) -> np.ndarray:
        total = (self.sums[start + length] - self.sums[start]) * self.back[start]
        return mix(total + np.asarray(length).astype(U64) * STEP)


def chunks(texts: list[bytes], most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``most`` bytes; a longer text stands alone, whole."""
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield begin, i
            begin, size = i, 0
        size += len(text) + 1
    if begin < len(texts):
        yield begin, len(texts)
