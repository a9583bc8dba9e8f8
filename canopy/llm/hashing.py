"""Hashes of many substrings at once, as array arithmetic over a whole batch of texts."""

from __future__ import annotations

import ctypes

import numpy as np
import pyarrow as pa

WORDS = 5
STEP = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int = 0) -> np.ndarray:
    """`n` fixed odd numbers."""
    with np.errstate(over="ignore"):
        return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(STEP)
                   + np.uint64(seed)) | np.uint64(1)


BYTES = constants(256)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


class Substrings:
    """64-bit hashes of any substrings of one byte array, equal wherever the bytes are equal."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTES[data] * _power(STEP, len(data))[: len(data)], out=self.sums[1:])
        self.back = _power(pow(STEP, -1, 2**64), len(data) + 1)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def all_of(self, length: int) -> np.ndarray:
        """Unmixed hashes, good in their high bits, of all substrings of one length."""
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * self.back[:n]


def shingle_sets(texts: list[bytes], words: int = WORDS) -> list[np.ndarray]:
    """For each UTF-8 text the sorted distinct hashes of its word shingles.

    A-Z count as a-z, words end at ASCII white space, a text with fewer words is one shingle
    and a text without words has none.
    """
    split = [t.lower().split() for t in texts]
    counts = np.array([len(ws) for ws in split])
    total = int(counts.sum())
    sets = [np.zeros(0, np.uint64)] * len(texts)
    if not total:
        return sets
    data = np.frombuffer(b" ".join(w for ws in split for w in ws), np.uint8)
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(data)]
    after = np.cumsum(counts)
    last = np.repeat(after - 1, counts)
    first = np.repeat(after - counts, counts)
    at = np.arange(total)
    kept = np.flatnonzero((at + words - 1 <= last) | (at == first))
    hashes = Substrings(data).hash(starts[kept], ends[np.minimum(kept + words - 1, last[kept])])
    sizes = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    for i, (a, b) in enumerate(zip(np.cumsum(sizes) - sizes, np.cumsum(sizes))):
        if b > a:
            sets[i] = np.unique(hashes[a:b])
    return sets


def give_back() -> None:
    """Return freed memory to the machine. Spark keeps Python workers for later tasks, and their
    allocators would hold on to the most that any task has needed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidily(work, *tables):
    """What `work` returns for a group, with the memory given back that it no longer needs."""
    try:
        return work(*tables)
    finally:
        give_back()


def in_slices(texts: list[bytes], most: int = 1 << 17):
    """Runs of neighbouring texts of about `most` bytes, so that arrays stay small."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= most:
            yield run
            run, size = [], 0
    if run:
        yield run
    give_back()
