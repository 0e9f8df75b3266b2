"""Hashes of words and word runs, computed over whole Arrow buffers with NumPy.

A word is a run of bytes other than space and the control characters 9 to 13;
A-Z counts as a-z.  A word's hash is a polynomial in its bytes, taken from running
sums over the buffer, so no Python string is made.  Words of very many bytes get a
real digest: patterns of thousands of letters exist that meet under any polynomial.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from hashlib import blake2b

import numpy as np
import pyarrow as pa

#: Bytes worked on at once, unless one text is longer.
BLOCK = 1 << 20
BASE, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: Words of more bytes are told apart by a digest.
LONG_WORD = 256
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint64) + 1
LOWER[65:91] += 32


def tidy(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task`` for a Python worker, which lives on after it: freed memory goes back to the system."""

    @wraps(task)
    def run(batches):
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    return run


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of the base and of its inverse, as many as were needed so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            n = max(n + 1, BLOCK + BLOCK // 8)
            for name, base in (("up", BASE), ("down", INVERSE)):
                powers = np.full(n, base)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers, dtype=np.uint64))
        return self.up, self.down


class TextWords:
    """The words of some consecutive texts.

    ``hashes``: of each word; ``first``: place of each text's first word, and the
    number of words at the end; ``start``, ``end``: each word's bytes in ``data``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, powers: Powers):
        up, down = powers.upto(len(data))
        word = np.concatenate([[False], ~IS_SPACE[data], [False]])
        begins, ends = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
        inner = offsets[1:-1]
        inner = inner[(inner > 0) & (inner < len(data))]  # a word ends with its text
        begins[inner] = word[1:-1][inner]
        ends[inner - 1] = word[1:-1][inner - 1]
        self.data, self.start, self.end = data, np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.concatenate([[np.uint64(0)], np.cumsum(LOWER[data] * up[:len(data)], dtype=np.uint64)])
        self.hashes = mix((sums[self.end] - sums[self.start]) * down[self.start])
        for i in np.flatnonzero(self.end - self.start > LONG_WORD):
            long_word = data[self.start[i]:self.end[i]].tobytes().lower()
            self.hashes[i] = int.from_bytes(blake2b(long_word, digest_size=8).digest(), "little")
        self.first = np.searchsorted(self.start, offsets)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def runs(self, width: int) -> np.ndarray:
        """A hash for each place where ``width`` words begin, texts not told apart."""
        n = max(0, len(self.hashes) - width + 1)
        total = np.zeros(n, np.uint64)
        for i in range(width):
            total = total * STEP + self.hashes[i:i + n]
        return mix(total)


def text_blocks(texts: pa.Array, powers: Powers, size: int = BLOCK) -> Iterator[tuple[int, TextWords]]:
    """The texts of an Arrow string array in blocks: place of the first text, and the words."""
    texts = texts.cast(pa.large_string()) if not pa.types.is_large_string(texts.type) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, TextWords(data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row], powers)
        row = last
