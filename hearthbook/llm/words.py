"""Words of many texts at once, as numpy arrays over Arrow string buffers.

A word is a run of bytes other than ASCII white space.  Word hashes are 64-bit
polynomials of random letter codes, so they need no per-word Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes, which bounds memory at some
# thirty times as much; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20
BLOCK = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
RUN_BASE = np.uint64(0xD6E8FEB86659FD93)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

_rng = np.random.Generator(np.random.PCG64(20))
CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_CODES = CODES.copy()
FOLDED_CODES[65:91] = CODES[97:123]
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class Words:
    """Words of a slice of rows: ``first[i]:first[i + 1]`` are the words of row i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def positions(self) -> np.ndarray:
        """Place of each word within its own text."""
        return np.arange(len(self.starts)) - np.repeat(self.first[:-1], self.counts)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(1)
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(BLOCK)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n + 1, BASE)
    down = np.full(n + 1, INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` holding about ``limit`` bytes of text each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets of each; null is the empty text."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, codes: np.ndarray = CODES) -> Words:
    """Split all texts; ``codes`` gives the number that each byte has in a word's hash."""
    data, offsets = buffer_of(column)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64), none.astype(np.uint64))
    word = ~SPACE[data]
    opens = np.ones(n, bool)
    opens[1:] = ~word[:-1]
    opens[offsets[:-1][offsets[:-1] < n]] = True
    closes = np.ones(n, bool)
    closes[:-1] = ~word[1:]
    closes[offsets[1:] - 1] = True
    starts, ends = np.flatnonzero(word & opens), np.flatnonzero(word & closes) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        a = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, a + BLOCK, "right")))
        size = int(ends[j - 1] - a)
        up, down = _block_powers() if size <= BLOCK else _powers(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[a : a + size]] * up[:size], out=sums[1:])
        s, e = starts[i:j] - a, ends[i:j] - a
        hashes[i:j] = mixed((sums[e] - sums[s]) * down[s])
        i = j
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hashes)


def coded_words(texts: pa.Array, gaps: str) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Words of all texts as a dictionary array, and the row that each word is from.

    A-Z are lower-cased first; ``gaps`` is a pattern (RE2) of what lies between words.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), gaps)
    rows, words = pc.list_parent_indices(split), pc.list_flatten(split)
    real = pc.greater(pc.binary_length(words), 0)  # splitting leaves empty strings at the ends of a text
    return rows.filter(real).to_numpy(), words.filter(real).dictionary_encode()


def run_hashes(hashes: np.ndarray, at: np.ndarray, width: int, base: np.uint64 = RUN_BASE) -> np.ndarray:
    """Hash of the ``width`` words that begin at each index in ``at``."""
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        out = out * base + hashes[at + k]
    return mixed(out)
