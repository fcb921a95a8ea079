"""Words, shingles and their hashes for Arrow string columns, with numpy.

Texts are handled as the flat UTF-8 bytes of an Arrow array plus document
offsets, a few megabytes at a time, so no Python object is made per word and
memory stays bounded for any batch size. Words are maximal runs of bytes
other than space and tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), _BASE if kind == "up" else _BASE_INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind]


@dataclass
class Texts:
    """Flat bytes of some documents: document i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Word w is data[starts[w]:ends[w]]; document i has words bounds[i] to bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def flat_texts(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The documents of a string array in order, in chunks of about
    ``chunk_bytes``; a longer document is a chunk of its own. NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + chunk_bytes, "right")) - 1)
        yield Texts(i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


def find_words(texts: Texts) -> Words:
    solid = ~_SPACE[texts.data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edges = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    first[edges] = solid[edges]
    before = edges[edges > 0] - 1
    last[before] = solid[before]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, texts.offsets))


def word_hashes(texts: Texts, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    n = len(texts.data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[texts.data] * _power_table("up", n)[:n], out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * _power_table("down", n + 1)[words.starts])


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` consecutive words (over
    document borders too; the caller drops those)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * _BASE + hashes[k : k + n]
    return mix(total)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (counts[0] of them), then starts[1], ..."""
    total = int(counts.sum())
    shift = np.repeat(starts - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) if total else np.zeros(0, np.int64)
    return np.arange(total) + shift


def shingle_sets(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word-run hashes of each document, sorted, and their
    bounds. A document with fewer words than ``length`` has one run: all of
    its words; one without words has none."""
    words = find_words(texts)
    hashes = word_hashes(texts, words)
    counts = np.diff(words.bounds)
    full = np.maximum(counts - length + 1, 0)
    runs = run_hashes(hashes, length)
    values = runs[ranges(words.bounds[:-1], full)]
    owner = np.repeat(np.arange(len(texts)), full)
    short = np.flatnonzero((counts > 0) & (counts < length))
    for k in range(1, length):
        some = short[counts[short] == k]
        if len(some):
            values = np.concatenate((values, run_hashes(hashes, k)[words.bounds[some]]))
            owner = np.concatenate((owner, some))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[new], owner[new]
    return values, np.searchsorted(owner, np.arange(len(texts) + 1))
