"""Vectorised word and shingle hashing of UTF-8 text, shared by the document operators.

A batch of texts is handled as one byte buffer: words are runs of bytes other
than space and \\t \\n \\v \\f \\r, and every word gets a 64-bit polynomial hash
with a final mix, so no Python loop runs per word. White-space bytes never
occur inside a multi-byte UTF-8 character, so byte runs are character runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; bounds a task's working memory at about 40 times this.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 4096


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]))


_POW = _powers(int(_BASE), _BLOCK)
_INV = _powers(pow(int(_BASE), -1, 1 << 64), _BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the 64 output bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER = _LETTERS.copy()
_LOWER[65:91] = _LETTERS[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class Words:
    """Words of a run of texts: hash, byte span in the run's buffer, and each text's first word."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    text_starts: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words(texts: pa.Array, lower: bool = True, extra_cuts=None) -> Words:
    """Words of every text (null: none); `lower` folds A-Z to a-z in the hashes.

    `extra_cuts(data)` may name further byte positions at which a word is cut.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if size else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.zeros(size + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edge = np.diff(inside)
    cut = offsets[1:-1] if extra_cuts is None else np.concatenate([offsets[1:-1], extra_cuts(data)])
    cut = np.sort(cut[(cut > 0) & (cut < size)], kind="stable")  # both parts are in order, so this only merges them
    cut = cut[np.diff(cut, prepend=0) > 0]
    cut = cut[(inside[cut] == 1) & (inside[cut + 1] == 1)]
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if len(cut):
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
    return Words(data, _hash_spans(data, starts, ends, lower), starts, ends, np.searchsorted(starts, offsets), offsets)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    rows = len(data) // _BLOCK + 1
    high, back = (_powers(pow(int(_BASE), n, 1 << 64), rows) for n in (_BLOCK, -_BLOCK))
    total = np.zeros(len(data) + 1, np.uint64)
    letters = (_LOWER if lower else _LETTERS)[data]
    letters *= np.multiply.outer(high, _POW).ravel()[: len(data)]
    np.cumsum(letters, out=total[1:])
    value = (total[ends] - total[starts]) * _INV[starts & (_BLOCK - 1)] * back[starts // _BLOCK]
    return mix(value + (ends - starts).astype(np.uint64))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every run of `size` words; a shorter text gives its whole sequence once."""
    n = found.counts()
    owner = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(owner)) - found.first[:-1][owner]
    left = n[owner] - place
    value = np.zeros(len(owner), np.uint64)
    padded = np.concatenate([found.hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        value = value * _BASE + np.where(left > k, padded[k : k + len(owner)], np.uint64(k + 1))
    keep = (left >= size) | (place == 0)
    return owner[keep], mix(value[keep])


def distinct(owner: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each (owner, value) once, ordered by owner and value; owners come in ascending order."""
    if not len(value):
        return owner, value
    cuts = np.flatnonzero(np.diff(owner)) + 1
    for part in np.split(value := value.copy(), cuts):
        part.sort()
    keep = np.ones(len(value), bool)
    keep[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return owner[keep], value[keep]


def chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `limit` text bytes; a longer text stays whole in a batch of its own."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)
