"""Vectorised views of Arrow text columns, for work inside Spark tasks.

A task receives Arrow batches.  ``blocks`` cuts a batch into blocks of about
a megabyte, so that the arrays of a few bytes per character derived from a
block stay small whatever the batch size, and ``TextBlock`` finds words,
lines and their hashes with numpy, without a Python object per word.

Words are maximal runs of bytes other than space and 0x09-0x0D, which in
UTF-8 is the same as on characters.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BLOCK_DOCS = 4096
#: Hashes that are sorted together with a document's number in its block.
HASH_BITS = 52
HASH_MASK = np.uint64((1 << HASH_BITS) - 1)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20_240).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Kept(dict):
    """A cache of its process; it travels empty when a task is sent out."""

    def __reduce__(self):
        return _Kept, ()


def _powers(base: int, n: int, kept: dict = _Kept()) -> np.ndarray:
    """The first n powers of base modulo 2**64; grown by doubling and kept."""
    have = kept.get(base, np.ones(1, np.uint64))
    while len(have) < n:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
    if len(have) <= 4 * BLOCK_BYTES:
        kept[base] = have
    return have[:n]


class TextBlock:
    """Consecutive texts of a batch as one byte array.

    ``rows`` is the slice of the batch that the texts come from; ``bounds``
    has the first byte of each text and, last, the end of all.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, rows: slice):
        self.data, self.bounds, self.rows = data, bounds, rows
        self.n = len(bounds) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes()

    @cached_property
    def lowered(self) -> TextBlock:
        """The same texts with A-Z in lower case."""
        return TextBlock(_LOWER[self.data], self.bounds, self.rows)

    @cached_property
    def _spans(self) -> tuple[np.ndarray, np.ndarray]:
        space = _SPACE[self.data]
        before, after = np.empty(len(space) + 1, bool), np.empty(len(space) + 1, bool)
        before[0], before[1:] = True, space
        after[-1], after[:-1] = True, space
        before[self.bounds], after[self.bounds] = True, True
        inside = ~space
        return (np.flatnonzero(inside & before[:-1]), np.flatnonzero(inside & after[1:]) + 1)

    @property
    def starts(self) -> np.ndarray:
        """First byte of each word."""
        return self._spans[0]

    @property
    def ends(self) -> np.ndarray:
        """End byte of each word, exclusive."""
        return self._spans[1]

    @cached_property
    def first_word(self) -> np.ndarray:
        """Number of words before each text and, last, of all."""
        return np.searchsorted(self.starts, self.bounds)

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first_word)

    @cached_property
    def word_text(self) -> np.ndarray:
        """Each word's text, by its number in the block."""
        return np.repeat(np.arange(self.n), self.n_words)

    @cached_property
    def _prefix(self) -> np.ndarray:
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _powers(_BASE, len(self.data)), out=out[1:])
        return out

    def span_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges; equal bytes give equal hashes anywhere."""
        value = self._prefix[ends] - self._prefix[starts]
        return mix(value * _powers(_INVERSE, len(self.data) + 1)[starts])

    @cached_property
    def word_hash(self) -> np.ndarray:
        return self.span_hash(self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within one text."""
        h, n = self.word_hash, len(self.word_hash) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        total = np.zeros(n, np.uint64)
        for j in range(size):
            total += h[j:j + n] * np.uint64(pow(_BASE, j + 1, 1 << 64))
        at = np.flatnonzero(self.word_text[:n] == self.word_text[size - 1:])
        return at, mix(total[at])

    def shingles(self, size: int) -> np.ndarray:
        """Distinct shingles as sorted keys: text number, then HASH_BITS of hash.

        A text with fewer than ``size`` words has one shingle, all its words.
        """
        at, hashes = self.windows(size)
        text = self.word_text[at]
        short = np.flatnonzero((self.n_words > 0) & (self.n_words < size))
        if len(short):
            whole = np.zeros(len(short), np.uint64)
            for j in range(size - 1):
                has = self.n_words[short] > j
                word = self.word_hash[self.first_word[short[has]] + j]
                whole[has] += word * np.uint64(pow(_BASE, j + 1, 1 << 64))
            text, hashes = np.concatenate([text, short]), np.concatenate([hashes, mix(whole)])
        keys = (text.astype(np.uint64) << np.uint64(HASH_BITS)) | (hashes & HASH_MASK)
        keys.sort()
        return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def key_text(keys: np.ndarray) -> np.ndarray:
    """The text numbers of sorted keys."""
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64)


def blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into blocks; a longer text gets a block of its own."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    i = 0
    while i < len(column):
        j = int(np.searchsorted(bounds, bounds[i] + most, "right")) - 1
        j = min(max(j, i + 1), i + BLOCK_DOCS, len(column))
        yield TextBlock(raw[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i], slice(i, j))
        i = j
