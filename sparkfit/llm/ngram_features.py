"""Hashed byte n-grams and words of texts as sparse mean vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .arrow_text import LOWER, NOT_SPACE, SLICE_BYTES, Words, slices, span_hashes, utf8

_FACTORS = np.array([2654435761, 2246822519, 3266489917, 668265263, 374761393], np.uint32)


def byte_ngrams(data: np.ndarray, size: int, bits: int) -> np.ndarray:
    """The bucket of the ``size`` bytes from each position on; the last positions are cut short."""
    codes = data.astype(np.uint32) + np.uint32(1)
    sums = np.full(len(data), size, np.uint32) * _FACTORS[4]
    for place in range(size):
        sums[:len(data) - place] += codes[place:] * _FACTORS[place]
    sums ^= sums >> np.uint32(15)
    return (sums * _FACTORS[1]) >> np.uint32(32 - bits)


class NgramFeatures:
    """Buckets of byte n-grams and, if asked for, of words, in one table of features."""

    def __init__(self, sizes: tuple[int, ...], bits: int, words: bool, fold_case: bool):
        self.sizes, self.bits, self.words, self.fold_case = sizes, bits, words, fold_case

    @property
    def total(self) -> int:
        return (len(self.sizes) + self.words) << self.bits

    def groups(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per kind of feature: its ids in order, and where each text begins and ends in them."""
        data, offsets = utf8(column)
        if self.fold_case:
            data = LOWER[data]
        for k, size in enumerate(self.sizes):
            ids = byte_ngrams(data, size, self.bits) + np.uint32(k << self.bits)
            yield ids, offsets[:-1], np.maximum(offsets[1:] - size + 1, offsets[:-1])
        if self.words:
            words = Words(column, NOT_SPACE)
            hashes = span_hashes(data, words.starts, words.ends)
            ids = (hashes >> np.uint64(64 - self.bits)).astype(np.uint32)
            ids[1:][hashes[1:] == hashes[:-1]] = 0  # the bucket of a word that repeats the one before
            yield ids + np.uint32(len(self.sizes) << self.bits), words.bounds[:-1], words.bounds[1:]

    def rows(self, column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Distinct features of each text and their shares; each kind sums to 1."""
        out = [([], []) for _ in range(len(column))]
        batch = pa.record_batch({"text": column})
        first = 0
        for part in slices(batch, "text", SLICE_BYTES):
            for ids, starts, ends in self.groups(part.column(0)):
                for i, (a, b) in enumerate(zip(starts, ends)):
                    if b > a:
                        own, counts = np.unique(ids[a:b], return_counts=True)
                        out[first + i][0].append(own)
                        out[first + i][1].append(counts / (b - a))
            first += part.num_rows
        none = np.zeros(0, np.uint32)
        return [(np.concatenate([none, *ids]), np.concatenate([none.astype(float), *shares])) for ids, shares in out]

    def means(self, column: pa.Array, tables: np.ndarray) -> np.ndarray:
        """For each text and each table of feature weights, the weighted sum over its shares."""
        out = np.zeros((len(column), len(tables)))
        for ids, starts, ends in self.groups(column):
            size = np.maximum(ends - starts, 1)
            for k, table in enumerate(tables):
                sums = np.concatenate(([0.0], np.cumsum(table[ids], dtype=np.float64)))
                out[:, k] += (sums[ends] - sums[starts]) / size
        return out
