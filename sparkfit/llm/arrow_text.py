"""Whole texts as NumPy byte arrays inside Arrow tasks.

Text operators that leave the JVM read their column as one contiguous UTF-8
buffer with offsets, so no Python string is made per row or per word.  A task
works through its batches in slices of bounded size; only a single text longer
than the bound makes a slice larger.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text that a task holds in NumPy arrays at once.
SLICE_BYTES = 2_000_000

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# Word characters: anything but the ASCII white space 0x20 and 0x09-0x0D.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
# Word characters: ASCII digits and lower-case letters, and all of non-ASCII.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

_random = np.random.default_rng(20260101)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def _power_table(name: str, factor: int, size: int) -> np.ndarray:
    """``factor ** i`` modulo 2**64 for i below ``size``; grown when a longer slice arrives."""
    if len(_powers[name]) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), factor % 2**64, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span ``data[start:end]``, equal for equal spans."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table("base", _BASE, len(data)), out=sums[1:])
    inverse = _power_table("inverse", pow(_BASE, -1, 2**64), len(data) + 1)
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the n + 1 offsets of its texts."""
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text, or one row."""
    _, offsets = utf8(batch.column(text))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def map_texts(docs: DataFrame, text: str, schema: str, work: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """Apply ``work`` to bounded slices of rows, without a shuffle."""
    from ..session import ship_package

    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield work(part)

    return docs.mapInArrow(run, schema)


class Words:
    """The words of a run of texts: spans, hashes, and the first word of each text."""

    def __init__(self, column: pa.Array, inside: np.ndarray):
        data, offsets = utf8(column)
        self.data, self.offsets = LOWER[data], offsets
        word = inside[self.data]
        first = word.copy()
        first[1:] &= ~word[:-1]
        last = word.copy()
        last[:-1] &= ~word[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        first[edges] = word[edges]
        last[edges - 1] = word[edges - 1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.hashes = span_hashes(self.data, self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def hash_runs(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` consecutive word hashes from each position in ``at``."""
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    sums = np.full(len(at), size, np.uint64)
    for place in range(size):
        sums += padded[at + place] * _PLACES[place]
    return mixed(sums)


def runs_of_words(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` (at most 16) consecutive words of a text, and each text's bounds in them.

    A text with fewer words, but not none, gives its whole sequence as one run.
    """
    counts = words.counts
    n_runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(n_runs)))
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], n_runs)
    runs = hash_runs(words.hashes, at, size)
    for shorter in np.unique(counts[(counts > 0) & (counts < size)]):
        rows = np.flatnonzero(counts == shorter)
        runs[bounds[rows]] = hash_runs(words.hashes, words.bounds[rows], int(shorter))
    return runs, bounds


def hash_bitmap(hashes: DataFrame, bits: int) -> np.ndarray:
    """One bit per value of the top ``bits`` bits of a 64-bit hash, set where the column has one.

    The table has a fixed size (2**bits / 8 bytes, in at most 2**bits / 64 rows to
    collect), so every task may hold it.  With more hashes it lets more others
    through; it never misses one.
    """
    (name,) = hashes.columns
    slot = F.shiftrightunsigned(name, 64 - bits)
    words = (hashes.where(F.col(name).isNotNull()).select(slot.alias("slot"))
             .groupBy(F.shiftrightunsigned("slot", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("mask")).toArrow())
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[words["word"].to_numpy()] = words["mask"].to_numpy().astype(np.int64).view(np.uint64)
    return table


def in_bitmap(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes >> np.uint64(64 - (len(table) * 64).bit_length() + 1)
    return (table[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def from_columns(schema: pa.Schema, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, schema.field(n).type) for n, c in columns.items()], schema=schema)
