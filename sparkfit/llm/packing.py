"""Packing tokenised documents into training sequences of fixed capacity.

Documents are cut into pieces of full capacity and one shorter rest.  How to
combine the pieces is a cutting-stock problem over the histogram of their
lengths, which has a bounded size whatever the number of documents.  Column
generation solves its linear program: duals price the lengths, a knapsack
dynamic program finds the best new pattern, and the rounded-down pattern
counts plus a first-fit pass over the few pieces left give a whole-number plan.
Each piece then finds its sequence from its rank among pieces of equal length
class.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir, shuffle_partitions
from .arrow_text import from_columns, map_texts
from .byte_pairs import BytePairs

# Lengths are rounded up to multiples of this in the linear program.
LENGTH_STEP = 8
# The linear program ends when it is proven to lie within this share of its optimum.
GAP = 0.005


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Token ids of every whole text plus ``end_id``, cut into pieces of at most ``capacity``.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens`` and ``tokens``, the ids as little-endian unsigned
    32-bit integers.  A null or empty text is a document of ``end_id`` alone.
    """
    pairs = BytePairs(tokenizer)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("doc_tokens", pa.int64()), ("tokens", pa.binary())])

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        entries, bounds, spans, ids = pairs.encode(batch.column(1))
        sizes = np.diff(spans)[entries]
        before = np.concatenate(([0], np.cumsum(sizes)))
        flat = ids[np.arange(before[-1]) + np.repeat(spans[entries] - before[:-1], sizes)]
        flat = np.insert(flat, before[bounds[1:]], end_id).astype("<u4")
        doc_tokens = np.diff(before[bounds]) + 1
        n_pieces = -(-doc_tokens // capacity)
        row = np.repeat(np.arange(len(doc_tokens)), n_pieces)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)) * capacity
        length = np.minimum(capacity, doc_tokens[row] - start)
        offsets = np.concatenate(([0], np.cumsum(length * 4))).astype(np.int32)
        tokens = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])
        return from_columns(schema, doc_id=batch.column(0).take(pa.array(row)), start=start, length=length,
                            doc_tokens=doc_tokens[row], tokens=tokens)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    return map_texts(rows, "text", "doc_id long, start long, length long, doc_tokens long, tokens binary", cut)


def _dearest_pattern(sizes: np.ndarray, capacity: int, prices: np.ndarray) -> tuple[np.ndarray, float]:
    """The pattern of highest total price, by dynamic programming over the room left."""
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(sizes, np.arange(capacity + 1), "right")
    for room in range(int(sizes[0]), capacity + 1):
        worth = prices[:fits[room]] + best[room - sizes[:fits[room]]]
        i = worth.argmax()
        best[room], taken[room] = worth[i], i
        if best[room] < best[room - 1]:
            best[room], taken[room] = best[room - 1], -1
    column, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if taken[room] >= 0:
            column[taken[room]] += 1
            room -= int(sizes[taken[room]])
        else:
            room -= 1
    return column, float(best[capacity])


def cutting_patterns(demand: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Patterns ``{size: pieces}`` of total size at most ``len(demand)`` and how often to use each.

    ``demand[s - 1]`` pieces of size ``s`` are covered exactly.
    """
    capacity = len(demand)
    sizes = np.flatnonzero(demand) + 1
    if not len(sizes):
        return []
    # Tiny unequal additions keep the simplex steps from cycling between equal solutions.
    need = demand[sizes - 1] + 1e-3 * np.random.default_rng(0).random(len(sizes))
    basis = np.diag((capacity // sizes).astype(float))
    steady, bound = None, 0.0  # prices of the best lower bound yet; new ones stay near them
    while True:
        inverse = np.linalg.inv(basis)
        used, prices = inverse @ need, inverse.sum(axis=0)
        if steady is None:
            steady = prices
        for asked in (0.7 * steady + 0.3 * prices, prices):
            column, worth = _dearest_pattern(sizes, capacity, asked)
            if need @ asked / worth > bound:
                bound, steady = need @ asked / worth, asked / worth
            if column @ prices > 1 + 1e-6:
                break
        if used.sum() * (1 - GAP) <= bound or column @ prices <= 1 + 1e-6:
            break
        step = inverse @ column
        ratios = np.where(step > 1e-9, np.maximum(used, 0) / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, int(np.argmin(ratios))] = column
    times = np.floor(np.maximum(used, 0) + 1e-9).astype(np.int64)
    left = demand[sizes - 1].astype(np.int64)
    plan = []
    for pattern, count in zip(basis.T.astype(np.int64), times):
        some = pattern > 0
        count = min(int(count), int((left[some] // pattern[some]).min()))
        if count:
            plan.append(({int(s): int(n) for s, n in zip(sizes[some], pattern[some])}, count))
            left -= pattern * count
    while left.any():  # first fit, longest first, over what rounding left: a few pieces per pattern
        room, pattern = capacity, Counter()
        for i in range(len(sizes) - 1, -1, -1):
            n = min(int(left[i]), room // int(sizes[i]))
            if n:
                pattern[int(sizes[i])] = n
                room -= n * int(sizes[i])
        count = min(int(left[np.searchsorted(sizes, s)]) // n for s, n in pattern.items())
        plan.append((dict(pattern), count))
        for s, n in pattern.items():
            left[np.searchsorted(sizes, s)] -= n * count
    return plan


def pack(pieces: DataFrame, capacity: int = 1024, step: int = LENGTH_STEP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``.

    ``pieces`` needs ``doc_id``, ``start`` and ``length`` (1 to ``capacity``).
    The pieces of a sequence lie end to end from offset 0 and never exceed the
    capacity.  Repeated rows are packed as separate pieces; an empty table gives
    an empty table.  The rows are written once to the shared folder, so that
    all steps see the same ones.  Places are found from lengths alone, so that
    the other columns, token ids above all, are shuffled at most once.
    """
    spark = pieces.sparkSession
    shared_dir(spark)
    parts = max(64, shuffle_partitions(spark))
    pieces = pieces.withColumns({
        "_class": F.ceil(F.col("length") / step).cast("int"),
        "_part": F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)).cast("int"),
        "_piece": F.monotonically_increasing_id(),
    }).checkpoint()
    cells = pieces.groupBy("_class", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_class").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("_class", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    demand = np.zeros(-(-capacity // step), np.int64)
    for row in pieces.groupBy("_class").count().collect():  # one row per length class
        demand[row[0] - 1] = row[1]

    lookup: dict[int, list[tuple[int, int, int, int]]] = {}
    filled, sequences = Counter(), 0
    for pattern, times in cutting_patterns(demand):
        slot = 0
        for size, n in sorted(pattern.items(), reverse=True):
            lookup.setdefault(size, []).append((filled[size], n, sequences, slot))
            filled[size] += n * times
            slot += n
        sequences += times
    table = {size: np.array(rows, np.int64).T for size, rows in lookup.items()}

    @F.pandas_udf("struct<sequence_id: long, slot: long>")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(size)), np.int64)
        for s, rows in size.groupby(size).groups.items():
            at = size.index.get_indexer(rows)
            ranks = rank.to_numpy()[at]
            first, n, sequence, slot = table[s][:, np.searchsorted(table[s][0], ranks, "right") - 1]
            out[:, at] = sequence + (ranks - first) // n, slot + (ranks - first) % n
        return pd.DataFrame({"sequence_id": out[0], "slot": out[1]})

    within = F.row_number().over(Window.partitionBy("_class", "_part").orderBy("doc_id", "start"))
    slim = pieces.select("_piece", "doc_id", "start", "length", "_class", "_part")
    ranked = slim.withColumn("_rank", within - 1).join(cells, ["_class", "_part"])
    placed = ranked.withColumn("_at", place("_class", F.col("_rank") + F.col("_before")))
    order = Window.partitionBy("_at.sequence_id").orderBy("_at.slot").rowsBetween(Window.unboundedPreceding, 0)
    places = placed.select("_piece", F.col("_at.sequence_id").alias("sequence_id"),
                           (F.sum("length").over(order) - F.col("length")).alias("offset"))
    return pieces.join(places, "_piece").drop("_class", "_part", "_piece")
