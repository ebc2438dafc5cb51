"""Ordered splits: train/test, validation tail, contiguous folds, shuffled batches.

All of them are defined on ``pos``, the rank of a row by id inside its data
set, which ``with_positions`` computes without a window over a whole data set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import with_positions


def train_test_parts(rows: DataFrame, group: list[str], order: str | list[str] = "row_id",
                     train_fraction: float = 0.8, materialize: bool = True) -> DataFrame:
    """Adds ``pos``, ``n`` and ``part``: the first ``floor(f n)`` rows train, the rest test."""
    ranked = with_positions(rows, group, [order] if isinstance(order, str) else order, materialize=materialize)
    cut = F.floor(F.col("n") * F.lit(train_fraction))
    return ranked.withColumn("part", F.when(F.col("pos") < cut, "train").otherwise("test"))


def validation_parts(rows: DataFrame, group: list[str], order: str = "row_id",
                     fraction: float = 0.2, materialize: bool = True) -> DataFrame:
    """Adds ``pos``, ``n`` and ``part``: the last ``floor(f n)`` rows validate."""
    ranked = with_positions(rows, group, [order], materialize=materialize)
    held = F.floor(F.col("n") * F.lit(fraction))
    return ranked.withColumn("part", F.when(F.col("pos") >= F.col("n") - held, "validation")
                             .otherwise("train"))


def fold_of(pos: str = "pos", n: str = "n", k: int = 5):
    """Contiguous fold of a position; null for the remainder that always trains."""
    size = F.floor(F.col(n) / F.lit(k))
    return (F.when((size > 0) & (F.col(pos) < size * F.lit(k)), F.floor(F.col(pos) / size))
            .cast("int"))


def kfold_parts(rows: DataFrame, group: list[str], order: str = "row_id", k: int = 5,
                materialize: bool = True) -> DataFrame:
    """Adds ``pos``, ``n`` and ``fold`` (null for the remainder)."""
    if k < 2:
        raise ValueError("k must be at least 2")
    ranked = with_positions(rows, group, [order], materialize=materialize)
    return ranked.withColumn("fold", fold_of("pos", "n", k))


def shuffled_batches(rows: DataFrame, group: list[str], epochs: int = 3, batch_size: int = 32,
                     seed: int = 0, order: str = "row_id") -> DataFrame:
    """One row per (epoch, row) with its mini-batch; a new seeded order every epoch.

    The order of an epoch is a hash of (seed, epoch, id), so it is the same on
    every run and every partitioning.
    """
    per_epoch = (rows.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
                 .withColumn("_key", F.xxhash64(F.lit(seed), F.col("epoch"), F.col(order))))
    ranked = with_positions(per_epoch, [*group, "epoch"], ["_key", order])
    return ranked.withColumn("batch", F.floor(F.col("pos") / F.lit(batch_size)).cast("bigint")).drop("_key")
