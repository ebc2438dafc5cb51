"""Cleaning labelled rows: latest version per row, training-data checks, clean table.

Rows arrive repeated (exact re-deliveries) and corrected (a later row with the
same ``row_id``).  The winner per ``row_id`` is the version with the latest
``recorded_at``; grouping by ``row_id`` is a hash aggregate whose groups hold
only the few versions of one row, so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arrays import all_finite
from ..sources.store import VersionedTable
from .sizing import small_table

# Failure reasons of the training-data checks, in the order they are tested.
REASONS = ("null_features", "bad_width", "bad_value", "null_label", "ok")


def latest_versions(rows: DataFrame, key: str = "row_id", order: str = "recorded_at") -> DataFrame:
    """One row per ``key``: the version with the largest ``order`` (copies count once)."""
    others = [c for c in rows.columns if c != key]
    return (rows.groupBy(key)
            .agg(F.max_by(F.struct(*others), F.col(order)).alias("_v"))
            .select(key, "_v.*"))


def check_reason(features: Column, label: Column, width: Column) -> Column:
    """The first failing check of a labelled row, or 'ok'."""
    return (F.when(features.isNull(), "null_features")
            .when(width.isNull() | (F.size(features) != width), "bad_width")
            .when(~all_finite(features), "bad_value")
            .when(label.isNull(), "null_label")
            .otherwise("ok"))


def with_reasons(rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Latest version of each row with its check result in column ``reason``."""
    widths = small_table(specs.select("dataset", F.col("n_features").alias("_width")))
    latest = latest_versions(rows)
    return (latest.join(widths, "dataset", "left")
            .withColumn("reason", check_reason(F.col("features"), F.col("label"), F.col("_width")))
            .drop("_width"))


def curated_rows(rows: DataFrame, specs: DataFrame) -> DataFrame:
    """The clean training rows: latest versions that pass every check."""
    return (with_reasons(rows, specs).where(F.col("reason") == "ok")
            .select("row_id", "dataset", "features", "label", "recorded_at"))



def merge_clean_table(spark: SparkSession, incoming: DataFrame, specs: DataFrame, path: str) -> VersionedTable:
    """Upsert ``incoming`` rows into the clean table at ``path``.

    The stored version keeps the latest version of every row with its check
    result, partitioned by ``reason``: the ``ok`` partition is the clean table
    and the others are the quarantine.  New rows and corrections replace older
    versions by ``recorded_at``; merging the same input again yields the same
    content, so re-runs are idempotent.
    """
    table = VersionedTable(spark, path)
    current = table.read()
    merged = incoming.select("row_id", "dataset", "features", "label", "recorded_at")
    if current is not None:
        merged = merged.unionByName(current.select(*merged.columns))
    table.commit(with_reasons(merged, specs), partition_by=["reason"])
    return table


def read_clean(table: VersionedTable) -> DataFrame:
    return (table.read().where(F.col("reason") == "ok")
            .select("row_id", "dataset", "features", "label", "recorded_at"))
