"""Clean views of the input tables that every job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arrays import all_finite, is_finite
from ..operators.curate import curated_rows
from ..operators.sizing import small_table
from ..sources.tables import read_table


def specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return small_table(read_table(spark, data_dir, "dataset_specs"))


def clean_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid version of each labelled row (row_id, dataset, features, label, recorded_at)."""
    return curated_rows(read_table(spark, data_dir, "feature_rows"), specs(spark, data_dir))


def clean_multi(spark: SparkSession, data_dir: str, datasets: list[str] | None = None) -> DataFrame:
    """Multi-output rows once per id, with both arrays of their data set's widths and finite.

    Rows sharing an id are identical copies, so a ``datasets`` filter is applied
    before deduplication, where it reaches the Parquet scan.
    """
    widths = specs(spark, data_dir).select("dataset", "n_features", "n_outputs")
    rows = read_table(spark, data_dir, "multi_rows")
    if datasets is not None:
        rows = rows.where(F.col("dataset").isin(*datasets))
    rows = rows.dropDuplicates(["row_id"])
    return (rows.join(widths, "dataset")
            .where(F.col("features").isNotNull() & F.col("targets").isNotNull()
                   & (F.size("features") == F.col("n_features"))
                   & (F.size("targets") == F.col("n_outputs"))
                   & all_finite(F.col("features")) & all_finite(F.col("targets")))
            .select("row_id", "dataset", "features", "targets"))


def clean_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression rows once per id with a target and finite features of the right width."""
    widths = specs(spark, data_dir).select("dataset", "n_features")
    rows = read_table(spark, data_dir, "target_rows").dropDuplicates(["row_id"])
    return (rows.join(widths, "dataset")
            .where(F.col("target").isNotNull() & F.col("features").isNotNull()
                   & (F.size("features") == F.col("n_features")) & all_finite(F.col("features")))
            .select("row_id", "dataset", "features", "target"))


def clean_xy(spark: SparkSession, data_dir: str, need_y: bool = True) -> DataFrame:
    """Single-feature points once per id with finite x (and finite y unless ``need_y`` is off)."""
    points = read_table(spark, data_dir, "xy_points").dropDuplicates(["point_id"])
    keep = is_finite(F.col("x"))
    if need_y:
        keep = keep & is_finite(F.col("y"))
    return points.where(keep).select("point_id", "dataset", "x", "y")


def clean_binary(spark: SparkSession, data_dir: str, labelled: bool = True) -> DataFrame:
    """Binary points once per id with finite x; with ``labelled`` only labels 0 and 1."""
    points = read_table(spark, data_dir, "binary_points").dropDuplicates(["point_id"])
    keep = is_finite(F.col("x"))
    if labelled:
        keep = keep & F.col("label").isin(0, 1)
    return points.where(keep).select("point_id", "dataset", "x", "label")


def query_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled rows with finite features of their data set's width."""
    widths = specs(spark, data_dir).select("dataset", "n_features")
    rows = read_table(spark, data_dir, "query_rows")
    return (rows.join(widths, "dataset")
            .where(F.col("features").isNotNull() & (F.size("features") == F.col("n_features"))
                   & all_finite(F.col("features")))
            .select("row_id", "dataset", "features"))
