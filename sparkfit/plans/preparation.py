"""Jobs that check, clean, profile, split and transform labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import curate, features, splits
from ..operators.sizing import small_table
from ..session import shared_dir, table_dir
from ..sources.tables import read_table
from . import inputs


def validate_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per data set and check result, and the quarantine of failing rows.

    The failing rows (latest version of each, with the reason) are written to
    the ``feature_rows_quarantine`` table; the counts are returned.
    """
    checked = curate.with_reasons(read_table(spark, data_dir, "feature_rows"), inputs.specs(spark, data_dir))
    shared_dir(spark)
    checked = checked.checkpoint()
    checked.where(F.col("reason") != "ok").write.mode("overwrite").parquet(
        table_dir(spark, data_dir, "feature_rows_quarantine"))
    return checked.groupBy("dataset", "reason").agg(F.count(F.lit(1)).alias("rows"))


def curate_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the labelled rows into the clean training table and return it."""
    table = curate.merge_clean_table(spark, read_table(spark, data_dir, "feature_rows"),
                                     inputs.specs(spark, data_dir),
                                     table_dir(spark, data_dir, "clean_feature_rows"))
    return curate.read_clean(table)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, width, classes, value range and largest class share per data set."""
    rows = inputs.clean_labelled(spark, data_dir)
    per_class = rows.groupBy("dataset", "label").agg(F.count(F.lit(1)).alias("_c"))
    top = (per_class.groupBy("dataset")
           .agg(F.max(F.struct(F.col("_c").alias("c"), (-F.col("label")).alias("neg_label"))).alias("_top"),
                F.count(F.lit(1)).alias("n_classes")))
    ranges = rows.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_rows"),
                                         F.min(F.array_min("features")).alias("min_value"),
                                         F.max(F.array_max("features")).alias("max_value"))
    widths = inputs.specs(spark, data_dir).select("dataset", "n_features")
    return (ranges.join(top, "dataset").join(widths, "dataset")
            .select("dataset", "n_rows", "n_features", "n_classes", "min_value", "max_value",
                    (-F.col("_top.neg_label")).cast("int").alias("top_class"),
                    (F.col("_top.c") / F.col("n_rows")).alias("top_share")))


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per class and the unsmoothed prior n_class / n_dataset."""
    counts = (inputs.clean_labelled(spark, data_dir).groupBy("dataset", "label")
              .agg(F.count(F.lit(1)).alias("n")))
    totals = small_table(counts.groupBy("dataset").agg(F.sum("n").alias("_total")))
    return (counts.join(totals, "dataset")
            .select("dataset", "label", "n", (F.col("n") / F.col("_total")).alias("prior")))


def select_feature(spark: SparkSession, data_dir: str, j: int = 0) -> DataFrame:
    """Feature ``j`` of each clean row as column ``x``."""
    rows = inputs.clean_labelled(spark, data_dir)
    return (rows.where(F.size("features") > j)
            .select("row_id", "dataset", features.select_position(F.col("features"), j).alias("x"), "label"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row scaled with its data set's means and population deviations."""
    rows = inputs.clean_labelled(spark, data_dir)
    scaler = features.fit_scaler(rows, ["dataset"])
    return features.apply_scaler(rows, scaler, ["dataset"]).select("row_id", "dataset", "features", "label")


def apply_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled query rows scaled with the statistics of their data set's clean rows."""
    scaler = features.fit_scaler(inputs.clean_labelled(spark, data_dir), ["dataset"])
    queries = inputs.query_rows(spark, data_dir)
    return features.apply_scaler(queries, scaler, ["dataset"]).select("row_id", "dataset", "features")


def binarize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = inputs.clean_labelled(spark, data_dir)
    return rows.select("row_id", "dataset", features.binarize(F.col("features")).alias("bits"), "label")


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels as indicator vectors sized by the largest label of the data set plus one."""
    rows = inputs.clean_labelled(spark, data_dir)
    widths = small_table(rows.groupBy("dataset").agg(
        F.greatest(F.max("label") + 1, F.lit(0)).alias("_width")))
    return (rows.join(widths, "dataset")
            .select("row_id", "dataset", features.one_hot(F.col("label"), F.col("_width")).alias("onehot")))


def polynomial_features(spark: SparkSession, data_dir: str, degree: int = 2) -> DataFrame:
    """Powers ``[1, z, ..., z^degree]`` of the standardised x of each clean point."""
    if degree < 1:
        raise ValueError("degree must be at least 1")
    points = inputs.clean_xy(spark, data_dir)
    scaler = features.fit_scalar_scaler(points, ["dataset"], ["x"])
    z = (F.col("x") - F.col("x_mean")) / F.col("x_std")
    return (points.join(scaler, "dataset")
            .select("point_id", "dataset", features.powers(z, degree).alias("powers"), "y"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = inputs.clean_labelled(spark, data_dir)
    return splits.train_test_parts(rows.select("row_id", "dataset"), ["dataset"]).select("row_id", "dataset", "pos", "part")


def validation_split(spark: SparkSession, data_dir: str, fraction: float = 0.2) -> DataFrame:
    rows = inputs.clean_multi(spark, data_dir)
    return (splits.validation_parts(rows.select("row_id", "dataset"), ["dataset"], fraction=fraction)
            .select("row_id", "dataset", "pos", "part"))


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    rows = inputs.clean_labelled(spark, data_dir)
    return splits.kfold_parts(rows.select("row_id", "dataset"), ["dataset"], k=k).select("row_id", "dataset", "pos", "fold")


def shuffle_batches(spark: SparkSession, data_dir: str, epochs: int = 3, batch_size: int = 32,
                    seed: int = 0) -> DataFrame:
    """Mini-batch of every training row of each multi-output data set, per epoch."""
    rows = inputs.clean_multi(spark, data_dir)
    train = (splits.validation_parts(rows.select("row_id", "dataset"), ["dataset"]).where(F.col("part") == "train")
             .select("row_id", "dataset"))
    return (splits.shuffled_batches(train, ["dataset"], epochs=epochs, batch_size=batch_size, seed=seed)
            .select("dataset", "epoch", "row_id", "batch"))
