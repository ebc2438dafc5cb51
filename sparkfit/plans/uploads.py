"""From uploaded CSV lines to one evaluated model per file.

There are as many models as files, so models are never collected: scalers, class
statistics and reports are tables keyed by file, joined with the rows like any
other large table.  A file that holds many of the lines is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arrays import all_finite, is_finite
from ..operators import bayes, features, metrics, regression
from ..operators.optim import Config
from ..operators.sizing import small_table
from ..operators.splits import train_test_parts
from ..session import shared_dir, table_dir
from ..sources import csv_lines
from ..sources.store import write_table
from .bayes import macro_report
from .loading import parsed_lines

G = ["file_name"]

# Penalised fits of uploaded curves: a line for regression files, a cubic for polynomial files.
CURVES = {1: Config(penalty="l2", reg_lambda=0.01, epochs=500, patience=50),
          3: Config(penalty="l2", reg_lambda=0.01, epochs=1000, patience=100)}


def _usable_rows(rows: DataFrame) -> DataFrame:
    """Rows with finite features, as many as the first row of their file has."""
    widths = rows.groupBy(*G).agg(F.min_by(F.size("features"), F.struct("line_no", "line_id")).alias("n_features"))
    return rows.join(widths, G).where((F.size("features") == F.col("n_features")) & all_finite(F.col("features")))


def csv_upload_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test a Gaussian naive Bayes model on every uploaded classification file.

    The first four fifths of a file's usable rows train, in order of ``line_no``, and the rest test.
    The models are stored with their scalers.  Precision, recall and F1 are means over the
    classes of the training part; files without a training row have no model and no report.
    """
    shared_dir(spark)
    rows = csv_lines.classification_rows(parsed_lines(spark, data_dir, "classification"))
    rows = _usable_rows(rows).select(*G, "line_no", "line_id", "features", "label", "n_features")
    rows = train_test_parts(rows, G, order=["line_no", "line_id"]).select(*G, "part", "features", "label", "n_features").checkpoint()
    scaler = features.scaler_table(rows.where("part = 'train'"), G).checkpoint()
    rows = features.apply_scaler(rows, scaler, G)
    at = F.col("feature_idx") + 1
    model = (bayes.fit_gaussian(rows.where("part = 'train'"), G).join(scaler, G)
             .withColumns({"x_mean": F.element_at("means", at), "x_std": F.element_at("stds", at)}).drop("means", "stds"))
    model = write_table(model, table_dir(spark, data_dir, "csv_upload_models"))

    scored = rows.join(bayes.gaussian_model_table(model, G), G)
    scores = bayes.gaussian_scores(F.col("features"), F.col("log_priors"), F.col("means"), F.col("variances"))
    pairs = (scored.select(*G, "part", "n_features", "label", bayes.best_class(F.col("classes"), scores).alias("predicted"))
             .groupBy(*G, "part", "n_features", "label", "predicted").agg(F.count("*").alias("_c")).checkpoint())
    count = lambda part, where=F.lit(True): F.sum(F.when((F.col("part") == part) & where, F.col("_c")).otherwise(0))
    right = F.col("label") == F.col("predicted")
    shares = pairs.groupBy(*G).agg(
        F.first("n_features").alias("n_features"), count("train").alias("n_train"), count("test").alias("n_test"),
        F.try_divide(count("train", right), count("train")).alias("train_accuracy"),
        F.try_divide(count("test", right), count("test")).alias("test_accuracy"))
    classes = model.select(*G, F.col("label").alias("cls")).distinct()
    report = macro_report(pairs.where("part = 'test'").drop("part", "n_features"), classes, G).drop("accuracy")
    return (shares.join(classes.groupBy(*G).agg(F.count("*").cast("int").alias("n_classes")), G).join(report, G)
            .select(*G, "n_features", "n_classes", "n_train", "n_test", "train_accuracy", "test_accuracy", "precision", "recall", "f1"))


def csv_upload_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate a curve on every uploaded regression and polynomial file.

    Regression files get a line over their first feature, polynomial files a cubic.  All finite rows of a file
    both train and evaluate its model.  The models are stored with their scalers.
    """
    shared_dir(spark)
    lines = csv_lines.regression_rows(parsed_lines(spark, data_dir, "regression"))
    lines = lines.select(*G, F.lit(1).alias("degree"), F.get("features", F.lit(0)).alias("x"), F.col("target").alias("y"))
    cubics = csv_lines.xy_rows(parsed_lines(spark, data_dir, "polynomial")).select(*G, F.lit(3).alias("degree"), "x", "y")
    points = lines.unionByName(cubics).where(is_finite(F.col("x")) & is_finite(F.col("y"))).checkpoint()
    moments = regression.moment_table(points, [*G, "degree"], max(CURVES), raw=False)
    models = write_table(regression.fit_each_group(moments, *G, CURVES), table_dir(spark, data_dir, "csv_upload_curves"))
    prediction = regression.polynomial_prediction(*[F.col(c) for c in ("x", "coefficients", "x_mean", "x_std", "y_mean", "y_std")])
    scored = points.join(small_table(models), [*G, "degree"]).withColumn("prediction", prediction)
    return (metrics.regression_metrics(scored, [*G, "degree"], "prediction", "y", "degree")
            .select(*G, "degree", "n", "mse", "r2", "adjusted_r2"))
