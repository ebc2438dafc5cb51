"""Decision thresholds of stored logistic models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arrays import is_finite
from ..operators.cumulative import running_totals
from ..operators.metrics import safe_ratio
from ..session import table_dir
from ..sources.store import write_table
from .regression import split_binary, stored_models


def _f1(true_positives, predicted, actual):
    return safe_ratio(2 * true_positives, predicted + actual)


def tune_decision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored logistic model the score from which to predict 1, and what it gains on held-out points.

    The threshold has the best F1 on the training points; ties go to the largest.  ``default_f1`` is that of
    score 0, a probability of one half.  ``auc`` is the chance that a point of label 1 scores above one of
    label 0, equal scores counting half; it is null when the test points have one label only.  Models with
    a score that isn't finite, without test points or without training points of label 1 have no row.
    The result is stored as table ``decision_thresholds``.
    """
    models = stored_models(spark, data_dir, ("logistic",))
    z = F.try_divide(F.col("coefficients")[1] * (F.col("x") - F.col("x_mean")), F.col("x_std"))
    scored = (split_binary(spark, data_dir).join(models.select("model_id", "dataset", "coefficients", "x_mean", "x_std"), "dataset")
              .select("model_id", "dataset", "part", F.coalesce(z + F.col("coefficients")[0], F.lit(float("nan"))).alias("score"),
                      F.col("label").cast("long").alias("ones"), (1 - F.col("label")).cast("long").alias("zeros")))
    finite = is_finite(F.col("score"))
    unusable = F.broadcast(scored.where(~finite).select("model_id").distinct())  # at most a row per stored model
    tally = running_totals(scored.where(finite).join(unusable, "model_id", "left_anti"),
                           ["model_id", "dataset", "part"], "score", ["ones", "zeros"]).checkpoint()

    # Of the points at or above a score.
    ones, zeros = F.col("ones_all") - F.col("ones_before"), F.col("zeros_all") - F.col("zeros_before")
    best = (tally.where("part = 'train' AND ones_all > 0").groupBy("model_id")
            .agg(F.max(F.struct(_f1(ones, ones + zeros, F.col("ones_all")).alias("f1"), "score")).alias("_best"))
            .select("model_id", F.col("_best.score").alias("threshold")))
    test = tally.where("part = 'test'").join(F.broadcast(best), "model_id")

    def f1_from(threshold):
        above = lambda c: F.sum(F.when(F.col("score") >= threshold, F.col(c)).otherwise(0))
        return _f1(above("ones"), above("ones") + above("zeros"), F.sum("ones"))

    won = F.sum(F.col("ones") * (F.col("zeros_before") + F.col("zeros") / 2))
    result = test.groupBy("model_id", "dataset", "threshold").agg(
        f1_from(F.col("threshold")).alias("f1"), f1_from(F.lit(0.0)).alias("default_f1"),
        F.try_divide(won, F.sum("ones").cast("double") * F.sum("zeros")).alias("auc"))
    return write_table(result.select("model_id", "dataset", "threshold", "f1", "default_f1", "auc"),
                       table_dir(spark, data_dir, "decision_thresholds"))
