"""Scoring arriving single-feature points with every stored logistic model of their data set.

A stream-static join: points are deduplicated by ``point_id`` (stateful,
kept in the checkpoint), joined to the model table, which is small and
broadcast, and appended to a Parquet sink whose commit log makes the output
exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arrays import is_finite
from ..operators.regression import logistic_probability
from ..sources.store import read_if_written

SCORES_SCHEMA = "model_id bigint, point_id bigint, probability double, predicted int"


def scores(points: DataFrame, models: DataFrame) -> DataFrame:
    """Probability and class of each point under each model of its data set."""
    clean = points.dropDuplicates(["point_id"]).where(is_finite(F.col("x")))
    prob = logistic_probability(F.col("x"), F.col("coefficients")[1], F.col("coefficients")[0],
                                F.col("x_mean"), F.col("x_std"))
    return (clean.join(models, "dataset")
            .select("model_id", "point_id", prob.alias("probability"))
            .withColumn("predicted", (F.col("probability") >= 0.5).cast("int")))


def start(points: DataFrame, models: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    writer = (scores(points, models).writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_scores(spark: SparkSession, table_path: str) -> DataFrame:
    return read_if_written(spark, table_path, SCORES_SCHEMA)
