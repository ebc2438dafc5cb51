"""Streaming jobs over the input folder: each runs until it has caught up and returns its table.

Restarting a job reuses its checkpoint, so rows already processed are not
counted, ingested or scored again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import table_dir
from ..sources.tables import read_table
from ..streaming import class_counts, csv_ingest, model_updates, scoring
from ..streaming.common import parquet_stream, run_until_caught_up
from . import regression


def _stream(spark, data_dir, name):
    """Stream a table that is one Parquet file or a folder to which part files are added."""
    schema = read_table(spark, data_dir, name).schema
    # As a pattern, the path may be a file too; a plain path would have to be a folder.
    return parquet_stream(spark, f"{data_dir.rstrip('/')}/{name}.parque[t]", schema)


def stream_daily_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = table_dir(spark, data_dir, "stream_daily_class_counts")
    q = class_counts.start(_stream(spark, data_dir, "feature_rows"), f"{base}/table", f"{base}/_checkpoint")
    run_until_caught_up(q)
    return class_counts.read_counts(spark, f"{base}/table")


def stream_naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring each data set's naive Bayes model up to date with the labelled rows that have arrived."""
    base = table_dir(spark, data_dir, "stream_naive_bayes_model")
    q = model_updates.start(_stream(spark, data_dir, "feature_rows"), read_table(spark, data_dir, "dataset_specs"), f"{base}/table", f"{base}/_checkpoint")
    run_until_caught_up(q)
    return model_updates.read_model(spark, f"{base}/table")


def stream_ingest_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    base = table_dir(spark, data_dir, "stream_ingest_csv_lines")
    q = csv_ingest.start(_stream(spark, data_dir, "csv_lines"), f"{base}/typed", f"{base}/quarantine",
                         f"{base}/_checkpoint")
    run_until_caught_up(q)
    return csv_ingest.read_typed(spark, f"{base}/typed")


def stream_score_binary_points(spark: SparkSession, data_dir: str) -> DataFrame:
    base = table_dir(spark, data_dir, "stream_score_binary_points")
    models = regression.stored_models(spark, data_dir, ("logistic",))
    q = scoring.start(_stream(spark, data_dir, "binary_points"), models, f"{base}/scores", f"{base}/_checkpoint")
    run_until_caught_up(q)
    return scoring.read_scores(spark, f"{base}/scores")
