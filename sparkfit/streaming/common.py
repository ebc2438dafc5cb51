"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def parquet_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def counted_versions(spark: SparkSession, log_path: str, before_batch: int) -> DataFrame | None:
    """The row versions that batches before ``before_batch`` logged; None while there are none."""
    try:
        log = spark.read.parquet(log_path)
    except AnalysisException:
        return None
    return log.where(F.col("batch") < before_batch).drop("batch")


def run_until_caught_up(query) -> None:
    """Wait for a query started with ``availableNow`` and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
