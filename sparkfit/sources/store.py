"""Versioned Parquet tables.

A table is a folder of numbered versions plus an append-only log of the
versions that were written completely.  A writer first writes the data of
version ``v`` and only then appends ``v`` to the log, so readers never see a
half-written version, and a writer that dies is simply retried with the same
number.  This gives merge-style upserts and in-place result updates on plain
Parquet without a table format library.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def _log(self) -> str:
        return f"{self.path}/_versions"

    def _version_path(self, version: int) -> str:
        return f"{self.path}/version-{version:08d}"

    def current_version(self) -> int | None:
        try:
            row = self.spark.read.parquet(self._log).agg(F.max("version")).first()
        except AnalysisException:
            return None
        return None if row is None else row[0]

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given version, or the latest committed one; None when empty."""
        version = self.current_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self._version_path(version))

    def has_tag(self, tag: int) -> bool:
        """Whether a version written for ``tag`` (e.g. a stream batch id) is committed."""
        try:
            log = self.spark.read.parquet(self._log)
        except AnalysisException:
            return False
        return log.where(F.col("tag") == tag).limit(1).count() > 0

    def commit(self, df: DataFrame, partition_by: list[str] | None = None, tag: int | None = None) -> int:
        """Write ``df`` as the next version and record it; returns its number."""
        version = (self.current_version() or 0) + 1
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._version_path(version))
        stamp = _dt.datetime.now(_dt.timezone.utc)
        (self.spark.createDataFrame([(version, stamp, tag)], "version long, committed_at timestamp, tag long")
         .coalesce(1).write.mode("append").parquet(self._log))
        return version


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write the table's next version and return a reader over it; readers of earlier versions keep theirs."""
    table = VersionedTable(df.sparkSession, path)
    return table.read(table.commit(df, partition_by))


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one while nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
