"""Continuous ingest of uploaded CSV lines into one typed table and a quarantine.

Lines are deduplicated by ``line_id`` with a stateful ``dropDuplicates``
whose state lives in the checkpoint, so a line delivered again, also after
a restart, is dropped.  Every micro-batch is parsed with the batch loaders'
expressions and written to folders named after its batch id (``overwrite``),
so a batch replayed after a failure replaces its own output instead of
adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import csv_lines
from ..sources.store import read_if_written

TYPED_SCHEMA = "line_id bigint, kind string, file_name string, line_no bigint, features array<double>, target double"


def start(lines: DataFrame, table_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True):
    unique = lines.dropDuplicates(["line_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = csv_lines.parse_lines(batch).persist()
        csv_lines.typed_rows(parsed).write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")
        csv_lines.quarantine_rows(parsed).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        parsed.unpersist()

    writer = unique.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_typed(spark: SparkSession, table_path: str) -> DataFrame:
    return read_if_written(spark, table_path, TYPED_SCHEMA).select(*[c.split()[0] for c in TYPED_SCHEMA.split(", ")])
