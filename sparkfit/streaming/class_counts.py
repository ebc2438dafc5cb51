"""Running per-day class counts of labelled rows, exact under late, repeated and corrected rows.

Only the latest version (by ``recorded_at``) of a row counts.  Every
micro-batch, all in Spark SQL:

1. keeps the latest version of each row in the batch;
2. looks up the version that currently counts for those rows in the
   version log (an append-only Parquet table, one folder per batch id);
3. keeps the rows whose new version is later, and turns them into count
   changes: +1 for the new (dataset, day, label), -1 for the one replaced;
4. appends those versions to the log (``overwrite`` of its own batch folder)
   and folds the changes into the counts table, written as a new version
   tagged with the batch id.

A batch replayed after a failure ignores its own log folder when looking up
current versions and is skipped once its counts are committed, so restarts
never count twice.  A late row or a re-delivery older than the counted
version changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.curate import latest_versions
from ..session import shared_dir
from ..sources.store import VersionedTable
from .common import counted_versions

COUNTS_SCHEMA = "dataset string, day date, label int, rows long"
KEY = ["dataset", "day", "label"]
MICROS_PER_DAY = 86_400_000_000


def keyed_versions(rows: DataFrame) -> DataFrame:
    """row_id, ts (microseconds), dataset, UTC day and label of each arriving row."""
    ts = F.unix_micros(F.col("recorded_at"))
    return rows.select("row_id", ts.alias("ts"), "dataset",
                       F.date_from_unix_date(F.floor(ts / F.lit(MICROS_PER_DAY)).cast("int")).alias("day"),
                       "label")


def count_changes(batch: DataFrame, counted: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(accepted new versions, count changes) of a batch against the counted versions."""
    new = latest_versions(keyed_versions(batch), key="row_id", order="ts")
    if counted is None:
        accepted = new
        changes = new.select(*KEY, F.lit(1).cast("long").alias("delta"))
        return accepted, changes
    prev = (latest_versions(counted.join(new.select("row_id"), "row_id", "left_semi"), key="row_id", order="ts")
            .select("row_id", *[F.col(c).alias(f"old_{c}") for c in ["ts", *KEY]]))
    joined = new.join(prev, "row_id", "left").where(F.col("old_ts").isNull() | (F.col("ts") > F.col("old_ts")))
    accepted = joined.select("row_id", "ts", *KEY)
    plus = joined.select(*KEY, F.lit(1).cast("long").alias("delta"))
    minus = joined.where(F.col("old_ts").isNotNull()).select(
        *[F.col(f"old_{c}").alias(c) for c in KEY], F.lit(-1).cast("long").alias("delta"))
    return accepted, plus.unionByName(minus)


def fold_changes(counts: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Current counts plus summed changes on a null-safe key (null labels count too); rows > 0 only."""
    delta = changes.groupBy(*KEY).agg(F.sum("delta").alias("delta"))
    if counts is None:
        return delta.select(*KEY, F.col("delta").alias("rows")).where(F.col("rows") > 0)
    c, d = counts.alias("c"), delta.alias("d")
    cond = None
    for k in KEY:
        e = F.col(f"c.{k}").eqNullSafe(F.col(f"d.{k}"))
        cond = e if cond is None else cond & e
    merged = c.join(d, cond, "full_outer").select(
        *[F.coalesce(F.col(f"c.{k}"), F.col(f"d.{k}")).alias(k) for k in KEY],
        (F.coalesce(F.col("c.rows"), F.lit(0)) + F.coalesce(F.col("d.delta"), F.lit(0))).alias("rows"))
    return merged.where(F.col("rows") > 0)


def start(rows: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Start the counting stream; counts live in a versioned table at ``table_path``."""
    spark = rows.sparkSession
    shared_dir(spark)
    table = VersionedTable(spark, f"{table_path}/counts")
    log_path = f"{table_path}/versions"

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_tag(batch_id):
            return
        counted = counted_versions(spark, log_path, batch_id)
        accepted, changes = count_changes(batch, counted)
        changes = changes.checkpoint()
        accepted.write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")
        table.commit(fold_changes(table.read(), changes), tag=batch_id)

    writer = rows.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_counts(spark: SparkSession, table_path: str) -> DataFrame:
    current = VersionedTable(spark, f"{table_path}/counts").read()
    if current is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return current.select("dataset", "day", "label", F.col("rows").cast("long"))
