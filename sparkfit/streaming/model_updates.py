"""A Gaussian naive Bayes model that stays current while rows arrive, are repeated and are corrected.

The lasting table holds, per data set, class and feature, the sums from which means and
variances follow.  They are kept as exact decimals, with each value split into its
whole part and its fraction, so a version that was added can be taken out again and
leaves no trace: the sums depend on the rows that count, not on the order in which they
came.  Only the latest version (by ``recorded_at``) of a row counts, and only if it is valid.

Every micro-batch looks up the versions that count so far, adds the new ones, takes out
those that they replace, and writes the sums as a new version tagged with its batch id.
A batch that is replayed after a failure is recognised and not applied twice.
"""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.arrays import safe_std
from ..operators.bayes import VARIANCE_FLOOR
from ..operators.curate import check_reason, latest_versions
from ..operators.sizing import small_table
from ..session import shared_dir
from ..sources.store import VersionedTable
from .common import counted_versions

CELL = ["dataset", "label", "feature_idx"]
# Values are kept to 15 decimal places and must lie within +/- 1e14.
SUMS = {"total": "decimal(38,15)", "whole2": "decimal(38,0)", "cross": "decimal(38,15)", "part2": "decimal(38,25)"}


def _sums(x: Column, sign: Column) -> dict[str, Column]:
    """Sums of x, and of its square as w^2 + 2 w p + p^2 with whole part w and fraction p."""
    value = x.cast("decimal(29,15)")
    whole = F.floor(value).cast("decimal(15,0)")
    part = (value - whole).cast("decimal(15,15)")
    terms = {"total": value, "whole2": whole * whole, "cross": whole * part, "part2": (part * part).cast("decimal(26,25)")}
    return {name: F.sum(F.when(sign < 0, -term).otherwise(term)).cast(SUMS[name]) for name, term in terms.items()}


def sum_changes(versions: DataFrame) -> DataFrame:
    """Per cell the change in rows and sums that ``versions`` bring; their ``sign`` is 1 for new and -1 for replaced ones."""
    values = versions.select("dataset", "label", "sign", F.posexplode("features").alias("feature_idx", "x"))
    return values.groupBy(*CELL).agg(F.sum("sign").alias("n"), *[c.alias(name) for name, c in _sums(F.col("x"), F.col("sign")).items()])


def start(rows: DataFrame, specs: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Start the stream of labelled ``rows``; the sums live in a versioned table below ``table_path``."""
    spark = rows.sparkSession
    shared_dir(spark)
    table, log_path = VersionedTable(spark, f"{table_path}/sums"), f"{table_path}/versions"
    widths = small_table(specs.select("dataset", F.col("n_features").alias("width")))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_tag(batch_id):
            return
        new = latest_versions(batch.select("row_id", F.unix_micros("recorded_at").alias("ts"), "dataset", "label", "features"), order="ts")
        new = new.join(widths, "dataset", "left").withColumn("valid", check_reason(F.col("features"), F.col("label"), F.col("width")) == "ok")
        new = new.drop("width")
        counted = counted_versions(spark, log_path, batch_id)
        if counted is None:
            accepted = new.withColumn("sign", F.lit(1)).checkpoint()
            changed = accepted
        else:
            before = latest_versions(counted.join(new.select("row_id"), "row_id", "left_semi"), order="ts").checkpoint()
            newer = new.join(before.select("row_id", F.col("ts").alias("old_ts")), "row_id", "left")
            accepted = newer.where("old_ts is null or ts > old_ts").drop("old_ts").withColumn("sign", F.lit(1)).checkpoint()
            replaced = before.join(accepted.select("row_id"), "row_id", "left_semi").withColumn("sign", F.lit(-1))
            changed = accepted.unionByName(replaced)
        accepted.drop("sign").write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")
        sums = sum_changes(changed.where("valid"))
        current = table.read()
        if current is not None:
            sums = current.unionByName(sums).groupBy(*CELL).agg(
                F.sum("n").alias("n"), *[F.sum(name).cast(kind).alias(name) for name, kind in SUMS.items()])
        table.commit(sums.where("n > 0"), tag=batch_id)

    writer = rows.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


@F.pandas_udf(T.StructType([T.StructField("mean", T.DoubleType()), T.StructField("variance", T.DoubleType())]))
def _moments(n: pd.Series, total: pd.Series, whole2: pd.Series, cross: pd.Series, part2: pd.Series) -> pd.DataFrame:
    """Mean and population variance, rounded only once at the end."""
    out = []
    for count, *sums in zip(n, total, whole2, cross, part2):
        s, w, c, p = map(Fraction, sums)
        mean = s / int(count)
        out.append((float(mean), max(0.0, float((w + 2 * c + p) / int(count) - mean * mean))))
    return pd.DataFrame(out, columns=["mean", "variance"])


def read_model(spark: SparkSession, table_path: str) -> DataFrame:
    """The model of all rows that count now, over features standardised per data set.

    Per ``dataset``, ``label`` and ``feature_idx``: ``n`` rows, ``mean``, ``variance`` (at least 1e-9) and ``prior``.
    """
    cells = VersionedTable(spark, f"{table_path}/sums").read()
    if cells is None:
        return spark.createDataFrame([], "dataset string, label int, feature_idx int, n long, mean double, variance double, prior double")
    by_set = cells.groupBy("dataset", "feature_idx").agg(F.sum("n").alias("n"), *[F.sum(name).cast(kind).alias(name) for name, kind in SUMS.items()])
    by_set = by_set.select("dataset", "feature_idx", F.col("n").alias("_n"), _moments("n", *SUMS).alias("_all"))
    scale = safe_std(F.sqrt("_all.variance"))
    return (cells.withColumn("_own", _moments("n", *SUMS)).join(by_set, ["dataset", "feature_idx"])
            .select("dataset", "label", F.col("feature_idx").cast("int"), "n", ((F.col("_own.mean") - F.col("_all.mean")) / scale).alias("mean"),
                    F.greatest(F.col("_own.variance") / (scale * scale), F.lit(VARIANCE_FLOOR)).alias("variance"), (F.col("n") / F.col("_n")).alias("prior")))
