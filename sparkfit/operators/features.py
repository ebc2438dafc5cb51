"""Feature preparation: scalers, powers, indicators and one-hot labels.

A scaler is fitted with one grouped aggregate (``posexplode`` then
``groupBy(group, position)``, which combines map-side) and collected as a
model-sized table of one row per group holding arrays of means and
deviations.  Applying it is a broadcast join plus an array projection, so
scaling never shuffles the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import safe_std, scale_array
from .sizing import small_table


def scaler_table(rows: DataFrame, group: list[str], features: str = "features") -> DataFrame:
    """Per group: ``means`` and ``stds`` arrays (population deviation, < 1e-10 -> 1).

    For groups whose number grows with the data; ``fit_scaler`` is for few of them.
    """
    per_position = (rows.select(*group, F.posexplode(features).alias("_j", "_x"))
                    .groupBy(*group, "_j")
                    .agg(F.avg("_x").alias("_m"), F.stddev_pop("_x").alias("_s")))
    return (per_position.groupBy(*group)
            .agg(F.sort_array(F.collect_list(F.struct("_j", "_m", "_s"))).alias("_st"))
            .select(*group, F.col("_st._m").alias("means"),
                    F.transform(F.col("_st._s"), lambda s: safe_std(s)).alias("stds")))


def fit_scaler(rows: DataFrame, group: list[str], features: str = "features") -> DataFrame:
    """``scaler_table`` as a model-sized table for broadcast joins."""
    return small_table(scaler_table(rows, group, features))


def apply_scaler(rows: DataFrame, scaler: DataFrame, group: list[str],
                 features: str = "features", out: str | None = None) -> DataFrame:
    """Scale ``features`` with the group's fitted statistics; rows of unknown groups drop out."""
    out = out or features
    return (rows.join(scaler, group)
            .withColumn(out, scale_array(F.col(features), F.col("means"), F.col("stds")))
            .drop("means", "stds"))


def fit_scalar_scaler(rows: DataFrame, group: list[str], cols: list[str]) -> DataFrame:
    """Per group mean and population deviation (< 1e-10 -> 1) of scalar columns."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"_{c}_sd")]
    fitted = rows.groupBy(*group).agg(*aggs)
    for c in cols:
        fitted = fitted.withColumn(f"{c}_std", safe_std(F.col(f"_{c}_sd"))).drop(f"_{c}_sd")
    return small_table(fitted)


def powers(z: Column, degree: int) -> Column:
    """``[1, z, z^2, ..., z^degree]``."""
    terms = [F.lit(1.0), z] + [F.pow(z, F.lit(float(j))) for j in range(2, degree + 1)]
    return F.array(*terms[: degree + 1])


def binarize(features: Column, threshold: float = 0.5) -> Column:
    """1 where an element is above ``threshold`` (the threshold itself gives 0), else 0."""
    return F.transform(features, lambda x: (x > F.lit(threshold)).cast("int"))


def one_hot(label: Column, width: Column) -> Column:
    """Indicator vector of length ``width``; a label outside 0..width-1 gives all zeros."""
    return (F.when(width <= 0, F.array().cast("array<double>"))
            .otherwise(F.transform(F.sequence(F.lit(0), width - 1),
                                   lambda i: F.when(i == label, F.lit(1.0)).otherwise(F.lit(0.0)))))


def select_position(features: Column, j: int) -> Column:
    """Element ``j`` (0-based) of a feature array."""
    return F.element_at(features, j + 1)


def fit_fold_scalers(rows: DataFrame, group: list[str], fold: str, folds: int,
                     features: str = "features", out_fold: str = "cv_fold") -> DataFrame:
    """Per group and fold f: the scaler of every row outside fold f (remainder rows included).

    One aggregate gives count, mean and squared-deviation sum per (group,
    fold, position); a fold's statistics pool the other folds' cells, so no
    row is copied per fold.  Returns the group columns, ``out_fold``,
    ``means`` and ``stds`` (population deviation, < 1e-10 -> 1).
    """
    import numpy as np

    from .sizing import collect_small

    cells = collect_small(
        rows.select(*group, F.coalesce(F.col(fold), F.lit(-1)).alias("_f"), F.posexplode(features).alias("_j", "_x"))
        .groupBy(*group, "_f", "_j")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("_x").alias("m"),
             (F.var_pop("_x") * F.count(F.lit(1))).alias("m2")), limit=5_000_000)
    by_key: dict = {}
    for c in cells:
        by_key.setdefault(tuple(c[g] for g in group), []).append(c)
    out = []
    for key, cs in by_key.items():
        width = max(c["_j"] for c in cs) + 1
        for f in range(folds):
            n = np.zeros(width)
            s = np.zeros(width)
            keep = [c for c in cs if c["_f"] != f]
            for c in keep:
                n[c["_j"]] += c["n"]
                s[c["_j"]] += c["n"] * c["m"]
            mean = np.divide(s, n, out=np.zeros(width), where=n > 0)
            m2 = np.zeros(width)
            for c in keep:
                m2[c["_j"]] += c["m2"] + c["n"] * (c["m"] - mean[c["_j"]]) ** 2
            sd = np.sqrt(np.divide(m2, n, out=np.zeros(width), where=n > 0))
            sd = np.where(sd < 1e-10, 1.0, sd)
            out.append((*key, f, mean.tolist(), sd.tolist()))
    schema = (", ".join(f"{g} {rows.schema[g].dataType.simpleString()}" for g in group)
              + f", {out_fold} int, means array<double>, stds array<double>")
    return F.broadcast(rows.sparkSession.createDataFrame(out, schema))
