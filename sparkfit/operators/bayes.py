"""Naive Bayes: Gaussian, multinomial and Bernoulli models.

Fitting is one grouped aggregate per (group, class, feature position) after
``posexplode``; the model is a small table.  For scoring, the long model is
folded into one row per group holding the sorted classes and per-class
arrays, joined by broadcast, and every class score is an array expression,
so scoring never shuffles the rows.

Cross-validation derives every fold's model from one pass: the rows are
summarised per (group, fold, class, position) as count, mean, squared
deviation sum, value sum and count above one half.  A fold's training
statistics combine the cells of the other folds (Chan, Golub and LeVeque's
pairwise update), and standardising is an affine map of those statistics,
so no row is copied per fold.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sizing import collect_small, small_table

VARIANCE_FLOOR = 1e-9
NEG_INF = float("-inf")
LOG_2PI = math.log(2 * math.pi)


def class_counts(train: DataFrame, group: list[str]) -> DataFrame:
    counts = train.groupBy(*group, "label").agg(F.count(F.lit(1)).alias("_nc"))
    totals = counts.groupBy(*group).agg(F.sum("_nc").alias("_n"))
    return counts.join(totals, group).withColumn("prior", F.col("_nc") / F.col("_n"))


def fit_gaussian(train: DataFrame, group: list[str]) -> DataFrame:
    """Per (group, label, feature_idx): mean, population variance (>= 1e-9), prior."""
    cells = (train.select(*group, "label", F.posexplode("features").alias("feature_idx", "_x"))
             .groupBy(*group, "label", "feature_idx")
             .agg(F.avg("_x").alias("mean"),
                  F.greatest(F.var_pop("_x"), F.lit(VARIANCE_FLOOR)).alias("variance")))
    priors = class_counts(train, group).select(*group, "label", "prior")
    return (cells.join(priors, [*group, "label"])
            .select(*group, "label", F.col("feature_idx").cast("int"), "mean", "variance", "prior"))


def fit_multinomial(train: DataFrame, group: list[str], alpha: float = 1.0) -> DataFrame:
    """Per (group, label, feature_idx): ``(S_cj + a) / (S_c + a d)`` and the prior."""
    sums = (train.select(*group, "label", F.size("features").alias("_d"),
                         F.posexplode("features").alias("feature_idx", "_x"))
            .groupBy(*group, "label", "feature_idx")
            .agg(F.sum("_x").alias("_s"), F.first("_d").alias("_d")))
    totals = sums.groupBy(*group, "label").agg(F.sum("_s").alias("_sc"))
    priors = class_counts(train, group).select(*group, "label", "prior")
    p = (F.col("_s") + F.lit(alpha)) / (F.col("_sc") + F.lit(alpha) * F.col("_d"))
    return (sums.join(totals, [*group, "label"]).join(priors, [*group, "label"])
            .select(*group, "label", F.col("feature_idx").cast("int"), p.alias("p"), "prior"))


def fit_bernoulli(train: DataFrame, group: list[str], alpha: float = 1.0) -> DataFrame:
    """Per (group, label, feature_idx): ``(count(x > 0.5) + a) / (n_c + 2a)`` and the prior."""
    cells = (train.select(*group, "label", F.posexplode("features").alias("feature_idx", "_x"))
             .groupBy(*group, "label", "feature_idx")
             .agg(F.sum((F.col("_x") > 0.5).cast("long")).alias("_on"), F.count(F.lit(1)).alias("_nc")))
    priors = class_counts(train, group).select(*group, "label", "prior")
    p = (F.col("_on") + F.lit(alpha)) / (F.col("_nc") + F.lit(2 * alpha))
    return (cells.join(priors, [*group, "label"])
            .select(*group, "label", F.col("feature_idx").cast("int"), p.alias("p"), "prior"))


def gaussian_model_table(model: DataFrame, group: list[str]) -> DataFrame:
    """One row per group: sorted ``classes``, ``log_priors``, per-class ``means``, ``variances``."""
    per_class = (model.groupBy(*group, "label")
                 .agg(F.first("prior").alias("prior"),
                      F.sort_array(F.collect_list(F.struct("feature_idx", "mean", "variance"))).alias("_f")))
    return (per_class.groupBy(*group)
            .agg(F.sort_array(F.collect_list(F.struct("label", "prior", "_f"))).alias("_c"))
            .select(*group, F.col("_c.label").alias("classes"),
                    F.transform(F.col("_c.prior"), lambda p: F.log(p)).alias("log_priors"),
                    F.transform(F.col("_c._f"), lambda f: f["mean"]).alias("means"),
                    F.transform(F.col("_c._f"), lambda f: f["variance"]).alias("variances")))


def gaussian_model_rows(model: DataFrame, group: list[str]) -> DataFrame:
    """``gaussian_model_table`` for few groups, as a model-sized table for broadcast joins."""
    return small_table(gaussian_model_table(model, group))


def gaussian_scores(x: Column, log_priors: Column, means: Column, variances: Column) -> Column:
    """``ln prior_c + sum_j (-(x_j - m_cj)^2 / (2 v_cj) - 0.5 ln(2 pi v_cj))`` for every class c."""
    def score(lp, c):
        mu = F.element_at(means, c + 1)
        var = F.element_at(variances, c + 1)
        terms = F.transform(x, lambda xv, j: (-(xv - F.element_at(mu, j + 1)) ** 2
                                              / (2 * F.element_at(var, j + 1))
                                              - 0.5 * F.log(2 * math.pi * F.element_at(var, j + 1))))
        return lp + F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)
    return F.transform(log_priors, score)


def best_class(classes: Column, scores: Column) -> Column:
    """Class of the largest score; ties (and all -infinity) go to the first, smallest class."""
    clean = F.transform(scores, lambda s: F.when(F.isnan(s) | s.isNull(), F.lit(NEG_INF)).otherwise(s))
    return F.element_at(classes, F.array_position(clean, F.array_max(clean)).cast("int"))


def softmax(scores: Column) -> Column:
    """``exp(s - max) / sum`` over the classes."""
    top = F.array_max(scores)
    ex = F.transform(scores, lambda s: F.exp(s - top))
    total = F.aggregate(ex, F.lit(0.0), lambda a, b: a + b)
    return F.transform(ex, lambda e: e / total)


# ------------------------------------------------------------ cross-validation

def fold_cells(rows: DataFrame, group: list[str], fold_col: str) -> list:
    """Per (group, fold, label, position): n, mean, M2, sum and count above 0.5 (collected)."""
    cells = (rows.select(*group, F.coalesce(F.col(fold_col), F.lit(-1)).alias("_fold"), "label",
                         F.posexplode("features").alias("_j", "_x"))
             .groupBy(*group, "_fold", "label", "_j")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("_x").alias("mean"),
                  (F.var_pop("_x") * F.count(F.lit(1))).alias("m2"), F.sum("_x").alias("s"),
                  F.sum((F.col("_x") > 0.5).cast("long")).alias("on")))
    return collect_small(cells, limit=5_000_000)


def _combine(n, mean, m2):
    """Pooled count, mean and squared-deviation sum of cells (arrays over cells)."""
    tot = n.sum(0)
    with np.errstate(invalid="ignore", divide="ignore"):
        mu = np.where(tot > 0, (n * mean).sum(0) / np.where(tot > 0, tot, 1), 0.0)
    m2_all = m2.sum(0) + (n * (mean - mu) ** 2).sum(0)
    return tot, mu, m2_all


class FoldModels:
    """Naive Bayes models of every (group, fold), built from ``fold_cells``."""

    def __init__(self, cells: list, group: list[str]):
        self.group = group
        by_key: dict = {}
        for r in cells:
            key = tuple(r[g] for g in group)
            by_key.setdefault(key, []).append(r)
        self.data = {}
        for key, rs in by_key.items():
            folds = sorted({r["_fold"] for r in rs})
            labels = sorted({r["label"] for r in rs})
            width = max(r["_j"] for r in rs) + 1
            shape = (len(folds), len(labels), width)
            arr = {k: np.zeros(shape) for k in ("n", "mean", "m2", "s", "on")}
            fi = {f: i for i, f in enumerate(folds)}
            li = {c: i for i, c in enumerate(labels)}
            for r in rs:
                at = (fi[r["_fold"]], li[r["label"]], r["_j"])
                for k in arr:
                    arr[k][at] = r[k]
            self.data[key] = (folds, np.array(labels), arr)

    def folds(self, key) -> list[int]:
        return [f for f in self.data[key][0] if f >= 0]

    def model(self, key, fold: int, nb_type: str, alpha: float, scaling: bool) -> dict:
        """The model fitted on every row of ``key`` outside ``fold``."""
        folds, labels, arr = self.data[key]
        keep = np.array([f != fold for f in folds])
        n, mean, m2 = arr["n"][keep], arr["mean"][keep], arr["m2"][keep]
        nc = n[:, :, 0].sum(0)
        present = nc > 0
        classes = labels[present]
        total = nc.sum()
        out = {"classes": classes, "log_priors": np.log(nc[present] / total)}
        if scaling:
            flat = (n.reshape(-1, n.shape[2]), mean.reshape(-1, n.shape[2]), m2.reshape(-1, n.shape[2]))
            cnt, mu, m2_all = _combine(*flat)
            sd = np.sqrt(m2_all / np.maximum(cnt, 1))
            sd = np.where(sd < 1e-10, 1.0, sd)
        else:
            mu, sd = np.zeros(n.shape[2]), np.ones(n.shape[2])
        out["mu"], out["sd"] = mu, sd
        cn, cmean, cm2 = _combine(n, mean, m2)
        cn, cmean, cm2 = cn[present], cmean[present], cm2[present]
        if nb_type == "gaussian":
            out["means"] = (cmean - mu) / sd
            out["variances"] = np.maximum((cm2 / cn) / sd ** 2, VARIANCE_FLOOR)
        elif nb_type == "multinomial":
            s = arr["s"][keep].sum(0)[present]
            if scaling:
                s = (s - cn * mu) / sd
            d = s.shape[1]
            out["p"] = (s + alpha) / (s.sum(1, keepdims=True) + alpha * d)
        elif nb_type == "bernoulli":
            if scaling:
                raise ValueError("cross-validated Bernoulli models take unscaled features")
            on = arr["on"][keep].sum(0)[present]
            out["p"] = (on + alpha) / (cn + 2 * alpha)
        else:
            raise ValueError(f"unknown naive Bayes type {nb_type!r}")
        out["type"] = nb_type
        return out


def _ln(p):
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.log(p)


def numpy_scores(model: dict, x: np.ndarray) -> np.ndarray:
    """Class scores (rows x classes) of raw feature rows ``x`` under ``model``."""
    z = (x - model["mu"]) / model["sd"]
    kind = model["type"]
    if kind == "gaussian":
        m, v = model["means"], model["variances"]
        terms = -((z[:, None, :] - m[None]) ** 2) / (2 * v[None]) - 0.5 * np.log(2 * math.pi * v[None])
        sc = model["log_priors"][None] + terms.sum(2)
    elif kind == "multinomial":
        lp = _ln(model["p"])
        with np.errstate(invalid="ignore"):
            terms = np.where(z[:, None, :] > 0, z[:, None, :] * lp[None], 0.0)
        sc = model["log_priors"][None] + terms.sum(2)
    else:
        p = model["p"]
        on = z[:, None, :] > 0.5
        terms = np.where(on, _ln(p)[None], _ln(1 - p)[None])
        sc = model["log_priors"][None] + terms.sum(2)
    return np.where(np.isnan(sc), -np.inf, sc)


def numpy_predict(model: dict, x: np.ndarray) -> np.ndarray:
    """Predicted labels; the first (smallest) class wins ties and all -infinity."""
    sc = numpy_scores(model, x)
    return model["classes"][np.argmax(sc, axis=1)]


def cv_accuracy(rows: DataFrame, group: list[str], fold_col: str, models: dict) -> DataFrame:
    """Accuracy per (group..., config, fold) of rows scored by ``models[(key, fold, config)]``.

    ``rows`` holds the group columns, ``fold_col``, ``features`` and ``label``;
    rows of a null fold are never tested.
    """
    spark = rows.sparkSession
    from ..session import ship_package

    ship_package(spark)
    shipped = spark.sparkContext.broadcast(models)
    configs = sorted({c for (_, _, c) in models})
    key_schema = ", ".join(f"{g} {rows.schema[g].dataType.simpleString()}" for g in group)

    def score(batches):
        table = shipped.value
        for pdf in batches:
            out = []
            features, labels = pdf["features"].to_numpy(), pdf["label"].to_numpy()
            for (*k, f), at in pdf.groupby([*group, fold_col]).indices.items():
                x, y = np.stack(features[at]), labels[at]
                for c in configs:
                    model = table.get((tuple(k), int(f), c))
                    if model is not None:
                        out.append((*k, c, int(f), int((numpy_predict(model, x) == y).sum()), len(at)))
            cols = [*group, "config", "fold", "right", "total"]
            yield pd.DataFrame(out, columns=cols) if out else pd.DataFrame({c: [] for c in cols})

    schema = f"{key_schema}, config long, fold int, right long, total long"
    tested = rows.where(F.col(fold_col).isNotNull()).select(*group, fold_col, "features", "label")
    return (tested.mapInPandas(score, schema)
            .groupBy(*group, "config", "fold")
            .agg((F.sum("right") / F.sum("total")).alias("accuracy")))
