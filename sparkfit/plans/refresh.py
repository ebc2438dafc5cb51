"""Keeping stored one-feature models current: a new fit replaces a stored one only where it predicts better."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics, regression
from ..operators.sizing import collect_small
from ..session import shared_dir, table_dir
from ..sources.store import write_table
from .regression import LINEAR_DEFAULTS, LOGISTIC_DEFAULTS, POLYNOMIAL_DEFAULTS, split_binary, split_points, stored_models

# Held-out errors that differ by less count as equal.
SAME_ERROR = 1e-9
SCALERS = ("x_mean", "x_std", "y_mean", "y_std")
WINNERS = ("dataset string, task string, family string, degree int, model_id bigint, error double, stored_error double,"
           " coefficients array<double>, x_mean double, x_std double, y_mean double, y_std double")


def best_candidate(candidates: list[dict]) -> dict | None:
    """The candidate with the smallest finite ``error``, with ``stored_error``, the smallest of the stored ones.

    Among equal errors stored models go before new ones, then the lowest degree and the smallest ``model_id`` win.
    """
    usable = [c for c in candidates if c["error"] is not None and math.isfinite(c["error"])]
    if not usable:
        return None
    least = min(c["error"] for c in usable)
    stored = [c["error"] for c in usable if c["model_id"] is not None]
    rank = lambda c: (c["model_id"] is None, c["degree"], c["model_id"] or 0)
    return min((c for c in usable if c["error"] <= least + SAME_ERROR), key=rank) | {"stored_error": min(stored, default=None)}


def _stored(spark: SparkSession, data_dir: str, families: tuple[str, ...]) -> list[dict]:
    """The stored models of some families; missing numbers become NaN, which no finite error comes from."""
    number = lambda v: math.nan if v is None else v
    rows = collect_small(stored_models(spark, data_dir, families).select("model_id", "dataset", "family", "degree", "coefficients", *SCALERS))
    return [r.asDict() | {"coefficients": [number(c) for c in r["coefficients"]], **{s: number(r[s]) for s in SCALERS}} for r in rows]


def _curves(spark: SparkSession, data_dir: str) -> list[dict]:
    """Stored and new curves with their mean squared error, in target units, on the test points."""
    points = split_points(spark, data_dir).checkpoint()
    moments = regression.training_moments(points.where("part = 'train'"), ["dataset"], 5, raw=False)
    candidates = _stored(spark, data_dir, ("linear", "polynomial"))
    for degree in range(1, 6):
        family, config = ("linear", LINEAR_DEFAULTS) if degree == 1 else ("polynomial", POLYNOMIAL_DEFAULTS)
        fits = regression.fit_moments(moments, ["dataset"], degree, [(config, True)])
        candidates += [f | {"model_id": None, "family": family, "degree": degree} for f in fits]
    errors = regression.fit_errors(points.where("part = 'test'"), "dataset", candidates)
    return [c | {"task": "xy", "error": errors.get(i)} for i, c in enumerate(candidates)]


def _classifiers(spark: SparkSession, data_dir: str) -> list[dict]:
    """Stored and new logistic models with their log loss on the test points."""
    points = split_binary(spark, data_dir).checkpoint()
    candidates = [c for c in _stored(spark, data_dir, ("logistic",)) if c["x_std"]]
    for f in regression.fit_logistic(points.where("part = 'train'"), ["dataset"], [(LOGISTIC_DEFAULTS, True)]):
        candidates.append({"model_id": None, "dataset": f["dataset"], "family": "logistic", "degree": 1, "coefficients": [f["bias"], f["weight"]],
                           "x_mean": f["x_mean"], "x_std": f["x_std"], "y_mean": None, "y_std": None})
    numbered = spark.createDataFrame([(i, c["dataset"], *map(float, (*c["coefficients"], c["x_mean"], c["x_std"]))) for i, c in enumerate(candidates)],
                                     "candidate int, dataset string, bias double, weight double, x_mean double, x_std double")
    probability = regression.logistic_probability(*[F.col(c) for c in ("x", "weight", "bias", "x_mean", "x_std")])
    scored = (points.where("part = 'test'").join(F.broadcast(numbered), "dataset")  # as many rows as were collected above
              .withColumn("probability", probability).withColumn("predicted", (F.col("probability") >= 0.5).cast("int")))
    losses = {r["candidate"]: r["log_loss"] for r in metrics.binary_metrics(scored, ["candidate"], "probability", "predicted", "label").collect()}
    return [c | {"task": "binary", "error": losses.get(i)} for i, c in enumerate(candidates)]


def refresh_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per single-feature data set, the stored or newly fitted model that predicts held-out points best.

    Curves compete by mean squared error, logistic models by log loss.  The winners are written, with
    coefficients and scalers, as table ``refreshed_models``.  A data set without any finite error has no row.
    """
    shared_dir(spark)
    by_task: dict = {}
    for c in _curves(spark, data_dir) + _classifiers(spark, data_dir):
        by_task.setdefault((c["dataset"], c["task"]), []).append(c)
    names = [f.split()[0] for f in WINNERS.split(", ")]
    winners = [tuple(w[n] for n in names) for own in by_task.values() if (w := best_candidate(own))]
    table = write_table(spark.createDataFrame(winners, WINNERS), table_dir(spark, data_dir, "refreshed_models"))
    return table.select("dataset", "task", "family", "degree", "model_id", "error", "stored_error")
