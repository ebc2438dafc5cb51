"""Stored against new models, with errors taken point by point."""

import math

import numpy as np
import pytest

from sparkfit.plans import refresh
from sparkfit.plans import regression as jobs

from .compare import data_dir


def test_ties_and_missing_errors():
    # made-up candidates of one data set
    c = lambda model_id, degree, error: {"model_id": model_id, "degree": degree, "error": error}
    assert refresh.best_candidate([c(None, 1, math.nan), c(3, 1, None)]) is None
    assert refresh.best_candidate([c(None, 1, 0.5), c(7, 3, 0.5 + 1e-10), c(5, 3, 0.5), c(2, 4, 0.5)])["model_id"] == 5
    assert refresh.best_candidate([c(None, 2, 0.5), c(None, 1, 0.5), c(1, 1, math.inf)]) == c(None, 1, 0.5) | {"stored_error": None}
    assert refresh.best_candidate([c(None, 2, 0.4), c(1, 1, 0.5), c(2, 1, 0.6)]) == c(None, 2, 0.4) | {"stored_error": 0.5}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_winners_have_the_smallest_error(spark, sf):
    folder = data_dir(sf)
    got = {(r.dataset, r.task): r for r in refresh.refresh_saved_models(spark, folder).collect()}
    stored = spark.read.parquet(f"{folder}/saved_models.parquet").toPandas()

    xy = jobs.split_points(spark, folder).where("part = 'test'").toPandas()
    new = [(m.dataset, None, d, m.coefficients, m.x_mean, m.x_std, m.y_mean, m.y_std) for d in range(1, 6)
           for m in (jobs.linear_models(spark, folder) if d == 1 else jobs.polynomial_models(spark, folder, d)).collect()]
    old = [(m.dataset, m.model_id, m.degree, m.coefficients, m.x_mean, m.x_std, m.y_mean, m.y_std) for m in stored[stored.family != "logistic"].itertuples()]
    for dataset, own in xy.groupby("dataset"):
        errors = {}
        for d, model_id, degree, theta, xm, xs, ym, ys in new + old:
            if d == dataset:
                said = sum(c * ((own.x - xm) / xs) ** j for j, c in enumerate(theta)) * ys + ym
                errors[model_id, degree] = ((said - own.y) ** 2).mean()
        r = got[dataset, "xy"]
        assert r.error == pytest.approx(min(errors.values()), rel=1e-6)
        assert errors[r.model_id, r.degree] == pytest.approx(r.error, rel=1e-6)

    binary = jobs.split_binary(spark, folder).where("part = 'test'").toPandas()
    models = [(m.dataset, None, m.bias, m.weight, m.x_mean, m.x_std) for m in jobs.logistic_models(spark, folder).collect()]
    models += [(m.dataset, m.model_id, *m.coefficients, m.x_mean, m.x_std) for m in stored[stored.family == "logistic"].itertuples()]
    for dataset, own in binary.groupby("dataset"):
        losses = {}
        for d, model_id, bias, weight, xm, xs in models:
            if d == dataset:
                p = 1 / (1 + np.exp(-(weight * (own.x - xm) / xs + bias)))
                losses[model_id] = -np.log(np.where(own.label == 1, p, 1 - p) + 1e-8).mean()
        r = got[dataset, "binary"]
        assert r.error == pytest.approx(min(losses.values()), rel=1e-6)
        assert losses[r.model_id] == pytest.approx(r.error, rel=1e-6)
