"""Regression fits against row-wise NumPy, literal cases, and stored-model jobs against SQL."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfit.operators import optim, regression
from sparkfit.plans import regression as jobs
from sparkfit.plans import regression_sql

from .compare import assert_matches, data_dir, duck

CASES = [
    ("score_saved_regression", regression_sql.SAVED_REGRESSION_SCORES, ["model_id", "point_id"]),
    ("logistic_predict_proba", regression_sql.LOGISTIC_PROBABILITIES, ["model_id", "point_id"]),
    ("logistic_predict", regression_sql.LOGISTIC_CLASSES, ["model_id", "point_id"]),
    ("saved_model_regression_metrics", regression_sql.SAVED_REGRESSION_METRICS, ["model_id"]),
    ("saved_model_classification_metrics", regression_sql.SAVED_LOGISTIC_METRICS, ["model_id"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_stored_models_match_sql(spark, sf, name, sql, key):
    expected = duck(data_dir(sf)).execute(sql).fetchdf()
    assert_matches(getattr(jobs, name)(spark, data_dir(sf)), expected, key, rtol=1e-9, atol=1e-9)


def rowwise_adam(x, y, epochs=1000, rate=0.01, tol=1e-6, patience=50, lam=0.0):
    sx, sy = x.std(), y.std()
    z = (x - x.mean()) / (sx if sx >= 1e-10 else 1.0)
    t = (y - y.mean()) / (sy if sy >= 1e-10 else 1.0)
    th, m, v, prev, bad = np.zeros(2), np.zeros(2), np.zeros(2), 1e10, 0
    for e in range(1, epochs + 1):
        lr = max(rate * 0.95 ** (e // 100), 1e-6)
        r = th[1] * z + th[0] - t
        g = np.array([r.mean(), (r * z).mean() + 2 * lam * th[1]])
        m = 0.9 * m + 0.1 * g
        v = 0.999 * v + 0.001 * g * g
        th = th - lr * (m / (1 - 0.9 ** e)) / (np.sqrt(v / (1 - 0.999 ** e)) + 1e-8)
        loss = np.mean((th[1] * z + th[0] - t) ** 2) + lam * th[1] ** 2
        if abs(prev - loss) < tol:
            break
        bad = bad + 1 if loss >= prev else 0
        if bad >= patience:
            break
        prev = loss
    return th, e, loss


def _points(spark, x, y):
    return spark.createDataFrame([("d", float(a), float(b)) for a, b in zip(x, y)], "dataset string, x double, y double")


def test_moment_fit_equals_rowwise_descent(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(-3, 3, 400)
    y = 2 * x + 1 + rng.normal(0, 0.5, 400)
    fit = regression.fit_least_squares(_points(spark, x, y), ["dataset"], 1, [(optim.Config(), True)])[0]
    th, epochs, loss = rowwise_adam(x, y)
    assert fit["epochs"] == epochs
    assert fit["coefficients"][1] == pytest.approx(th[1], rel=1e-9)
    assert fit["loss"] == pytest.approx(loss, rel=1e-9)


def test_near_linear_literal_case(spark):
    x = np.arange(1, 11, dtype=float)
    y = np.array([2.1, 3.9, 6.2, 7.8, 10.1, 12.2, 13.8, 16.1, 18.0, 19.9])
    cfg = optim.Config(penalty="l2", reg_lambda=0.01, epochs=20000, tolerance=1e-14, patience=20000)
    fit = regression.fit_least_squares(_points(spark, x, y), ["dataset"], 1, [(cfg, True)])[0]
    assert fit["x_std"] == pytest.approx(2.872281, abs=1e-6)
    assert fit["y_std"] == pytest.approx(5.720219, abs=1e-6)
    r = np.corrcoef(x, y)[0, 1]
    assert fit["coefficients"][1] == pytest.approx(r / (1 + 2 * 0.01), abs=1e-4)


def test_constant_target_stops_at_epoch_two_and_predicts_it(spark):
    fit = regression.fit_least_squares(_points(spark, [1.0] * 5, [5.0] * 5), ["dataset"], 1,
                                       [(optim.Config(), True)])[0]
    assert fit["x_std"] == 1.0 and fit["y_std"] == 1.0 and fit["epochs"] == 2
    assert fit["coefficients"][0] * fit["y_std"] + fit["y_mean"] == pytest.approx(5.0)


def test_logistic_local_and_distributed_paths_agree(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(0, 2, 300)
    label = (1.5 * x + rng.normal(0, 1, 300) > 0).astype(int)
    rows = [("a", float(v), int(lab)) for v, lab in zip(x, label)] + \
           [("b", float(v) * 3, int(1 - lab)) for v, lab in zip(x[:120], label[:120])]
    df = spark.createDataFrame(rows, "dataset string, x double, label int")
    problems = [(optim.Config(epochs=60), True), (optim.Config(optimizer="momentum", penalty="l1", epochs=40), False)]
    local = regression.fit_logistic(df, ["dataset"], problems)
    spread = regression.fit_logistic(df, ["dataset"], problems, local_row_limit=0)
    key = lambda r: (r["dataset"], r["problem"])
    for a, b in zip(sorted(local, key=key), sorted(spread, key=key)):
        assert a["epochs"] == b["epochs"]
        for f in ("weight", "bias", "loss", "accuracy"):
            assert a[f] == pytest.approx(b[f], rel=1e-9, abs=1e-12)


def test_default_fits_run_and_history_ends_at_final_loss(spark):
    fits = jobs.linear_fit(spark, data_dir("sf0.001")).collect()
    hist = jobs.training_history(spark, data_dir("sf0.001")).toPandas()
    for f in fits:
        last = hist[hist.dataset == f["dataset"]].sort_values("epoch").iloc[-1]
        assert last["epoch"] == f["epochs"] and last["loss"] == pytest.approx(f["loss"])


def test_logistic_fit_is_stored_and_accurate(spark):
    fits = jobs.logistic_fit(spark, data_dir("sf0.01")).where(F.col("accuracy").isNotNull()).collect()
    assert fits and all(0.5 <= f["accuracy"] <= 1.0 for f in fits)


def test_histories_end_where_the_fits_do(spark):
    folder = data_dir("sf0.001")
    history = jobs.fit_histories(spark, folder).toPandas()
    fits = {("polynomial", r.dataset): (r.epochs, r.loss, None) for r in jobs.polynomial_fit(spark, folder).collect()}
    fits |= {("logistic", r.dataset): (r.epochs, r.loss, r.accuracy) for r in jobs.logistic_fit(spark, folder).collect()}
    assert set(fits) == set(zip(history["family"], history["dataset"]))
    for key, run in history.groupby(["family", "dataset"]):
        run = run.sort_values("epoch")
        epochs, loss, accuracy = fits[key]
        assert run["epoch"].tolist() == list(range(1, epochs + 1)) and run["lr"].is_monotonic_decreasing
        assert run["loss"].iloc[-1] == pytest.approx(loss, rel=1e-9, abs=1e-12)
        assert run["accuracy"].isna().all() if accuracy is None else run["accuracy"].iloc[-1] == accuracy


def test_accuracy_history_is_the_same_in_one_task_and_spread(spark):
    x = np.random.default_rng(1).normal(0, 1, 200)  # made up for the test
    df = spark.createDataFrame([("d", i, float(v), int(v > 0.3 * (i % 5 - 2))) for i, v in enumerate(x)],
                               "dataset string, point_id long, x double, label int")
    problems = [(optim.Config(epochs=4), True)]
    one, spread = (regression.fit_logistic(df, ["dataset"], problems, local_row_limit=limit, keep_history=True)[0]
                   for limit in (1_000, 0))
    assert len(one["hist_accuracy"]) == 4
    assert one["hist_accuracy"] == pytest.approx(spread["hist_accuracy"])


def _plain_fit(x, y, degree, patience, rate=0.01, epochs=1000, optimizer="adam", penalty=None, lam=0.01, scaling=True):
    """Row-wise full-batch descent of one data set; a function that predicts, and the epochs run."""
    deviation = lambda v: v.std() if v.std() >= 1e-10 else 1.0
    mx, sx, my, sy = (x.mean(), deviation(x), y.mean(), deviation(y)) if scaling else (0.0, 1.0, 0.0, 1.0)
    phi = lambda v: ((v - mx) / sx)[:, None] ** np.arange(degree + 1)
    run, t, features = optim.Run([optim.Config(optimizer, penalty, lam, rate, epochs, patience=patience)], degree + 1), (y - my) / sy, phi(x)
    for e in range(1, epochs + 1):
        with np.errstate(all="ignore"):
            lr = run.step(e, np.array([0]), (features.T @ (features @ run.theta[0] - t) / len(t))[None])
            loss = np.mean((features @ run.theta[0] - t) ** 2) + run.penalty_loss(run.theta, np.array([0]))
        run.record(e, np.array([0]), loss, lr)
        if not run.active[0]:
            break
    return lambda v: phi(v) @ run.theta[0] * sy + my, e


def _split(spark, folder):
    points = jobs.split_points(spark, folder).toPandas().sort_values("point_id")
    for d, own in points.groupby("dataset"):
        yield d, own[own.part == "train"], own[own.part == "test"]


def test_predictions_and_degrees_match_rowwise_fits(spark):
    folder = data_dir("sf0.001")
    line, curve = (job(spark, folder).toPandas().set_index("point_id") for job in (jobs.linear_predict, jobs.polynomial_predict))
    sweep = {(r.dataset, r.degree): r for r in jobs.degree_sweep(spark, folder, (1, 3)).collect()}
    thetas = {r.dataset: r.coefficients for r in jobs.polynomial_fit(spark, folder).collect()}
    for r in jobs.polynomial_importance(spark, folder).collect():
        want = thetas[r.dataset][r.power]
        assert r.importance == pytest.approx(want if r.power == 0 else abs(want), rel=1e-9, abs=1e-12)
    for d, train, test in _split(spark, folder):
        x, y, spread = train.x.to_numpy(), train.y.to_numpy(), max(train.y.std(), 1e-6)
        for got, degree, patience in ((line, 1, 50), (curve, 2, 100)):
            predict, _ = _plain_fit(x, y, degree, patience)
            assert np.allclose(got.loc[test.point_id].prediction, predict(test.x.to_numpy()), atol=1e-3 * spread)
        for degree in (1, 3):
            e = _plain_fit(x, y, degree, 100)[0](test.x.to_numpy()) - test.y.to_numpy()
            r = sweep[d, degree]
            assert r.n == len(test) and np.allclose([r.mse, r.mae], [(e * e).mean(), abs(e).mean()], rtol=1e-3, atol=1e-6 * spread)


def test_many_rows_are_fitted_from_few_bins_without_a_pass_per_epoch(spark, monkeypatch):
    rng = np.random.default_rng(7)
    x = rng.normal(30, 17, 4000)  # made up for the test
    rows = [("d", float(v), int(v + e > 30)) for v, e in zip(x, rng.normal(0, 3, 4000))]
    df = spark.createDataFrame(rows, "dataset string, x double, label int")
    # The last fit is too steep for the coarse bins.
    problems = [(optim.Config(epochs=30), True), (optim.Config(optimizer="sgd", epochs=30), False), (optim.Config(optimizer="sgd", learning_rate=1.0, epochs=10), False)]
    one = regression.fit_logistic(df, ["dataset"], problems, keep_history=True)
    monkeypatch.setattr(regression, "_logistic_distributed", None)
    binned = regression.fit_logistic(df, ["dataset"], problems, local_row_limit=0, keep_history=True)
    assert max(abs(f["weight"]) * x.std() for f in one) > 32
    for a, b in zip(one, binned):
        assert (a["epochs"], a["n"], a["problem"]) == (b["epochs"], b["n"], b["problem"])
        for f in ("weight", "bias", "hist_loss", "hist_accuracy"):
            assert b[f] == pytest.approx(a[f], rel=1e-8, abs=1e-10)
    scaled = df.selectExpr("dataset", "(x - 30) / 17 z", "double(label) y", "30D x_mean", "17D x_std")
    more = scaled.withColumn("z", F.explode(F.array([F.col("z") + i / 50_000 for i in range(10)])))
    few, many = (regression._bin_moments(d, ["dataset"], 128).count() for d in (scaled, more))
    assert many < 1.3 * few
