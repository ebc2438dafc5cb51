"""Naive Bayes fits against SQL, posterior laws, and moment-based folds against refitting."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfit.operators.ranking import with_positions
from sparkfit.plans import bayes, bayes_sql

from .compare import assert_matches, data_dir, duck

CASES = [
    ("nb_gaussian_fit", bayes_sql.GAUSSIAN_CLASS_STATISTICS, ["dataset", "label", "feature_idx"]),
    ("nb_multinomial_fit", bayes_sql.MULTINOMIAL_PROBABILITIES, ["dataset", "label", "feature_idx"]),
    ("nb_bernoulli_fit", bayes_sql.BERNOULLI_PROBABILITIES, ["dataset", "label", "feature_idx"]),
    ("nb_feature_importance", bayes_sql.GAUSSIAN_FEATURE_IMPORTANCE, ["dataset", "feature_idx"]),
    ("nb_predict", bayes_sql.GAUSSIAN_PREDICTIONS, ["row_id"]),
    ("nb_predict_proba", bayes_sql.GAUSSIAN_CLASS_POSTERIORS, ["row_id"]),
    ("mean_log_likelihood", bayes_sql.MEAN_LOG_POSTERIOR, ["dataset"]),
    ("classification_report", bayes_sql.MACRO_REPORT, ["dataset"]),
    ("confidence_by_outcome", bayes_sql.CONFIDENCE_BY_OUTCOME, ["dataset"]),
    ("nb_score_new_rows", bayes_sql.NEW_ROW_CLASSES, ["row_id"]),
    ("nb_cv", bayes_sql.GAUSSIAN_CV_ACCURACY, ["dataset"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_jobs_match_sql(spark, sf, name, sql, key):
    expected = duck(data_dir(sf)).execute(sql).fetchdf()
    assert_matches(getattr(bayes, name)(spark, data_dir(sf)), expected, key, rtol=1e-8, atol=1e-10)


def test_posteriors_sum_to_one_and_peak_at_prediction(spark):
    scored = bayes.scored_test_rows(spark, data_dir("sf0.01")).toPandas()
    for _, r in scored.iterrows():
        p = np.array(r["probabilities"])
        assert p.sum() == pytest.approx(1.0, abs=1e-9)
        assert r["classes"][int(np.argmax(p))] == r["predicted"]


def test_reloaded_model_labels_held_out_rows_alike(spark):
    folder = data_dir("sf0.001")
    bayes.nb_gaussian_fit(spark, folder)
    test = bayes.split_labelled(spark, folder).where("part = 'test'")
    again = bayes.classified(test, *bayes.load_gaussian(spark, folder)).select("row_id", "predicted")
    assert sorted(again.collect()) == sorted(bayes.nb_predict(spark, folder).select("row_id", "predicted").collect())


def _refit_accuracy(x, y, k):
    n = len(y)
    size = n // k
    accs = []
    for f in range(k):
        test = np.zeros(n, bool)
        test[f * size:(f + 1) * size] = True
        xt, yt = x[~test], y[~test]
        mu, sd = xt.mean(0), xt.std(0)
        sd = np.where(sd < 1e-10, 1.0, sd)
        zt, zq = (xt - mu) / sd, (x[test] - mu) / sd
        classes = np.unique(yt)
        scores = []
        for c in classes:
            m, v = zt[yt == c].mean(0), np.maximum(zt[yt == c].var(0), 1e-9)
            s = (-(zq - m) ** 2 / (2 * v) - 0.5 * np.log(2 * np.pi * v)).sum(1)
            scores.append(np.log((yt == c).mean()) + s)
        pred = classes[np.argmax(np.array(scores), 0)]
        accs.append((pred == y[test]).mean())
    return float(np.mean(accs))


def test_fold_models_from_moments_equal_refitting(spark):
    rng = np.random.default_rng(11)
    # made up for the test: 3 classes with shifted means, 103 rows so a remainder always trains
    y = rng.integers(0, 3, 103)
    x = rng.normal(0, 1, (103, 4)) + y[:, None] * 0.8 + np.array([100.0, -5.0, 0.0, 3.0])
    rows = [(int(i) * 3 + 1, "d", [float(v) for v in x[i]], int(y[i])) for i in range(103)]
    df = spark.createDataFrame(rows, "row_id long, dataset string, features array<double>, label int")
    ranked = with_positions(df, ["dataset"], ["row_id"])
    out = bayes._cv(ranked, [5], [{"config_id": 0, "nb_type": "gaussian", "alpha": 0.0, "scaling": True,
                                   "folds": 5}]).collect()
    assert out[0]["folds"] == 5
    assert out[0]["mean_accuracy"] == pytest.approx(_refit_accuracy(x, y, 5), abs=1e-12)


def test_report_and_confidence_cover_tested_sets(spark):
    report = bayes.classification_report(spark, data_dir("sf0.01"))
    conf = bayes.confidence_by_outcome(spark, data_dir("sf0.01"))
    assert report.count() == conf.count() > 0
    assert report.where((F.col("accuracy") < 0) | (F.col("accuracy") > 1)).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sweep_matches_refitting_sql(spark, sf):
    expected = duck(data_dir(sf)).execute(bayes_sql.NB_GRID_ACCURACY).fetchdf()
    got = bayes.nb_sweep(spark, data_dir(sf))
    assert_matches(got, expected, ["config_id", "dataset"], rtol=1e-12, atol=1e-12)


@pytest.mark.parametrize("nb_type,sql", [("multinomial", bayes_sql.MULTINOMIAL_FEATURE_IMPORTANCE),
                                         ("bernoulli", bayes_sql.BERNOULLI_FEATURE_IMPORTANCE)])
def test_discrete_importance_matches_sql(spark, nb_type, sql):
    expected = duck(data_dir("sf0.01")).execute(sql).fetchdf()
    got = bayes.nb_feature_importance(spark, data_dir("sf0.01"), nb_type=nb_type)
    assert_matches(got, expected, ["dataset", "feature_idx"], rtol=1e-8, atol=1e-12)
