"""Decision thresholds against the statement that ranks every point."""

import pytest

from sparkfit.plans import decisions, regression_sql

from .compare import assert_matches, data_dir, duck


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_thresholds_match_sql(spark, sf):
    expected = duck(data_dir(sf)).execute(regression_sql.BEST_DECISION_THRESHOLDS).fetchdf()
    assert len(expected)
    assert_matches(decisions.tune_decision_thresholds(spark, data_dir(sf)), expected, ["model_id"])


def test_ties_single_labels_and_endless_scores(spark, tmp_path):
    # made-up points: "tied" has few distinct values, "zeros" no label 1, "far" a score beyond all numbers
    points = [(i, "tied", float(i % 3), int(i % 3 == 1)) for i in range(50)]
    points += [(100 + i, "zeros", float(i), 0) for i in range(10)] + [(200 + i, "far", 1e300 * i, i % 2) for i in range(10)]
    points += [(300 + i, "ones", float(i), 1) for i in range(10)]
    spark.createDataFrame(points, "point_id long, dataset string, x double, label int").write.parquet(str(tmp_path / "binary_points.parquet"))
    models = [(n, d, "logistic", [0.0, w], 1.0, 1.0) for n, (d, w) in enumerate([("tied", 1.0), ("tied", 0.0), ("zeros", 1.0), ("far", 1e10), ("ones", -1.0)])]
    spark.createDataFrame(models, "model_id long, dataset string, family string, coefficients array<double>, x_mean double, x_std double"
                          ).write.parquet(str(tmp_path / "saved_models.parquet"))
    got = {r.model_id: tuple(r[2:]) for r in decisions.tune_decision_thresholds(spark, str(tmp_path)).collect()}
    # of the test points 40 to 49, x is 1 for 40, 43, 46 and 49, and 2 for 41, 44 and 47
    assert set(got) == {0, 1, 4}
    assert got[0] == pytest.approx((0.0, 8 / 11, 8 / 11, 0.5))
    assert got[1] == pytest.approx((0.0, 8 / 14, 8 / 14, 0.5))
    assert got[4] == (-6.0, 0.0, 0.0, None)
