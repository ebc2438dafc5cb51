"""Monthly backtest against a refit of every month."""

import datetime as dt

import pytest

from sparkfit.plans import backtest, backtest_sql

from .compare import assert_matches, data_dir, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_backtest_matches_refits(spark, sf):
    expected = duck(data_dir(sf)).execute(backtest_sql.ACCURACY_BY_MONTH).fetchdf()
    expected["month"] = expected["month"].dt.date
    assert_matches(backtest.monthly_backtest(spark, data_dir(sf)), expected, ["dataset", "month"])


def test_corrections_count_from_the_next_month(spark, tmp_path):
    # made-up versions: row 1 is corrected in March, row 2 becomes invalid in February and valid again in March
    at = lambda month, day=1, hour=0: dt.datetime(2026, month, day, hour, tzinfo=dt.timezone.utc)
    rows = [(1, "a", [0.0], 0, at(1)), (1, "a", [0.0], 1, at(3, 5)), (2, "a", [9.0], 1, at(1, 31, 23)), (2, "a", None, 1, at(2, 3)),
            (2, "a", [9.0], 1, at(3, 3)), (3, "a", [1.0], 0, at(2)), (4, "a", [1.0], 0, at(3)), (5, "a", [1.0], 1, at(4)), (5, "a", [1.0], 1, at(4))]
    spark.createDataFrame(rows, "row_id long, dataset string, features array<double>, label int, recorded_at timestamp").write.parquet(str(tmp_path / "feature_rows.parquet"))
    spark.createDataFrame([("a", 1, 1)], "dataset string, n_features int, n_outputs int").write.parquet(str(tmp_path / "dataset_specs.parquet"))
    got = {r.month.month: (r.n_train, r.n_test, r.accuracy) for r in backtest.monthly_backtest(spark, str(tmp_path)).collect()}
    assert got[1] == (0, 2, None)
    assert got[2] == (2, 1, 1.0)
    assert got[3] == (2, 1, 1.0)
    assert got[4][:2] == (4, 1)
