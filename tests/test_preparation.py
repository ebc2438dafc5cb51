"""Preparation jobs against their SQL statement, plus position and merge properties."""

import pytest
from pyspark.sql import functions as F

from sparkfit.operators.curate import merge_clean_table, read_clean
from sparkfit.operators.ranking import with_positions
from sparkfit.plans import preparation, preparation_sql
from sparkfit.sources.tables import read_table

from .compare import assert_matches, data_dir, duck

CASES = [
    ("validate_feature_rows", preparation_sql.ROWS_PER_CHECK_RESULT, ["dataset", "reason"]),
    ("curate_feature_rows", preparation_sql.CLEAN_ROWS, ["row_id"]),
    ("dataset_profile", preparation_sql.DATASET_PROFILE, ["dataset"]),
    ("class_priors", preparation_sql.CLASS_PRIORS, ["dataset", "label"]),
    ("select_feature", preparation_sql.FIRST_FEATURE, ["row_id"]),
    ("standardize_features", preparation_sql.STANDARDIZED_ROWS, ["row_id"]),
    ("apply_scaler", preparation_sql.SCALED_QUERY_ROWS, ["row_id"]),
    ("binarize_features", preparation_sql.BINARY_INDICATORS, ["row_id"]),
    ("one_hot_labels", preparation_sql.ONE_HOT_LABELS, ["row_id"]),
    ("polynomial_features", preparation_sql.SQUARED_FEATURE_POWERS, ["point_id"]),
    ("train_test_split", preparation_sql.TRAIN_TEST_PARTS, ["row_id"]),
    ("validation_split", preparation_sql.VALIDATION_PARTS, ["row_id"]),
    ("kfold_assign", preparation_sql.FIVE_FOLDS, ["row_id"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, name, sql, key):
    folder = data_dir(sf)
    expected = duck(folder).execute(sql).fetchdf()
    assert_matches(getattr(preparation, name)(spark, folder), expected, key, rtol=1e-9, atol=1e-12)


def test_positions_survive_many_ranges_and_a_hot_group(spark):
    # made up for the test: one group holds most rows, ids have gaps
    rows = [("hot", i * 3) for i in range(500)] + [("cold", i * 7 + 1) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, id long").repartition(5)
    got = with_positions(df, ["g"], ["id"], ranges=16).toPandas()
    for g, part in got.groupby("g"):
        part = part.sort_values("id")
        assert part["pos"].tolist() == list(range(len(part)))
        assert set(part["n"]) == {len(part)}


def test_shuffle_batches_laws(spark):
    out = preparation.shuffle_batches(spark, data_dir("sf0.01"), epochs=2, batch_size=32, seed=7).toPandas()
    again = preparation.shuffle_batches(spark, data_dir("sf0.01"), epochs=2, batch_size=32, seed=7).toPandas()
    key = ["dataset", "epoch", "row_id"]
    assert out.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))
    for (_, _), part in out.groupby(["dataset", "epoch"]):
        sizes = part.groupby("batch").size().sort_index().tolist()
        assert all(s == 32 for s in sizes[:-1]) and 0 < sizes[-1] <= 32
        assert part["row_id"].is_unique
    e1 = out[out.epoch == 1].sort_values("row_id")["batch"].tolist()
    e2 = out[out.epoch == 2].sort_values("row_id")["batch"].tolist()
    assert e1 != e2


def test_clean_table_merge_is_idempotent_and_upserts(spark, tmp_path):
    specs = spark.createDataFrame([("a", 2)], "dataset string, n_features int")
    # made up for the test: row 2 is corrected later, row 3 is invalid
    first = spark.createDataFrame([
        (1, "a", [1.0, 2.0], 0, "2026-01-01 00:00:00"),
        (2, "a", [1.0, 2.0], 0, "2026-01-01 00:00:00"),
        (3, "a", [1.0], 1, "2026-01-01 00:00:00"),
    ], "row_id long, dataset string, features array<double>, label int, recorded_at string") \
        .withColumn("recorded_at", F.to_timestamp("recorded_at"))
    path = str(tmp_path / "clean")
    table = merge_clean_table(spark, first, specs, path)
    once = sorted(map(tuple, read_clean(table).select("row_id", "label").collect()))
    table = merge_clean_table(spark, first, specs, path)
    assert sorted(map(tuple, read_clean(table).select("row_id", "label").collect())) == once == [(1, 0), (2, 0)]
    correction = spark.createDataFrame([(2, "a", [1.0, 2.0], 1, "2026-02-01 00:00:00")],
                                       "row_id long, dataset string, features array<double>, label int,"
                                       " recorded_at string").withColumn("recorded_at", F.to_timestamp("recorded_at"))
    table = merge_clean_table(spark, correction, specs, path)
    assert sorted(map(tuple, read_clean(table).select("row_id", "label").collect())) == [(1, 0), (2, 1)]


def test_every_clean_row_is_valid(spark):
    rows = preparation.curate_feature_rows(spark, data_dir("sf0.01"))
    specs = read_table(spark, data_dir("sf0.01"), "dataset_specs")
    bad = rows.join(specs, "dataset").where(F.size("features") != F.col("n_features")).count()
    assert bad == 0


def test_rows_without_an_ordering_value_come_last(spark):
    from sparkfit.operators.ranking import with_positions

    rows = spark.createDataFrame([("a", 5), ("a", None), ("a", 1), ("b", None)], "g string, id long")
    got = {(r.g, r.id): (r.pos, r.n) for r in with_positions(rows, ["g"], ["id"]).collect()}
    assert got == {("a", 1): (0, 3), ("a", 5): (1, 3), ("a", None): (2, 3), ("b", None): (0, 1)}
