"""Exact nearest neighbours against brute force, block-size independence and tie rules."""

import glob
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfit.operators import cells, knn
from sparkfit.plans import neighbors, neighbors_sql, preparation_sql
from sparkfit.session import written

from .compare import assert_matches, data_dir, duck


BRUTE_FORCE = [
    ("knn_join_euclidean", neighbors_sql.FIVE_NEAREST_EUCLIDEAN, ["query_id", "rank"]),
    ("knn_join_manhattan", neighbors_sql.FIVE_NEAREST_MANHATTAN, ["query_id", "rank"]),
    ("knn_join_minkowski", neighbors_sql.FIVE_NEAREST_MINKOWSKI_3, ["query_id", "rank"]),
    ("knn_join_cosine", neighbors_sql.FIVE_NEAREST_COSINE, ["query_id", "rank"]),
    ("knn_neighbor_lists", neighbors_sql.NEIGHBOR_LISTS, ["query_id"]),
    ("knn_classify", neighbors_sql.MAJORITY_LABEL, ["query_id"]),
    ("knn_predict_proba", neighbors_sql.VOTE_SHARES, ["query_id"]),
    ("knn_regress", neighbors_sql.UNIFORM_KNN_REGRESSION, ["row_id"]),
    ("knn_cv_classification", neighbors_sql.KNN_CV_ACCURACY, ["dataset"]),
    ("knn_cv_regression", neighbors_sql.KNN_CV_R2, ["dataset"]),
    ("knn_store_roundtrip", preparation_sql.STANDARDIZED_ROWS, ["row_id"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", BRUTE_FORCE, ids=[b[0] for b in BRUTE_FORCE])
def test_jobs_match_brute_force_sql(spark, sf, name, sql, key):
    expected = duck(data_dir(sf)).execute(sql).fetchdf()
    got = getattr(neighbors, name)(spark, data_dir(sf))
    assert_matches(got, expected, key, rtol=1e-9, atol=1e-12)


def _sides(spark, n_train=300, n_query=40, seed=2):
    rng = np.random.default_rng(seed)
    # made up for the test: small grid values so that many distances tie exactly
    t = rng.integers(-3, 4, (n_train, 3)).astype(float)
    q = rng.integers(-3, 4, (n_query, 3)).astype(float)
    train = spark.createDataFrame([("g", i * 2 + 5, [float(v) for v in t[i]], int(i % 3)) for i in range(n_train)],
                                  "dataset string, train_id long, features array<double>, label int")
    queries = spark.createDataFrame([("g", 10_000 + i, [float(v) for v in q[i]]) for i in range(n_query)],
                                    "dataset string, query_id long, features array<double>")
    return train, queries, t, q


@pytest.mark.parametrize("metric", ["euclidean", "manhattan", "minkowski", "cosine"])
def test_blocked_plan_equals_single_block_and_brute_force(spark, metric):
    train, queries, t, q = _sides(spark)
    one = knn.knn_join(queries, train, ["dataset"], k=7, metric=metric, carry=["label"]).toPandas()
    many = knn.knn_join(queries, train, ["dataset"], k=7, metric=metric, carry=["label"],
                        query_block_rows=7, train_block_rows=23, cell_rows=23).toPandas()
    key = ["query_id", "rank"]
    one, many = one.sort_values(key).reset_index(drop=True), many.sort_values(key).reset_index(drop=True)
    assert one[["query_id", "rank", "neighbor_id"]].equals(many[["query_id", "rank", "neighbor_id"]])
    ids = np.arange(len(t)) * 2 + 5
    for qi in range(len(q)):
        d = knn.distances(q[qi:qi + 1], t, metric)[0]
        order = np.lexsort((ids, d))[:7]
        got = one[one.query_id == 10_000 + qi].sort_values("rank")
        assert got["neighbor_id"].tolist() == ids[order].tolist()


@pytest.mark.parametrize("metric", ["euclidean", "cosine"])
def test_lots_find_the_same_neighbours(spark, metric):
    rng = np.random.default_rng(3)
    rows = spark.createDataFrame([("ab"[i % 2], i, rng.normal(size=4).tolist()) for i in range(300)], "dataset string, train_id long, features array<double>")
    index = knn.build_index(rows, ["dataset"], metric, cell_rows=20)
    found = [index.search(rows.withColumnRenamed("train_id", "query_id"), 4, query_block_rows=40, lot_rows=n).orderBy("query_id", "rank").collect()
             for n in (10**6, 500)]
    assert len(found[0]) == 1200 and found[0] == found[1]


def test_a_search_derives_training_rows_once(spark):
    derived = spark.sparkContext.accumulator(0)

    @F.udf("array<double>")
    def features(i):
        derived.add(1)
        return [float(i % 17), float(i % 5)]

    ids = spark.range(400).select(F.lit("g").alias("dataset"), F.col("id").alias("train_id"))
    queries = ids.limit(50).select("dataset", F.col("train_id").alias("query_id"), F.array(F.lit(3.0), F.lit(1.0)).alias("features"))
    found = knn.knn_join(queries, ids.withColumn("features", features("train_id")), ["dataset"], k=3, cell_rows=50, materialize=False)
    assert found.count() == 150
    assert derived.value <= 2 * 400  # once for the cuts of the cells, once for all searches


def test_lots_hold_every_query_once_and_no_more_copies_than_allowed():
    sizes = [(0, 1000, 1000, 16), (1, 10, 500, 4), (2, 10, 500, 4)]
    lots = knn._lots(sizes, query_block_rows=100, lot_rows=3000)
    slices = sorted(s for lot in lots for s in lot)
    assert slices == [(0, i, 9) for i in range(9)] + [(1, 0, 1), (2, 0, 1)]
    copies = {g: (asked * cells + rows * -(-asked // 100)) for g, asked, rows, cells in sizes}
    assert all(sum(copies[g] / n for g, _, n in lot) <= 3000 for lot in lots)


def test_written_rows_leave_no_shuffle_files(spark):
    folders = list(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())
    files = lambda: {f for folder in folders for f in glob.glob(f"{folder}/*/shuffle_*.data")}
    before = files()
    rows = written(spark.range(1000).repartition(5, "id"))
    until = time.time() + 20  # Spark deletes them in the background
    while files() - before and time.time() < until:
        time.sleep(0.2)
    assert not files() - before
    assert rows.count() == 1000


def test_many_equal_rows_are_searched_in_blocks(spark):
    train = spark.createDataFrame([("g", i, [1.0, 1.0], 0) for i in range(200)] + [("g", 500 + i, [float(i), 0.0], 1) for i in range(5)],
                                  "dataset string, train_id long, features array<double>, label int")
    query = spark.createDataFrame([("g", 1, [1.0, 1.0]), ("g", 2, [9.0, 0.0])], "dataset string, query_id long, features array<double>")
    found = knn.knn_join(query, train, ["dataset"], k=3, train_block_rows=20, cell_rows=20).orderBy("query_id", "rank").collect()
    assert [r["neighbor_id"] for r in found] == [0, 1, 2, 504, 503, 502]


@pytest.mark.parametrize("metric", ["euclidean", "manhattan", "minkowski", "cosine"])
def test_measured_pairs_grow_slower_than_all_pairs(metric):
    rng = np.random.default_rng(5)
    centers = rng.normal(0, 10, (40, 3))

    def measured(depth):
        n = 64 * 2**depth
        rows, queries = (cells.placed(centers[rng.integers(0, 40, m)] + rng.normal(0, 1, (m, 3)), metric) for m in (n, 200))
        tree = cells.Cells.fitted(rows, depth)
        own = tree.of(rows)
        sizes = np.bincount(own, minlength=2**depth)
        total = 0
        for query, home in zip(queries, tree.of(queries)):
            near = np.sort(knn.distances(query[None], rows[own == home], metric, 3.0)[0])[4]
            reached = tree.within(query[None], np.array([near]), metric, 3.0)[0]
            within = knn.distances(query[None], rows, metric, 3.0)[0] <= near
            assert set(own[within]) <= set(reached)
            total += sizes[reached].sum()
        return total

    assert measured(8) < 3 * measured(4)  # with 16 times the rows


def test_minkowski_reduces_to_manhattan_and_euclidean(spark):
    train, queries, _, _ = _sides(spark, seed=4)
    for p, metric in ((1.0, "manhattan"), (2.0, "euclidean")):
        a = knn.knn_join(queries, train, ["dataset"], k=5, metric="minkowski", p=p).toPandas()
        b = knn.knn_join(queries, train, ["dataset"], k=5, metric=metric).toPandas()
        a, b = a.sort_values(["query_id", "rank"]), b.sort_values(["query_id", "rank"])
        assert np.allclose(a["distance"].to_numpy(), b["distance"].to_numpy(), rtol=1e-12)


def test_three_neighbours_literal_case(spark):
    train = spark.createDataFrame([("g", 0, [1.0, 2.0], 0), ("g", 1, [2.0, 3.0], 1), ("g", 2, [3.0, 4.0], 0)],
                                  "dataset string, train_id long, features array<double>, label int")
    query = spark.createDataFrame([("g", 9, [2.0, 3.0])], "dataset string, query_id long, features array<double>")
    nb = knn.knn_join(query, train, ["dataset"], k=2, carry=["label"]).orderBy("rank").collect()
    assert [r["neighbor_id"] for r in nb] == [1, 0]
    vote = knn.vote(knn.knn_join(query, train, ["dataset"], k=2, carry=["label"]).withColumn("w", F.lit(1.0)),
                    ["query_id"]).collect()
    assert vote[0]["predicted"] == 0


def test_vote_shares_sum_to_one_and_match_classify(spark):
    proba = neighbors.knn_predict_proba(spark, data_dir("sf0.01")).toPandas()
    classify = neighbors.knn_classify(spark, data_dir("sf0.01")).toPandas().set_index("query_id")
    for _, r in proba.iterrows():
        p = np.array(r["probabilities"])
        assert p.sum() == pytest.approx(1.0)
        assert r["classes"][int(np.argmax(p))] == classify.loc[r["query_id"], "predicted"]


def test_reloaded_model_scores_like_classify(spark):
    stored = neighbors.knn_store_roundtrip(spark, data_dir("sf0.001"))
    assert stored.count() > 0
    from sparkfit.plans import inputs
    from sparkfit.session import table_dir

    model = neighbors.KnnModel.load(spark, table_dir(spark, data_dir("sf0.001"), "knn_model"))
    again = model.classify(inputs.query_rows(spark, data_dir("sf0.001"))).toPandas().sort_values("query_id")
    direct = neighbors.knn_classify(spark, data_dir("sf0.001")).toPandas().sort_values("query_id")
    assert again.reset_index(drop=True).equals(direct.reset_index(drop=True))


@pytest.mark.parametrize("name,sql", [("knn_sweep", neighbors_sql.KNN_GRID_ACCURACY),
                                      ("knn_sweep_scaling", neighbors_sql.KNN_GRID_UNSCALED_ACCURACY)])
def test_sweep_matches_brute_force_sql(spark, name, sql):
    expected = duck(data_dir("sf0.01")).execute(sql).fetchdf()
    got = getattr(neighbors, name)(spark, data_dir("sf0.01"))
    assert_matches(got, expected, ["config_id", "dataset"], rtol=1e-12, atol=1e-12)


@pytest.mark.parametrize("metric,p", [("euclidean", 2), ("cosine", 2), ("manhattan", 1), ("minkowski", 3), ("minkowski", 1.5), ("minkowski", 0.5)])
@pytest.mark.parametrize("tied", [False, True])
def test_few_pairs_are_measured_exactly(monkeypatch, metric, p, tied):
    rng = np.random.default_rng(8)
    t, q = (rng.integers(-9, 10, (n, 4)).astype(float) if tied else rng.normal(3, 1, (n, 4)) for n in (9000, 150))
    measured, exact = [], knn.pair_distances
    monkeypatch.setattr(knn, "pair_distances", lambda a, b, *rest: measured.append(len(a)) or exact(a, b, *rest))
    i, j, d = knn.nearest_pairs(q, t, 6, metric, p)
    every = knn.distances(q, t, metric, p)
    order = np.argsort(every.round(12), axis=1, kind="stable")[:, :6]
    at = np.lexsort((j, d.round(12), i))
    assert (i[at].reshape(-1, 6) == np.arange(150)[:, None]).all()
    assert np.allclose(d[at].reshape(-1, 6), np.take_along_axis(every, order, 1), rtol=1e-12, atol=1e-14)
    assert metric == "cosine" or (j[at].reshape(-1, 6) == order).all()
    assert sum(measured) < every.size / 20
    # rows beyond a known distance are left out, those exactly at it stay
    radius = np.sort(every, axis=1)[:, 2]
    i, _, d = knn.nearest_pairs(q, t, 6, metric, p, radius + 1e-12)
    assert (d <= radius[i] + 1e-12).all() and (np.bincount(i, minlength=150) >= 3).all()


def test_searches_are_spread_over_many_tasks(spark):
    side = lambda name: spark.range(400).selectExpr("int(id % 40) _g", "0 _cell", f"id {name}", "array(double(id)) features")
    found = knn._search_cells(side("query_id"), side("train_id"), [], 2, "euclidean", 2.0, 100, 100)
    assert found.count() == 800
    assert found.select(F.spark_partition_id().alias("part")).distinct().count() > 16
