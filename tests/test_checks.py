"""Row and label checks against brute force over every pair, and stored indexes in small cells."""

import numpy as np
import pytest

from sparkfit.operators import knn
from sparkfit.plans import  neighbors


def test_a_stored_index_is_searched_by_cell(spark, tmp_path):
    # made-up rows: two spread data sets, a third of the first at one point
    rng = np.random.default_rng(3)
    rows = [(d, i, ([1.0, 1.0, 1.0] if d == "a" and i % 3 == 0 else rng.normal(0, 9, 3).tolist()), i % 4) for d in "ab" for i in range(900)]
    train = spark.createDataFrame(rows, "dataset string, train_id long, features array<double>, label int")
    queries = train.where("train_id < 60").select("dataset", train.train_id.alias("query_id"), "features")
    knn.build_index(train, ["dataset"], carry=["label"], cell_rows=64).save(str(tmp_path))
    index = knn.Index.load(spark, str(tmp_path), ["dataset"])
    order = ["dataset", "query_id", "rank"]
    want = knn.knn_join(queries, train, ["dataset"], carry=["label"]).toPandas().sort_values(order).reset_index(drop=True)
    assert index.search(queries).toPandas().sort_values(order).reset_index(drop=True).equals(want)
    one = queries.where("dataset = 'b' AND query_id = 7")
    placed = knn._with_cell(one.withColumn("_g", knn.F.lit(1)), index.cells, "euclidean")
    assert "PartitionFilters: [isnotnull(_part" in index._reached(placed)._jdf.queryExecution().toString()


def test_an_empty_index_finds_nothing(spark, tmp_path):
    train = spark.createDataFrame([], "dataset string, train_id long, features array<double>, label int")
    knn.build_index(train, ["dataset"], carry=["label"]).save(str(tmp_path))
    queries = spark.createDataFrame([("a", 1, [1.0])], "dataset string, query_id long, features array<double>")
    assert knn.Index.load(spark, str(tmp_path), ["dataset"]).search(queries).count() == 0
