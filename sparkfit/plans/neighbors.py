"""Nearest-neighbour jobs: joins, votes, regression, stored models, CV and sweeps.

Training rows are the clean labelled rows, standardised per data set with
their own statistics; query rows are scaled with the same statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features, knn
from ..operators.sizing import small_table
from ..operators.splits import fold_of, train_test_parts
from ..operators.ranking import with_positions
from ..session import table_dir, written
from ..sources.store import write_table
from . import inputs
from .grid import configs as grid_configs

G = ["dataset"]


def scaled_sides(spark: SparkSession, data_dir: str):
    """Scaled training rows (train_id, label), scaled query rows (query_id) and the scaler."""
    rows = written(inputs.clean_labelled(spark, data_dir))  # cleaned once, for the scaler and for the join
    scaler = features.fit_scaler(rows, G)
    train = (features.apply_scaler(rows, scaler, G)
             .select("dataset", F.col("row_id").alias("train_id"), "features", "label"))
    queries = (features.apply_scaler(inputs.query_rows(spark, data_dir), scaler, G)
               .select("dataset", F.col("row_id").alias("query_id"), "features"))
    return train, queries, scaler


def neighbors(spark: SparkSession, data_dir: str, metric: str = "euclidean", k: int = 5,
              p: float = 2.0) -> DataFrame:
    train, queries, _ = scaled_sides(spark, data_dir)
    return knn.knn_join(queries, train, G, k=k, metric=metric, p=p, carry=["label"], materialize=False)


def _join_output(df: DataFrame) -> DataFrame:
    return df.select("query_id", F.col("rank").cast("int"), "neighbor_id", "distance")


def knn_join_euclidean(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return _join_output(neighbors(spark, data_dir, "euclidean", k))


def knn_join_manhattan(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return _join_output(neighbors(spark, data_dir, "manhattan", k))


def knn_join_minkowski(spark: SparkSession, data_dir: str, k: int = 5, p: float = 3.0) -> DataFrame:
    return _join_output(neighbors(spark, data_dir, "minkowski", k, p))


def knn_join_cosine(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return _join_output(neighbors(spark, data_dir, "cosine", k))


def knn_neighbor_lists(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Neighbour ids and distances of each query, nearest first."""
    nb = neighbors(spark, data_dir, "euclidean", k)
    lists = nb.groupBy("query_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "neighbor_id", "distance"))).alias("_l"))
    return lists.select("query_id", F.col("_l.neighbor_id").alias("neighbor_ids"),
                        F.col("_l.distance").alias("distances"))


def classify(nb: DataFrame, weighting: str = "uniform", sigma: float = 1.0) -> DataFrame:
    weighted = nb.withColumn("w", knn.neighbor_weight(F.col("distance"), weighting, sigma))
    return knn.vote(weighted, ["query_id"])


def knn_classify(spark: SparkSession, data_dir: str, k: int = 5, weighting: str = "uniform",
                 sigma: float = 1.0) -> DataFrame:
    return classify(neighbors(spark, data_dir, "euclidean", k), weighting, sigma)


def knn_predict_proba(spark: SparkSession, data_dir: str, k: int = 5, weighting: str = "uniform",
                      sigma: float = 1.0) -> DataFrame:
    """Vote share of every training class of the data set, classes ascending."""
    train, queries, _ = scaled_sides(spark, data_dir)
    nb = knn.knn_join(queries, train, G, k=k, metric="euclidean", carry=["label"], materialize=False)
    classes = small_table(train.groupBy("dataset").agg(F.sort_array(F.collect_set("label")).alias("classes")))
    weighted = nb.withColumn("w", knn.neighbor_weight(F.col("distance"), weighting, sigma))
    per_label = weighted.groupBy("dataset", "query_id", "label").agg(F.sum("w").alias("_w"))
    per_query = per_label.groupBy("dataset", "query_id").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "_w"))).alias("_m"), F.sum("_w").alias("_t"))
    share = F.transform(F.col("classes"), lambda c: F.coalesce(F.element_at(F.col("_m"), c), F.lit(0.0))
                        / F.col("_t"))
    return (per_query.join(classes, "dataset")
            .select("query_id", "classes",
                    F.when(F.col("_t") == 0, F.lit(None)).otherwise(share).alias("probabilities")))


def knn_regress(spark: SparkSession, data_dir: str, k: int = 5, weighting: str = "uniform",
                sigma: float = 1.0) -> DataFrame:
    """Weighted mean target of the k nearest training rows for each held-out row."""
    rows = train_test_parts(inputs.clean_targets(spark, data_dir), G)
    train = rows.where(F.col("part") == "train")
    scaler = features.fit_scaler(train, G)
    scaled = features.apply_scaler(rows, scaler, G)
    t = scaled.where(F.col("part") == "train").select("dataset", F.col("row_id").alias("train_id"),
                                                       "features", "target")
    q = scaled.where(F.col("part") == "test").select("dataset", F.col("row_id").alias("query_id"),
                                                      "features", "target")
    nb = knn.knn_join(q.drop("target"), t, G, k=k, metric="euclidean", carry=["target"])
    nb = nb.withColumn("w", knn.neighbor_weight(F.col("distance"), weighting, sigma))
    pred = knn.weighted_mean(nb, ["query_id"])
    return (q.join(pred, "query_id")
            .select(F.col("query_id").alias("row_id"), "dataset", "target", "prediction"))


# ------------------------------------------------------------- stored model

class KnnModel:
    """A lasting neighbour model: scaled training rows in cells, stored with the scaler of each data set."""

    def __init__(self, index: knn.Index):
        self.index = index
        self.train = index.rows.join(F.broadcast(index.groups.select("dataset", "_g")), "_g").withColumnRenamed("train_id", "row_id")

    @staticmethod
    def save(train: DataFrame, scaler: DataFrame, path: str) -> None:
        """Store scaled rows (``train_id``, dataset, features, label) and their ``scaler``."""
        knn.build_index(train, G, carry=["label"], keep_cells=False).save(path, scaler)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KnnModel":
        return cls(knn.Index.load(spark, path, G))

    def neighbors(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """The nearest training rows of raw query rows (row_id, dataset, features)."""
        scaler = small_table(self.index.groups.select("dataset", "means", "stds"))
        scaled = features.apply_scaler(queries, scaler, G).select("dataset", F.col("row_id").alias("query_id"), "features")
        return self.index.search(scaled, k)

    def classify(self, queries: DataFrame, k: int = 5, weighting: str = "uniform", sigma: float = 1.0) -> DataFrame:
        return classify(self.neighbors(queries, k), weighting, sigma)


def knn_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fitted model, reload it, score the query rows; return the stored training set."""
    train, _, scaler = scaled_sides(spark, data_dir)
    path = table_dir(spark, data_dir, "knn_model")
    KnnModel.save(train, scaler, path)
    model = KnnModel.load(spark, path)
    write_table(model.classify(inputs.query_rows(spark, data_dir)), f"{path}_scores")
    return model.train.select("row_id", "dataset", "features", "label")


# ------------------------------------------------------------ cross-validation

def _cv_sides(rows: DataFrame, target: str, k: int):
    """Per (dataset, fold): scaled held-out rows and scaled training rows (all other rows)."""
    ranked = with_positions(rows, G, ["row_id"])
    ranked = ranked.withColumn("fold", fold_of("pos", "n", k)).where(F.floor(F.col("n") / k) > 0)
    ranked = written(ranked.select("dataset", "row_id", "features", target, "fold"))  # once, not once per fold
    scaler = features.fit_fold_scalers(ranked, G, "fold", k)
    trains = ranked.withColumn("cv_fold", F.explode(F.filter(
        F.sequence(F.lit(0), F.lit(k - 1)), lambda f: F.col("fold").isNull() | (f != F.col("fold")))))
    t = (features.apply_scaler(trains, scaler, ["dataset", "cv_fold"])
         .select("dataset", "cv_fold", F.col("row_id").alias("train_id"), "features", target))
    q = (features.apply_scaler(ranked.where(F.col("fold").isNotNull()).withColumn("cv_fold", F.col("fold")),
                               scaler, ["dataset", "cv_fold"])
         .select("dataset", "cv_fold", F.col("row_id").alias("query_id"), "features", target))
    return q, t


def knn_cv_classification(spark: SparkSession, data_dir: str, k: int = 5, folds: int = 5) -> DataFrame:
    """Mean accuracy over contiguous folds of a uniform k-NN vote among the other rows."""
    q, t = _cv_sides(inputs.clean_labelled(spark, data_dir), "label", folds)
    nb = knn.knn_join(q.drop("label"), t, ["dataset", "cv_fold"], k=k, carry=["label"], materialize=False, keep_cells=False)
    pred = knn.vote(nb.withColumn("w", F.lit(1.0)), ["dataset", "cv_fold", "query_id"])
    per_fold = (q.join(pred, ["dataset", "cv_fold", "query_id"])
                .groupBy("dataset", "cv_fold")
                .agg(F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("acc")))
    return per_fold.groupBy("dataset").agg(F.count(F.lit(1)).cast("int").alias("folds"),
                                           F.avg("acc").alias("mean_accuracy"))


def knn_cv_regression(spark: SparkSession, data_dir: str, k: int = 5, folds: int = 5) -> DataFrame:
    """Mean R squared over contiguous folds of uniform k-NN regression among the other rows.

    Folds with a constant target have no R squared; a data set of only such folds gets 0 folds and a null mean.
    """
    q, t = _cv_sides(inputs.clean_targets(spark, data_dir), "target", folds)
    nb = knn.knn_join(q.drop("target"), t, ["dataset", "cv_fold"], k=k, carry=["target"], materialize=False, keep_cells=False)
    pred = knn.weighted_mean(nb.withColumn("w", F.lit(1.0)), ["dataset", "cv_fold", "query_id"])
    e = F.col("prediction") - F.col("target")
    per_fold = (q.join(pred, ["dataset", "cv_fold", "query_id"]).groupBy("dataset", "cv_fold")
                .agg(F.sum(e * e).alias("_res"), (F.var_pop("target") * F.count(F.lit(1))).alias("_tot")))
    per_fold = per_fold.withColumn("r2", F.when(F.col("_tot") == 0, F.lit(None))
                                   .otherwise(1 - F.col("_res") / F.col("_tot")))
    return per_fold.groupBy("dataset").agg(F.count("r2").cast("int").alias("folds"), F.avg("r2").alias("mean_r2"))


# ------------------------------------------------------------------- sweep

def knn_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of every k-NN configuration of the parameter grid.

    One neighbour join per (distance, p, scaling) at the largest k serves
    every k and weighting of that distance.
    """
    return _grid_accuracy(spark, data_dir, grid_configs(spark, data_dir, ("knn",)))


def knn_sweep_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sweep of ``knn_sweep`` on features as stored; the difference shows what scaling is worth."""
    return _grid_accuracy(spark, data_dir, [{**c, "scaling": False} for c in grid_configs(spark, data_dir, ("knn",))])


def _grid_accuracy(spark: SparkSession, data_dir: str, configs: list[dict]) -> DataFrame:
    if not configs:
        return spark.createDataFrame([], "config_id long, dataset string, accuracy double")
    rows = written(train_test_parts(inputs.clean_labelled(spark, data_dir), G))  # split once, not once per join
    test = rows.where(F.col("part") == "test")
    sides = {False: rows}
    if any(c["scaling"] for c in configs):
        sides[True] = written(features.apply_scaler(rows, features.fit_scaler(rows.where(F.col("part") == "train"), G), G))
    results = []
    by_join: dict = {}
    for c in configs:
        p = float(c["p_norm"]) if c["distance"] == "minkowski" else 2.0
        scaled = bool(c["scaling"])
        by_join.setdefault((c["distance"], p, scaled), []).append(c)
    for (metric, p, scaled), group in by_join.items():
        tr, te = (sides[scaled].where(F.col("part") == part) for part in ("train", "test"))
        t = tr.select("dataset", F.col("row_id").alias("train_id"), "features", "label")
        q = te.select("dataset", F.col("row_id").alias("query_id"), "features")
        top = max(int(c["k"]) for c in group)
        nb = knn.knn_join(q, t, G, k=top, metric=metric, p=p, carry=["label"], materialize=False)
        cfg = spark.createDataFrame(
            [(c["config_id"], int(c["k"]), c["weighting"], float(c["sigma"])) for c in group],
            "config_id long, k int, weighting string, sigma double")
        joined = nb.join(F.broadcast(cfg), F.col("rank") <= F.col("k"))
        d = F.col("distance")
        w = (F.when(F.col("weighting") == "distance",
                    F.when(d < 1e-10, F.lit(1e10)).otherwise(1.0 / d))
             .when(F.col("weighting") == "gaussian", F.exp(-(d * d) / (2 * F.col("sigma") * F.col("sigma"))))
             .otherwise(F.lit(1.0)))
        pred = knn.vote(joined.withColumn("w", w), ["config_id", "dataset", "query_id"])
        results.append(pred)
    allpred = results[0]
    for r in results[1:]:
        allpred = allpred.unionByName(r)
    truth = test.select("dataset", F.col("row_id").alias("query_id"), "label")
    return (allpred.join(truth, ["dataset", "query_id"]).groupBy("config_id", "dataset")
            .agg(F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy")))
