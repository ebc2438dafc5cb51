"""Naive Bayes jobs over the clean labelled rows, split 80/20 by row id per data set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bayes, features
from ..operators.sizing import small_table
from ..operators.splits import fold_of, kfold_parts, train_test_parts
from ..session import table_dir
from ..sources.store import VersionedTable, write_table
from . import inputs
from .grid import configs as grid_configs

G = ["dataset"]
GAUSSIAN_TABLE = "nb_gaussian_model"


def split_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_test_parts(inputs.clean_labelled(spark, data_dir), G)


def _gaussian(spark, data_dir):
    """Split rows, the training scaler and the fitted Gaussian model."""
    rows = split_labelled(spark, data_dir)
    train = rows.where(F.col("part") == "train")
    scaler = features.fit_scaler(train, G)
    model = bayes.fit_gaussian(features.apply_scaler(train, scaler, G), G)
    return rows, scaler, model


def nb_gaussian_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (dataset, label, feature_idx): mean and variance of standardised values, prior; stored."""
    return _stored_gaussian(spark, data_dir).select("dataset", "label", "feature_idx", "mean", "variance", "prior")


def _stored_gaussian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the Gaussian model; each row carries its feature's scaler, so both always belong together."""
    _, scaler, model = _gaussian(spark, data_dir)
    at = F.col("feature_idx") + 1
    rows = (model.join(scaler, G).withColumn("x_mean", F.element_at("means", at))
            .withColumn("x_std", F.element_at("stds", at)).drop("means", "stds"))
    return write_table(rows, table_dir(spark, data_dir, GAUSSIAN_TABLE))


def load_gaussian(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The scaler and model that ``nb_gaussian_fit`` stored last for this input, in this or an earlier application."""
    stored = VersionedTable(spark, table_dir(spark, data_dir, GAUSSIAN_TABLE)).read()
    if stored is None:
        raise ValueError(f"no naive Bayes model is stored for {data_dir}")
    per_feature = stored.groupBy("dataset", "feature_idx").agg(F.first("x_mean").alias("m"), F.first("x_std").alias("s"))
    scaler = (per_feature.groupBy("dataset").agg(F.sort_array(F.collect_list(F.struct("feature_idx", "m", "s"))).alias("f"))
              .select("dataset", F.col("f.m").alias("means"), F.col("f.s").alias("stds")))
    return small_table(scaler), stored.drop("x_mean", "x_std")


def nb_multinomial_fit(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    train = split_labelled(spark, data_dir).where(F.col("part") == "train")
    return bayes.fit_multinomial(train, G, alpha)


def nb_bernoulli_fit(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    train = split_labelled(spark, data_dir).where(F.col("part") == "train")
    return bayes.fit_bernoulli(train, G, alpha)


def nb_feature_importance(spark: SparkSession, data_dir: str, nb_type: str = "gaussian",
                          alpha: float = 1.0) -> DataFrame:
    """Importance of each feature position under the naive Bayes model ``nb_type``.

    Gaussian: ``1 / (mean over classes of variance + 1e-10)``, so features that
    classes hold tightly rank high.  Multinomial and Bernoulli: the population
    variance across classes of the feature's fitted probability, so features
    whose probability differs most between classes rank high.
    """
    if nb_type == "gaussian":
        _, _, model = _gaussian(spark, data_dir)
        return (model.groupBy("dataset", "feature_idx")
                .agg((F.lit(1.0) / (F.avg("variance") + F.lit(1e-10))).alias("importance")))
    if nb_type == "multinomial":
        model = nb_multinomial_fit(spark, data_dir, alpha)
    elif nb_type == "bernoulli":
        model = nb_bernoulli_fit(spark, data_dir, alpha)
    else:
        raise ValueError(f"unknown naive Bayes type {nb_type!r}")
    return model.groupBy("dataset", "feature_idx").agg(F.var_pop("p").alias("importance"))


def scored_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with classes, scores, predicted label and posteriors under their data set's model."""
    rows, scaler, model = _gaussian(spark, data_dir)
    return (classified(rows.where(F.col("part") == "test"), scaler, model)
            .select("row_id", "dataset", "label", "predicted", "classes", "probabilities"))


def classified(rows: DataFrame, scaler: DataFrame, model: DataFrame) -> DataFrame:
    """Unscaled ``rows`` with the classes, scores, predicted label and posteriors of their data set's model."""
    scaled = features.apply_scaler(rows, scaler, G)
    scored = scaled.join(bayes.gaussian_model_rows(model, G), G).withColumn(
        "scores", bayes.gaussian_scores(F.col("features"), F.col("log_priors"), F.col("means"),
                                        F.col("variances")))
    return (scored.withColumn("predicted", bayes.best_class(F.col("classes"), F.col("scores")))
            .withColumn("probabilities", bayes.softmax(F.col("scores"))))


def nb_score_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each data set's model with its scaler, reload both and classify the unlabelled rows with them."""
    _stored_gaussian(spark, data_dir)
    return (classified(inputs.query_rows(spark, data_dir), *load_gaussian(spark, data_dir))
            .select("row_id", "dataset", "predicted", "classes", "probabilities"))


def nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_test_rows(spark, data_dir).select("row_id", "dataset", "label", "predicted")


def nb_predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_test_rows(spark, data_dir).select("row_id", "classes", "probabilities")


def mean_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of ``ln(posterior of the true label + 1e-15)``; unseen labels add 0 but count."""
    scored = scored_test_rows(spark, data_dir)
    at = F.array_position(F.col("classes"), F.col("label")).cast("int")
    term = F.when(at > 0, F.log(F.element_at(F.col("probabilities"), F.greatest(at, F.lit(1))) + 1e-15)) \
        .otherwise(F.lit(0.0))
    return scored.groupBy("dataset").agg(F.count(F.lit(1)).alias("n"), F.avg(term).alias("value"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro precision, recall and F1 over each data set's training classes.

    Accuracy here is ``sum TP / (sum TP + sum FP + sum FN)`` over the training
    classes, the report's historical definition.
    """
    scored = scored_test_rows(spark, data_dir)
    classes = small_table(scored.select("dataset", F.explode("classes").alias("cls")).distinct())
    return confusion_report(scored, classes, G)


def confusion_report(scored: DataFrame, classes: DataFrame, group: list[str]) -> DataFrame:
    return macro_report(scored.groupBy(*group, "label", "predicted").agg(F.count(F.lit(1)).alias("_c")), classes, group)


def macro_report(pairs: DataFrame, classes: DataFrame, group: list[str]) -> DataFrame:
    """The report per group from counts ``_c`` of each (``label``, ``predicted``), over the given ``classes`` (``cls``)."""
    right = F.col("label") == F.col("predicted")
    contrib = pairs.select(*group, F.explode(F.when(right, F.array(
        F.struct(F.col("label").alias("cls"), F.col("_c").alias("tp"), F.lit(0).cast("long").alias("fp"),
                 F.lit(0).cast("long").alias("fn")))).otherwise(F.array(
        F.struct(F.col("label").alias("cls"), F.lit(0).cast("long").alias("tp"),
                 F.lit(0).cast("long").alias("fp"), F.col("_c").alias("fn")),
        F.struct(F.col("predicted").alias("cls"), F.lit(0).cast("long").alias("tp"),
                 F.col("_c").alias("fp"), F.lit(0).cast("long").alias("fn"))))).alias("_k")).select(*group, "_k.*")
    per_class = (classes.join(contrib, [*group, "cls"], "left")
                 .groupBy(*group, "cls")
                 .agg(F.coalesce(F.sum("tp"), F.lit(0)).alias("tp"), F.coalesce(F.sum("fp"), F.lit(0)).alias("fp"),
                      F.coalesce(F.sum("fn"), F.lit(0)).alias("fn")))
    eps = F.lit(1e-15)
    p = F.col("tp") / (F.col("tp") + F.col("fp") + eps)
    r = F.col("tp") / (F.col("tp") + F.col("fn") + eps)
    per_class = per_class.withColumn("P", p).withColumn("R", r).withColumn(
        "F", 2 * F.col("P") * F.col("R") / (F.col("P") + F.col("R") + eps))
    tested = pairs.select(*group).distinct()
    return (per_class.join(tested, group).groupBy(*group)
            .agg((F.sum("tp") / (F.sum("tp") + F.sum("fp") + F.sum("fn"))).alias("accuracy"),
                 F.avg("P").alias("precision"), F.avg("R").alias("recall"), F.avg("F").alias("f1")))


def confidence_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean top posterior of right and of wrong predictions (0 for an empty side)."""
    scored = scored_test_rows(spark, data_dir).withColumn("_top", F.array_max("probabilities"))
    right = F.col("label") == F.col("predicted")
    return scored.groupBy("dataset").agg(
        F.coalesce(F.avg(F.when(right, F.col("_top"))), F.lit(0.0)).alias("correct_confidence"),
        F.coalesce(F.avg(F.when(~right, F.col("_top"))), F.lit(0.0)).alias("wrong_confidence"))


# ------------------------------------------------------------ cross-validation

def _cv(rows: DataFrame, folds_list: list[int], configs: list[dict]) -> DataFrame:
    """Mean accuracy over folds per (config, dataset).

    ``rows`` carries ``pos`` and ``n``; each config names ``nb_type``,
    ``alpha``, ``scaling`` and ``folds``.
    """
    models = {}
    tagged = None
    for k in folds_list:
        with_fold = rows.withColumn("fold", fold_of("pos", "n", k)).withColumn("k", F.lit(k))
        fm = bayes.FoldModels(bayes.fold_cells(with_fold, G, "fold"), G)
        for key in fm.data:
            for f in fm.folds(key):
                for c in configs:
                    if c["folds"] == k:
                        model = fm.model(key, f, c["nb_type"], c["alpha"], c["scaling"])
                        models[((*key, k), f, c["config_id"])] = model
        tagged = with_fold if tagged is None else tagged.unionByName(with_fold)
    per_fold = bayes.cv_accuracy(tagged, [*G, "k"], "fold", models)
    return per_fold.groupBy("config", "dataset").agg(F.count(F.lit(1)).cast("int").alias("folds"),
                                                     F.avg("accuracy").alias("mean_accuracy"))


def nb_cv(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Mean accuracy of Gaussian naive Bayes over contiguous folds (remainder always trains)."""
    if k < 2:
        raise ValueError("k must be at least 2")
    rows = kfold_parts(inputs.clean_labelled(spark, data_dir), G, k=k).drop("fold")
    out = _cv(rows, [k], [{"config_id": 0, "nb_type": "gaussian", "alpha": 0.0, "scaling": True, "folds": k}])
    return out.select("dataset", "folds", "mean_accuracy")


def nb_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy of every naive Bayes configuration of the parameter grid."""
    configs = [{"config_id": g["config_id"], "nb_type": g["nb_type"], "alpha": float(g["alpha"]),
                "scaling": bool(g["scaling"]), "folds": int(g["folds"])}
               for g in grid_configs(spark, data_dir, ("naive_bayes",))]
    if not configs:
        return spark.createDataFrame([], "config_id long, dataset string, mean_accuracy double")
    rows = kfold_parts(inputs.clean_labelled(spark, data_dir), G, k=2).drop("fold")
    out = _cv(rows, sorted({c["folds"] for c in configs}), configs)
    return out.select(F.col("config").alias("config_id"), "dataset", "mean_accuracy")
