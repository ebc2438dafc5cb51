"""Jobs of the one-feature regression models: fit, store, reload, score, evaluate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics, optim, regression
from ..operators.optim import Config
from ..operators.sizing import small_table
from ..operators.splits import train_test_parts
from ..session import shared_dir, table_dir
from ..sources.store import write_table
from ..sources.tables import read_table
from . import inputs
from .grid import configs

# Settings of the default fits: Adam, rate 0.01 with decay, 1000 epochs, tolerance 1e-6.
LINEAR_DEFAULTS = Config(optimizer="adam", learning_rate=0.01, epochs=1000, tolerance=1e-6, patience=50)
POLYNOMIAL_DEFAULTS = Config(optimizer="adam", learning_rate=0.01, epochs=1000, tolerance=1e-6, patience=100)
LOGISTIC_DEFAULTS = Config(optimizer="adam", learning_rate=0.01, epochs=1000, tolerance=1e-6, patience=50)

MODEL_SCHEMA = ("dataset string, degree int, coefficients array<double>, x_mean double, x_std double,"
                " y_mean double, y_std double, epochs int, loss double")


def split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean xy points with ``part``: the first 80% by point_id of each data set train."""
    points = inputs.clean_xy(spark, data_dir)
    return train_test_parts(points, ["dataset"], order="point_id")


def _fit_polynomial(spark, data_dir, degree, config):
    points = split_points(spark, data_dir)
    train = points.where(F.col("part") == "train")
    return regression.fit_least_squares(train, ["dataset"], degree, [(config, True)]), points


def _model_frame(spark, fits, degree):
    rows = [(f["dataset"], degree, f["coefficients"], f["x_mean"], f["x_std"], f["y_mean"], f["y_std"],
             f["epochs"], f["loss"]) for f in fits]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def _stored_fits(spark, data_dir, degree, config, name):
    """Fit every xy data set, store the models, and return them with the points they were split from."""
    fits, points = _fit_polynomial(spark, data_dir, degree, config)
    return write_table(_model_frame(spark, fits, degree), table_dir(spark, data_dir, name)), points


def linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default linear model of every xy data set and store it as a model table."""
    return _stored_fits(spark, data_dir, 1, LINEAR_DEFAULTS, "linear_models")[0]


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per data set: weight, bias (scaled units), scaler, epochs and final loss."""
    return linear_models(spark, data_dir).select(
        "dataset", F.col("coefficients")[1].alias("weight"), F.col("coefficients")[0].alias("bias"),
        "x_mean", "x_std", "y_mean", "y_std", "epochs", "loss")


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and rate of every epoch of the default linear fits."""
    fits, _ = _fit_polynomial(spark, data_dir, 1, LINEAR_DEFAULTS)
    rows = [(f["dataset"], e, loss, lr) for f in fits for e, loss, lr in f["history"]]
    return spark.createDataFrame(rows, "dataset string, epoch int, loss double, lr double")


def linear_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions in target units for the test points of every xy data set."""
    models, points = _stored_fits(spark, data_dir, 1, LINEAR_DEFAULTS, "linear_models")
    models, test = small_table(models), points.where(F.col("part") == "test")
    pred = regression.linear_prediction(F.col("x"), F.col("coefficients")[1], F.col("coefficients")[0],
                                        F.col("x_mean"), F.col("x_std"), F.col("y_mean"), F.col("y_std"))
    return test.join(models, "dataset").select("point_id", "dataset", "y", pred.alias("prediction"))


def polynomial_models(spark: SparkSession, data_dir: str, degree: int = 2) -> DataFrame:
    return _stored_fits(spark, data_dir, degree, POLYNOMIAL_DEFAULTS, f"polynomial_models_d{degree}")[0]


def polynomial_fit(spark: SparkSession, data_dir: str, degree: int = 2) -> DataFrame:
    """Per data set: coefficients of the standardised feature's powers, scaler, epochs, loss."""
    return polynomial_models(spark, data_dir, degree)


def polynomial_predict(spark: SparkSession, data_dir: str, degree: int = 2) -> DataFrame:
    models, points = _stored_fits(spark, data_dir, degree, POLYNOMIAL_DEFAULTS, f"polynomial_models_d{degree}")
    models, test = small_table(models), points.where(F.col("part") == "test")
    pred = regression.polynomial_prediction(F.col("x"), F.col("coefficients"), F.col("x_mean"),
                                            F.col("x_std"), F.col("y_mean"), F.col("y_std"))
    return test.join(models, "dataset").select("point_id", "dataset", "y", pred.alias("prediction"))


def polynomial_importance(spark: SparkSession, data_dir: str, degree: int = 2) -> DataFrame:
    """Importance of each power: the intercept with its sign, the others by absolute value."""
    models = polynomial_models(spark, data_dir, degree)
    return models.select("dataset", F.posexplode("coefficients").alias("power", "theta")).select(
        "dataset", "power",
        F.when(F.col("power") == 0, F.col("theta")).otherwise(F.abs("theta")).alias("importance"))


def degree_sweep(spark: SparkSession, data_dir: str, degrees: tuple[int, ...] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Held-out error and fit measures of the default polynomial fit at each degree."""
    # The moments of the highest degree hold those of all others.  Fit and final scoring read the split
    # points: write them once to the shared folder rather than keep them cached after the result is handed back.
    shared_dir(spark)
    points = split_points(spark, data_dir).checkpoint()
    stats = regression.training_moments(points.where(F.col("part") == "train"), ["dataset"], max(degrees), raw=False)
    rows = []
    for d in degrees:
        for f in regression.fit_moments(stats, ["dataset"], d, [(POLYNOMIAL_DEFAULTS, True)]):
            rows.append((f["dataset"], d, f["coefficients"], f["x_mean"], f["x_std"], f["y_mean"], f["y_std"]))
    models = spark.createDataFrame(rows, "dataset string, degree int, coefficients array<double>,"
                                         " x_mean double, x_std double, y_mean double, y_std double")
    test = points.where(F.col("part") == "test")
    pred = regression.polynomial_prediction(F.col("x"), F.col("coefficients"), F.col("x_mean"),
                                            F.col("x_std"), F.col("y_mean"), F.col("y_std"))
    scored = test.join(F.broadcast(models), "dataset").withColumn("prediction", pred)
    return metrics.regression_metrics(scored, ["dataset", "degree"], "prediction", "y", "degree")


# ------------------------------------------------------------------ logistic

def split_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    points = inputs.clean_binary(spark, data_dir)
    return train_test_parts(points, ["dataset"], order="point_id")


def logistic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_binary(spark, data_dir).where(F.col("part") == "train")
    fits = regression.fit_logistic(train, ["dataset"], [(LOGISTIC_DEFAULTS, True)])
    rows = [(f["dataset"], f["weight"], f["bias"], f["x_mean"], f["x_std"], f["epochs"], f["loss"],
             f["accuracy"]) for f in fits]
    frame = spark.createDataFrame(rows, "dataset string, weight double, bias double, x_mean double,"
                                        " x_std double, epochs int, loss double, accuracy double")
    return write_table(frame, table_dir(spark, data_dir, "logistic_models"))


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per data set: weight, bias, scaler, epochs, final loss and training accuracy; stored."""
    return logistic_models(spark, data_dir)


def fit_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and rate of every epoch of the default polynomial and logistic fits.

    Logistic fits also give the share of training points classified right after
    each update; for polynomial fits it is null.
    """
    fits, _ = _fit_polynomial(spark, data_dir, 2, POLYNOMIAL_DEFAULTS)
    rows = [("polynomial", f["dataset"], e, loss, lr, None) for f in fits for e, loss, lr in f["history"]]
    train = split_binary(spark, data_dir).where(F.col("part") == "train")
    for f in regression.fit_logistic(train, ["dataset"], [(LOGISTIC_DEFAULTS, True)], keep_history=True):
        epochs = zip(f["hist_loss"], f["hist_lr"], f["hist_accuracy"])
        rows += [("logistic", f["dataset"], e, *values) for e, values in enumerate(epochs, 1)]
    return spark.createDataFrame(rows, "family string, dataset string, epoch int, loss double, lr double, accuracy double")


# -------------------------------------------------------------- stored models

def stored_models(spark: SparkSession, data_dir: str, families: tuple[str, ...]) -> DataFrame:
    return small_table(read_table(spark, data_dir, "saved_models").where(F.col("family").isin(*families)))


def score_saved_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored linear or polynomial model applied to every clean point of its data set."""
    return _scored_regression(spark, data_dir).select("model_id", "point_id", "prediction")


def _scored_regression(spark, data_dir, need_y=False):
    models = stored_models(spark, data_dir, ("linear", "polynomial"))
    points = inputs.clean_xy(spark, data_dir, need_y=need_y)
    pred = regression.polynomial_prediction(F.col("x"), F.col("coefficients"), F.col("x_mean"),
                                            F.col("x_std"), F.col("y_mean"), F.col("y_std"))
    return points.join(models, "dataset").withColumn("prediction", pred)


def saved_model_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, MAE, R squared and adjusted R squared of each stored regression model."""
    scored = _scored_regression(spark, data_dir, need_y=True)
    return metrics.regression_metrics(scored, ["model_id"], "prediction", "y", "degree")


def _scored_logistic(spark, data_dir, labelled):
    models = stored_models(spark, data_dir, ("logistic",))
    points = inputs.clean_binary(spark, data_dir, labelled=labelled)
    prob = regression.logistic_probability(F.col("x"), F.col("coefficients")[1], F.col("coefficients")[0],
                                           F.col("x_mean"), F.col("x_std"))
    return (points.join(models, "dataset").withColumn("probability", prob)
            .withColumn("predicted", (F.col("probability") >= 0.5).cast("int")))


def logistic_predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored_logistic(spark, data_dir, False).select("model_id", "point_id", "probability")


def logistic_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored_logistic(spark, data_dir, False).select("model_id", "point_id", "predicted")


def saved_model_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and log loss of each stored logistic model."""
    scored = _scored_logistic(spark, data_dir, True)
    return metrics.binary_metrics(scored, ["model_id"], "probability", "predicted", "label")


# ------------------------------------------------------------------- sweep

def _grid_config(g: dict, patience: int) -> optim.Config:
    return Config(optimizer=g["optimizer"], penalty=g["penalty"], reg_lambda=float(g["reg_lambda"]),
                  learning_rate=float(g["learning_rate"]), epochs=int(g["epochs"]),
                  tolerance=1e-6, patience=patience)


def regression_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every linear, polynomial and logistic configuration of the parameter grid, per data set.

    Least-squares configurations are fitted from the training moments of the highest
    degree and evaluated together on the test points, so no row is copied per
    configuration.  Logistic configurations are fitted together, and scored on the test
    points with a broadcast table of fitted parameters.
    """
    shared_dir(spark)
    grid = configs(spark, data_dir, ("linear", "polynomial", "logistic"))
    out = []
    points = split_points(spark, data_dir).checkpoint()
    ls = [g for g in grid if g["model"] in ("linear", "polynomial")]
    if ls:
        stats = regression.training_moments(points.where(F.col("part") == "train"), ["dataset"], max(int(g["degree"]) for g in ls))
        fits, chosen = [], []
        for degree in sorted({int(g["degree"]) for g in ls}):
            own = [g for g in ls if int(g["degree"]) == degree]
            problems = [(_grid_config(g, 50 if g["model"] == "linear" else 100), bool(g["scaling"])) for g in own]
            more = regression.fit_moments(stats, ["dataset"], degree, problems)
            fits += more
            chosen += [own[f["problem"]] for f in more]
        errors = regression.fit_errors(points.where(F.col("part") == "test"), "dataset", fits)
        out += [(g["config_id"], g["model"], f["dataset"], f["epochs"], f["loss"], errors.get(i), None, None)
                for i, (g, f) in enumerate(zip(chosen, fits))]
    lg = [g for g in grid if g["model"] == "logistic"]
    if lg:
        bins = split_binary(spark, data_dir)
        fits = regression.fit_logistic(bins.where(F.col("part") == "train"), ["dataset"],
                                       [(_grid_config(g, 50), bool(g["scaling"])) for g in lg])
        params = spark.createDataFrame(
            [(lg[f["problem"]]["config_id"], f["dataset"], f["weight"], f["bias"], f["x_mean"], f["x_std"])
             for f in fits], "config_id long, dataset string, weight double, bias double, x_mean double, x_std double")
        prob = regression.logistic_probability(F.col("x"), F.col("weight"), F.col("bias"), F.col("x_mean"),
                                               F.col("x_std"))
        scored = (bins.where(F.col("part") == "test").join(F.broadcast(params), "dataset")
                  .withColumn("probability", prob)
                  .withColumn("predicted", (F.col("probability") >= 0.5).cast("int")))
        m = {(r["config_id"], r["dataset"]): r for r in
             metrics.binary_metrics(scored, ["config_id", "dataset"], "probability", "predicted", "label").collect()}
        for f in fits:
            g = lg[f["problem"]]
            r = m.get((g["config_id"], f["dataset"]))
            out.append((g["config_id"], "logistic", f["dataset"], f["epochs"], f["loss"], None,
                        r["accuracy"] if r else None, r["log_loss"] if r else None))
    return spark.createDataFrame(out, "config_id long, model string, dataset string, epochs int, train_loss double,"
                                      " test_mse double, test_accuracy double, test_log_loss double")
