"""How models retrained every month would have done on the rows that came next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.arrays import safe_std
from ..operators import bayes, features
from ..operators.curate import check_reason
from ..operators.sizing import small_table
from ..session import shared_dir
from ..sources.tables import read_table
from . import inputs

M = ["dataset", "month"]
DAY_MICROS = 86_400_000_000


def monthly_versions(rows: DataFrame, specs: DataFrame) -> DataFrame:
    """The last version of every row in each month (UTC) that has one, with its check result.

    ``since`` is that month and ``until`` the row's next one with a version: what was known at the start of
    a month ``m`` are the versions with ``since < m <= until``.  ``first`` is the month in which the row appeared.
    """
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_micros("recorded_at") / DAY_MICROS).cast("int")), "month")
    last = (rows.groupBy("row_id", month.alias("since"))
            .agg(F.max_by(F.struct("dataset", "features", "label"), "recorded_at").alias("_v")).select("row_id", "since", "_v.*"))
    versions = Window.partitionBy("row_id")  # at most one for each month
    widths = specs.select("dataset", F.col("n_features").alias("_width"))
    return (last.withColumn("until", F.lead("since").over(versions.orderBy("since"))).withColumn("first", F.min("since").over(versions))
            .join(widths, "dataset", "left").withColumn("reason", check_reason(F.col("features"), F.col("label"), F.col("_width")))
            .drop("_width"))


def _pooled(cells: DataFrame, group: list[str]) -> DataFrame:
    """Count ``n``, ``mean`` and sum of squared deviations ``m2`` of all values behind the cells of each group."""
    totals = cells.groupBy(*group).agg(F.sum("n").alias("_n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("_mean"))
    off = F.col("mean") - F.col("_mean")
    return (cells.join(totals, group).groupBy(*group)
            .agg(F.first("_n").alias("n"), F.first("_mean").alias("mean"), F.sum(F.col("m2") + F.col("n") * off * off).alias("m2")))


def monthly_models(versions: DataFrame, months: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The scaler and Gaussian naive Bayes model of each (dataset, month), from what was known when the month began.

    Rows are summed up once, by the months between which they were valid.  Only these sums are
    repeated for each month they belong to, and nothing is ever subtracted from a sum.
    """
    span = ["dataset", "label", "since", "until", "feature_idx"]
    cells = (versions.where("reason = 'ok'").select(*span[:-1], F.posexplode("features").alias("feature_idx", "_x"))
             .groupBy(*span).agg(F.count("*").alias("n"), F.avg("_x").alias("mean"), (F.var_pop("_x") * F.count("*")).alias("m2")))
    known = cells.join(months.select(*M), "dataset").where("since < month AND (until IS NULL OR month <= until)")
    per_class = _pooled(known, [*M, "label", "feature_idx"]).checkpoint()
    overall = (_pooled(per_class, [*M, "feature_idx"])
               .select(*M, "feature_idx", F.col("n").alias("_all"), F.col("mean").alias("_m"), safe_std(F.sqrt(F.col("m2") / F.col("n"))).alias("_s"))).checkpoint()
    scaler = (overall.groupBy(*M).agg(F.sort_array(F.collect_list(F.struct("feature_idx", "_m", "_s"))).alias("_f"), F.first("_all").alias("n_train"))
              .select(*M, "n_train", F.col("_f._m").alias("means"), F.col("_f._s").alias("stds")))
    variance = F.col("m2") / F.col("n") / (F.col("_s") * F.col("_s"))
    model = per_class.join(overall, [*M, "feature_idx"]).select(
        *M, "label", "feature_idx", ((F.col("mean") - F.col("_m")) / F.col("_s")).alias("mean"),
        F.greatest(variance, F.lit(bayes.VARIANCE_FLOOR)).alias("variance"), (F.col("n") / F.col("_all")).alias("prior"))
    return scaler, model


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per data set and month, the accuracy on the month's new rows of a model trained on all that was known before.

    New rows count with their latest label.  Months without anything to train on have no accuracy.
    """
    shared_dir(spark)
    versions = monthly_versions(read_table(spark, data_dir, "feature_rows"), inputs.specs(spark, data_dir)).checkpoint()
    tests = versions.where("until IS NULL AND reason = 'ok'").select("dataset", F.col("first").alias("month"), "features", "label")
    months = small_table(tests.groupBy(*M).agg(F.count("*").alias("n_test")))
    scaler, model = monthly_models(versions, months)
    scaler = small_table(scaler)
    scored = features.apply_scaler(tests, scaler.drop("n_train"), M).join(bayes.gaussian_model_rows(model, M), M)
    scores = bayes.gaussian_scores(F.col("features"), F.col("log_priors"), F.col("means"), F.col("variances"))
    right = (bayes.best_class(F.col("classes"), scores) == F.col("label")).cast("double")
    accuracy = scored.groupBy(*M).agg(F.avg(right).alias("accuracy"))
    return (months.join(scaler, M, "left").join(accuracy, M, "left")
            .select(*M, F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"), "n_test", "accuracy"))
