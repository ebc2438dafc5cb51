"""Streaming jobs: files arriving in steps, a restart, and the batch result."""

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkfit.plans import streams, streams_sql
from sparkfit.streaming import class_counts, csv_ingest, scoring
from sparkfit.streaming.common import parquet_stream, run_until_caught_up

from .compare import assert_matches, data_dir, duck


def _deliver(table, folder, name, parts):
    """Write the table's rows into ``folder`` in ``parts`` files, in file order."""
    n = table.num_rows
    step = -(-n // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"{name}-{i:03d}.parquet"))


def _expected_counts(path):
    df = pd.read_parquet(path)
    df = df.sort_values(["row_id", "recorded_at"]).groupby("row_id").tail(1)
    df["day"] = df["recorded_at"].dt.tz_convert("UTC").dt.date
    df["label"] = df["label"].astype("Int64")
    out = df.groupby(["dataset", "day", "label"], dropna=False).size().reset_index(name="rows")
    return sorted(((r.dataset, r.day, None if pd.isna(r.label) else int(r.label), int(r.rows))
                   for r in out.itertuples()), key=_order)


def _order(row):
    return (row[0], row[1], -(10 ** 9) if row[2] is None else row[2])


def test_daily_counts_survive_restart_and_out_of_order_files(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "feature_rows.parquet"))
    schema = spark.read.parquet(os.path.join(data_dir("sf0.001"), "feature_rows.parquet")).schema
    # later rows (corrections, re-deliveries) first, then the rest, with a restart in between
    half = table.num_rows // 2
    _deliver(table.slice(half), str(src), "b", 2)
    out, ck = str(tmp_path / "counts"), str(tmp_path / "ck")
    stream = lambda: parquet_stream(spark, str(src), schema, files_per_trigger=1)
    run_until_caught_up(class_counts.start(stream(), out, ck))
    _deliver(table.slice(0, half), str(src), "a", 3)
    run_until_caught_up(class_counts.start(stream(), out, ck))
    run_until_caught_up(class_counts.start(stream(), out, ck))
    got = sorted(((r["dataset"], r["day"], r["label"], r["rows"])
                  for r in class_counts.read_counts(spark, out).collect()), key=_order)
    assert got == _expected_counts(os.path.join(data_dir("sf0.001"), "feature_rows.parquet"))


def test_csv_ingest_has_each_line_once_across_restarts(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    path = os.path.join(data_dir("sf0.01"), "csv_lines.parquet")
    table = pq.read_table(path)
    schema = spark.read.parquet(path).schema
    _deliver(table, str(src), "p1", 2)
    typed, quarantine, ck = str(tmp_path / "typed"), str(tmp_path / "q"), str(tmp_path / "ck")
    run_until_caught_up(csv_ingest.start(parquet_stream(spark, str(src), schema, files_per_trigger=1), typed,
                                         quarantine, ck))
    _deliver(table, str(src), "p2", 2)  # the same lines delivered again
    run_until_caught_up(csv_ingest.start(parquet_stream(spark, str(src), schema, files_per_trigger=1), typed,
                                         quarantine, ck))
    got = csv_ingest.read_typed(spark, typed)
    assert got.count() == got.select("line_id").distinct().count()
    from sparkfit.plans import loading

    xy = loading.load_xy_csv(spark, data_dir("sf0.01")).count()
    cls = loading.load_classification_csv(spark, data_dir("sf0.01")).count()
    assert got.count() == xy + cls


def test_scoring_stream_equals_batch_scores(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    path = os.path.join(data_dir("sf0.01"), "binary_points.parquet")
    _deliver(pq.read_table(path), str(src), "pts", 3)
    from sparkfit.plans import regression

    models = regression.stored_models(spark, data_dir("sf0.01"), ("logistic",))
    out, ck = str(tmp_path / "scores"), str(tmp_path / "ck")
    schema = spark.read.parquet(path).schema
    run_until_caught_up(scoring.start(parquet_stream(spark, str(src), schema, files_per_trigger=1), models, out, ck))
    run_until_caught_up(scoring.start(parquet_stream(spark, str(src), schema, files_per_trigger=1), models, out, ck))
    got = scoring.read_scores(spark, out)
    batch = regression.logistic_predict_proba(spark, data_dir("sf0.01"))
    assert got.count() == batch.count()
    assert got.join(batch, ["model_id", "point_id"]).where(F.abs(got.probability - batch.probability) > 1e-12).count() == 0


FINAL_TABLES = [
    ("stream_daily_class_counts", streams_sql.DAILY_CLASS_COUNTS, ["dataset", "day", "label"]),
    ("stream_ingest_csv_lines", streams_sql.TYPED_LINES, ["line_id"]),
    ("stream_score_binary_points", streams_sql.LOGISTIC_POINT_SCORES, ["model_id", "point_id"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", FINAL_TABLES, ids=[c[0] for c in FINAL_TABLES])
def test_caught_up_streams_match_sql(spark, sf, name, sql, key):
    expected = duck(data_dir(sf)).execute(sql).fetchdf()
    if "day" in expected:
        expected["day"] = expected["day"].dt.date
    got = getattr(streams, name)(spark, data_dir(sf))
    assert_matches(got, expected, key, rtol=1e-12, atol=1e-12)


def test_streams_read_files_and_folders_and_later_parts(spark, tmp_path):
    from sparkfit.plans import streams

    source = os.path.join(data_dir("sf0.001"))
    whole = streams.stream_ingest_csv_lines(spark, source).count()
    lines = spark.read.parquet(os.path.join(source, "csv_lines.parquet"))
    folder = str(tmp_path / "tables")
    lines.where("line_id % 2 = 0").repartition(3).write.parquet(f"{folder}/csv_lines.parquet")
    first = streams.stream_ingest_csv_lines(spark, folder).count()
    assert 0 < first < whole
    lines.where("line_id % 2 = 1").coalesce(1).write.mode("append").parquet(f"{folder}/csv_lines.parquet")
    assert streams.stream_ingest_csv_lines(spark, folder).count() == whole > 0


def test_an_earlier_result_stays_readable_after_a_later_write(spark, tmp_path):
    from sparkfit.sources.store import write_table

    first = write_table(spark.range(3), str(tmp_path / "t"))
    second = write_table(spark.range(5), str(tmp_path / "t"))
    assert (first.count(), second.count()) == (3, 5)


@pytest.mark.parametrize("sf,files,backwards", [("sf0.001", 1, False), ("odd", 3, True)])
def test_streamed_model_equals_a_fit_of_the_final_rows(spark, tmp_path, sf, files, backwards):
    from sparkfit.operators import bayes, features
    from sparkfit.plans import inputs
    from sparkfit.streaming import model_updates

    src = tmp_path / "in"
    src.mkdir()
    path = os.path.join(data_dir(sf), "feature_rows.parquet")
    table, schema = pq.read_table(path), spark.read.parquet(path).schema
    specs = spark.read.parquet(os.path.join(data_dir(sf), "dataset_specs.parquet"))
    half = table.num_rows // 2
    parts = [table.slice(0, half), table.slice(half)][::-1 if backwards else 1]
    out, ck = str(tmp_path / "model"), str(tmp_path / "ck")
    for name, part in zip("xy", parts):
        _deliver(part, str(src), name, files)
        stream = parquet_stream(spark, str(src), schema, files_per_trigger=1)
        run_until_caught_up(model_updates.start(stream, specs, out, ck))  # a restart for the second half
    got = model_updates.read_model(spark, out).drop("n").toPandas()
    clean = inputs.clean_labelled(spark, data_dir(sf))
    scaled = features.apply_scaler(clean, features.fit_scaler(clean, ["dataset"]), ["dataset"])
    assert_matches(bayes.fit_gaussian(scaled, ["dataset"]), got, ["dataset", "label", "feature_idx"])


def test_replaced_rows_leave_no_trace_in_the_model(spark, tmp_path):
    # made-up rows: a huge value that is corrected, a row whose correction is invalid, late and repeated ones, and a class that ends
    import datetime as dt

    from sparkfit.streaming import model_updates

    at = lambda day: dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)
    batches = [
        [(1, "a", [1e13 + 0.5], 0, at(2)), (2, "a", [0.1], 0, at(1)), (3, "a", [0.3], 0, at(1)), (4, "a", [5.0], 1, at(1)), (5, "b", [1.0], 1, at(1))],
        [(1, "a", [0.2], 0, at(3)), (4, "a", [5.0], None, at(2)), (2, "a", [9.9], 0, at(1)), (5, "b", [float("nan")], 1, at(5))],
        [(1, "a", [7.0], 0, at(1)), (1, "a", [0.2], 0, at(3)), (3, "a", [0.3], 0, at(1))],
    ]
    schema = "row_id long, dataset string, features array<double>, label int, recorded_at timestamp"
    specs = spark.createDataFrame([("a", 1), ("b", 1)], "dataset string, n_features int")
    out, ck, src = (str(tmp_path / name) for name in ("model", "ck", "in"))
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        stream = parquet_stream(spark, src, spark.read.parquet(src).schema)
        run_until_caught_up(model_updates.start(stream, specs, out, ck))
    (row,) = model_updates.read_model(spark, out).collect()
    assert (row.dataset, row.label, row.feature_idx, row.n, row.prior) == ("a", 0, 0, 3, 1.0)
    assert abs(row["mean"]) < 1e-15 and abs(row.variance - 1) < 1e-15
