"""One classifier per uploaded file, against plain fits of each file on its own."""

import numpy as np
import pytest

from sparkfit.plans import loading, uploads

from .compare import data_dir


def _plain_report(rows):
    """Fit and test naive Bayes on one file's (line_no, line_id, features, label) rows; None without training rows."""
    rows = sorted(rows, key=lambda r: r[:2])
    width = len(rows[0][2])
    rows = [(np.array(f, float), y) for _, _, f, y in rows if len(f) == width and np.isfinite(np.array(f, float)).all()]
    cut = int(0.8 * len(rows))
    if not cut:
        return None
    x, y = np.array([f for f, _ in rows]), np.array([c for _, c in rows])
    deviation = x[:cut].std(0)
    z = (x - x[:cut].mean(0)) / np.where(deviation < 1e-10, 1, deviation)
    classes = np.unique(y[:cut])
    scores = []
    for c in classes:
        own = z[:cut][y[:cut] == c]
        v = np.maximum(own.var(0), 1e-9)
        scores.append(np.log(len(own) / cut) + (-(z - own.mean(0)) ** 2 / (2 * v) - 0.5 * np.log(2 * np.pi * v)).sum(1))
    said = classes[np.argmax(scores, axis=0)]
    rates = []
    for c in classes:
        true, found = y[cut:] == c, said[cut:] == c
        p, r = (true & found).sum() / (found.sum() + 1e-15), (true & found).sum() / (true.sum() + 1e-15)
        rates.append((p, r, 2 * p * r / (p + r + 1e-15)))
    right = said == y
    return width, len(classes), cut, len(rows) - cut, right[:cut].mean(), right[cut:].mean(), *np.mean(rates, axis=0)


def _check(spark, folder):
    files = {}
    for r in loading.load_classification_csv(spark, folder).collect():
        files.setdefault(r.file_name, []).append((r.line_no, r.line_id, r.features, r.label))
    want = {name: report for name, rows in files.items() if (report := _plain_report(rows))}
    got = {r[0]: r[1:] for r in uploads.csv_upload_classifiers(spark, folder).collect()}
    assert set(got) == set(want)
    for name in want:
        assert np.allclose(np.array(got[name], float), want[name], atol=1e-9), name
    return got


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_given_uploads(spark, sf):
    assert _check(spark, data_dir(sf))


def test_odd_uploads(spark, tmp_path):
    # made-up files: one row, unseen test labels, a constant feature, another width, an endless value, repeated lines, many tiny files
    files = {"one": ["1,2,0"], "two": ["1,2,0", "3,4,7"], "flat": [f"5,{i % 7},{i % 2}" for i in range(20)] + ["5,1,9"],
             "wide": ["1,2,3,0", "1,2,0", "inf,2,3,1", "nan,1,1,1", "4,5,6,1", "7,8,9,0", "# note", "", "5,5,5,1"],
             **{f"tiny{i}": [f"{i},{j},{j % 2}" for j in range(3)] for i in range(300)}}
    lines, line_id = [], 0
    for name, own in files.items():
        for no, line in enumerate(own, 1):
            line_id += 1
            lines += [(line_id, f"uploads/classification_{name}.csv", no, line)] * (1 + line_id % 2)
    spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string").repartition(3).write.parquet(str(tmp_path / "csv_lines.parquet"))
    assert len(_check(spark, str(tmp_path))) == 303
