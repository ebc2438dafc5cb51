"""One curve per uploaded file, against row-wise descent on each file."""

import numpy as np
import pytest

from sparkfit.plans import loading, uploads

from .compare import data_dir


def _curve_report(x, y, degree, epochs, patience):
    """Mean squared error, R squared and its adjusted form of a penalised curve fitted point by point."""
    scale = lambda v: v.std() if v.std() >= 1e-10 else 1.0
    powers = ((x - x.mean()) / scale(x))[:, None] ** np.arange(degree + 1)
    t = (y - y.mean()) / scale(y)
    theta, m, v, before, bad = *np.zeros((3, degree + 1)), 1e10, 0
    penalised = np.arange(degree + 1) > 0
    for e in range(1, epochs + 1):
        g = powers.T @ (powers @ theta - t) / len(t) + 0.02 * theta * penalised
        if degree == 1:
            g[0] = 0
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        theta = theta - max(0.01 * 0.95 ** (e // 100), 1e-6) * (m / (1 - 0.9**e)) / (np.sqrt(v / (1 - 0.999**e)) + 1e-8)
        loss = np.mean((powers @ theta - t) ** 2) + 0.01 * (theta[1:] ** 2).sum()
        bad = bad + 1 if loss >= before else 0
        if abs(before - loss) < 1e-6 or bad >= patience:
            break
        before = loss
    off = powers @ theta * scale(y) + y.mean() - y
    n, total = len(y), ((y - y.mean()) ** 2).sum()
    r2 = 1 - (off**2).sum() / total if len(set(y)) > 1 else np.nan
    return degree, n, (off**2).mean(), r2, r2 if n <= degree + 1 else 1 - (1 - r2) * (n - 1) / (n - degree - 1)


def _check(spark, folder):
    files = {}
    for r in loading.load_regression_csv(spark, folder).collect():
        files.setdefault((r.file_name, 1, 500, 50), []).append((r.features[0], r.target))
    for r in loading.load_xy_csv(spark, folder).collect():
        files.setdefault((r.file_name, 3, 1000, 100), []).append((r.x, r.y))
    want = {}
    for (name, *how), points in files.items():
        points = np.array([p for p in points if np.isfinite(p).all()])
        if len(points):
            want[name] = _curve_report(*points.T, *how)
    got = {r[0]: r[1:] for r in uploads.csv_upload_regressions(spark, folder).collect()}
    assert set(got) == set(want)
    for name in want:
        assert np.allclose(np.array(got[name], float), want[name], rtol=1e-6, atol=1e-9, equal_nan=True), (name, got[name], want[name])
    return got


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_given_uploads(spark, sf):
    assert _check(spark, data_dir(sf))


def test_odd_uploads(spark, tmp_path):
    # made-up files: one row, a constant target, a constant feature, endless values, many tiny files
    files = {"regression_one": ["1,2"], "regression_flat": [f"{i},7" for i in range(9)], "regression_same": [f"5,{i}" for i in range(9)],
             "polynomial_bent": [f"{i},{i * i}" for i in range(30)] + ["inf,1", "1,nan"], "polynomial_none": ["nan,1"],
             **{f"regression_tiny{i}": [f"{i + j},{i},{j * j}" for j in range(4)] for i in range(700)}}
    lines = [(n, f"uploads/{name}.csv", no, line) for n, (name, no, line) in enumerate((name, no, line) for name, own in files.items() for no, line in enumerate(own, 1))]
    spark.createDataFrame(lines + lines[::3], "line_id long, file_name string, line_no long, line string").write.parquet(str(tmp_path / "csv_lines.parquet"))
    assert len(_check(spark, str(tmp_path))) == 704
