"""One-feature linear, polynomial and logistic regression.

Least squares (linear and polynomial) reduces to moments: with phi = [1, z,
..., z^d], the gradient of every epoch is ``A theta - c`` and the loss
``theta^T A theta - 2 theta^T c + q``, where ``A = mean(phi phi^T)`` needs
only ``mean(z^k)`` for k <= 2d.  One grouped aggregate therefore serves any
number of epochs, optimizers and penalties; the epochs then run on
parameter-sized arrays.

Logistic regression has no such statistics for all rows together, but it has
them for narrow bins of x: there its loss and gradient are polynomials of x up
to rounding.  A data set whose training rows stay under ``LOCAL_ROW_LIMIT`` is
fitted inside one task (``applyInPandas`` on that data set), which runs all
epochs with NumPy.  Larger data sets are first reduced to moments per bin and
label, whose number hardly grows with the rows, and are then fitted the same
way.  Fits whose weight becomes too steep for the finest bins take one
distributed pass per epoch (``mapInPandas`` partial sums, reduced per data set).
All paths compute the same sums.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package, written
from . import optim
from .features import fit_scalar_scaler
from .sizing import collect_small

# Training rows of one data set that a single task may hold for a local fit, and the
# largest rows x configurations matrix it may build (8 bytes each).
LOCAL_ROW_LIMIT = 250_000
LOCAL_CELL_LIMIT = 4_000_000
# Bins per standard deviation of x, tried in this order, and the moments kept of each.  With weights up to
# STEEPEST_PER_BIN times the bins per deviation, sums over bins differ from sums over rows only by rounding.
BINS_PER_DEVIATION = (128, 2048)
BIN_MOMENTS = 8
STEEPEST_PER_BIN = 0.25
# Groups that one task fits together; each keeps the history of its epochs until they end.
GROUPS_AT_ONCE = 500


# ----------------------------------------------------------------- predictors

def linear_prediction(x: Column, weight: Column, bias: Column, x_mean: Column, x_std: Column,
                      y_mean: Column, y_std: Column) -> Column:
    return (weight * (x - x_mean) / x_std + bias) * y_std + y_mean


def polynomial_value(coefficients: Column, z: Column) -> Column:
    """``sum_j coefficients[j] * z^j``."""
    terms = F.transform(coefficients, lambda c, j: c * F.pow(z, j.cast("double")))
    return F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v)


def polynomial_prediction(x: Column, coefficients: Column, x_mean: Column, x_std: Column,
                          y_mean: Column, y_std: Column) -> Column:
    return polynomial_value(coefficients, (x - x_mean) / x_std) * y_std + y_mean


def logistic_probability(x: Column, weight: Column, bias: Column, x_mean: Column, x_std: Column) -> Column:
    """``1 / (1 + e^-s)`` with ``s = weight * z + bias``; exactly 1 above 500 and 0 below -500."""
    s = weight * (x - x_mean) / x_std + bias
    return (F.when(s > 500, F.lit(1.0)).when(s < -500, F.lit(0.0))
            .otherwise(F.lit(1.0) / (F.lit(1.0) + F.exp(-s))))


# ------------------------------------------------------------- least squares

def _moment_columns(z: Column, t: Column, degree: int, tag: str) -> list[Column]:
    cols = [F.avg(F.pow(z, F.lit(float(k)))).alias(f"{tag}m{k}") for k in range(2 * degree + 1)]
    cols += [F.avg(t * F.pow(z, F.lit(float(k)))).alias(f"{tag}c{k}") for k in range(degree + 1)]
    cols.append(F.avg(t * t).alias(f"{tag}q"))
    return cols


def training_moments(points: DataFrame, group: list[str], degree: int, raw: bool = True) -> list:
    """``moment_table`` for few groups, collected."""
    return collect_small(moment_table(points, group, degree, raw))


def moment_table(points: DataFrame, group: list[str], degree: int, raw: bool = True) -> DataFrame:
    """Per group, what least-squares fits up to ``degree`` need: moments of standardised and, with ``raw``, of plain points."""
    scaler = fit_scalar_scaler(points, group, ["x", "y"])
    joined = points.join(scaler, group)
    z = (F.col("x") - F.col("x_mean")) / F.col("x_std")
    t = (F.col("y") - F.col("y_mean")) / F.col("y_std")
    aggs = [F.count(F.lit(1)).alias("n")] + _moment_columns(z, t, degree, "s")
    if raw:
        aggs += _moment_columns(F.col("x"), F.col("y"), degree, "r")
    aggs += [F.first(c).alias(c) for c in ("x_mean", "x_std", "y_mean", "y_std")]
    return joined.groupBy(*group).agg(*aggs)


def fit_least_squares(points: DataFrame, group: list[str], degree: int,
                      problems: list[tuple[optim.Config, bool]]) -> list[dict]:
    """Fit ``sum_j theta_j z^j`` for every group and every (config, scaling) problem.

    ``points`` has the group columns, ``x`` and ``y``.  With scaling, z and t
    are x and y standardised over the group (population deviation, < 1e-10
    -> 1); without it they are x and y.  Returns one dict per (group,
    problem) with the coefficients, scaler, epochs, final loss and history.
    """
    return fit_moments(training_moments(points, group, degree, any(not scaled for _, scaled in problems)), group, degree, problems)


def fit_moments(stats: list, group: list[str], degree: int, problems: list[tuple[optim.Config, bool]]) -> list[dict]:
    """``fit_least_squares`` from the result of ``training_moments``, whose degree may be higher."""
    keys, configs, A, c, q = [], [], [], [], []
    d1 = degree + 1
    for row in stats:
        for pi, (cfg, scaled) in enumerate(problems):
            tag = "s" if scaled else "r"
            m = [row[f"{tag}m{k}"] for k in range(2 * degree + 1)]
            A.append([[m[i + j] for j in range(d1)] for i in range(d1)])
            c.append([row[f"{tag}c{k}"] for k in range(d1)])
            q.append(row[f"{tag}q"])
            keys.append((row, pi, scaled))
            configs.append(cfg)
    if not keys:
        return []
    run = optim.fit_least_squares(optim.Run(configs, d1), np.array(A, float), np.array(c, float),
                                  np.array(q, float))
    hist: dict[int, list] = {}
    for i, e, loss, lr in run.history:
        hist.setdefault(i, []).append((e, loss, lr))
    out = []
    for i, (row, pi, scaled) in enumerate(keys):
        rec = {g: row[g] for g in group}
        rec.update(problem=pi, n=row["n"], coefficients=[float(v) for v in run.theta[i]],
                   x_mean=float(row["x_mean"]) if scaled else 0.0,
                   x_std=float(row["x_std"]) if scaled else 1.0,
                   y_mean=float(row["y_mean"]) if scaled else 0.0,
                   y_std=float(row["y_std"]) if scaled else 1.0,
                   epochs=int(run.epochs[i]), loss=float(run.loss[i]), history=hist.get(i, []))
        out.append(rec)
    return out


def fit_each_group(moments: DataFrame, group: str, configs: dict[int, optim.Config]) -> DataFrame:
    """Fit every row of a ``moment_table`` of standardised points at its own ``degree``, inside the tasks that hold it.

    For groups whose number grows with the data.  Standardised means are 0; they are set to exactly that, so
    that the intercept of a line stays 0 instead of following rounding errors.
    """
    def fit(frames):
        for pdf in frames:
            pdf[["sm1", "sc0"]] = 0.0
            for lo in range(0, len(pdf), GROUPS_AT_ONCE):
                for degree, own in pdf.iloc[lo:lo + GROUPS_AT_ONCE].groupby("degree"):
                    fits = fit_moments(own.to_dict("records"), [group], int(degree), [(configs[degree], True)])
                    yield pd.DataFrame(fits).assign(degree=degree)[[f.split()[0] for f in fields]]

    fields = [f"{group} {moments.schema[group].dataType.simpleString()}", "degree int", "coefficients array<double>", "x_mean double",
              "x_std double", "y_mean double", "y_std double", "epochs int", "loss double"]
    ship_package(moments.sparkSession)
    return moments.mapInPandas(fit, ", ".join(fields))


def fit_errors(points: DataFrame, key: str, fits: list[dict]) -> dict[int, float]:
    """Mean squared error, in target units, of each of ``fits`` on the ``points`` of its ``key``.

    All fits of a batch of points are evaluated together, so no row is copied.  Returned by
    position in ``fits``; one without points, or whose predictions overflow, is missing.
    """
    by_key: dict = {}
    for i, f in enumerate(fits):
        by_key.setdefault(f[key], []).append((i, f))
    plans = {}
    for k, own in by_key.items():
        wide = max(len(f["coefficients"]) for _, f in own)
        theta = np.array([np.pad(f["coefficients"], (0, wide - len(f["coefficients"]))) for _, f in own])
        plans[k] = ([i for i, _ in own], theta, *(np.array([f[c] for _, f in own])[:, None] for c in ("x_mean", "x_std", "y_mean", "y_std")))

    def squares(frames):
        sums = np.zeros((len(fits), 2))
        for pdf in frames:
            for k, at in pdf.groupby(key).indices.items():
                if k not in plans:
                    continue
                ids, theta, x_mean, x_std, y_mean, y_std = plans[k]
                x, y = (pdf[c].to_numpy(float)[at] for c in ("x", "y"))
                z, value = (x - x_mean) / x_std, 0.0
                with np.errstate(all="ignore"):
                    for j in range(theta.shape[1] - 1, -1, -1):
                        value = value * z + theta[:, j:j + 1]
                    sums[ids] += np.stack((((value * y_std + y_mean - y) ** 2).sum(1), np.full(len(ids), len(y))), axis=1)
        yield pd.DataFrame({"fit": np.arange(len(fits)), "total": sums[:, 0], "n": sums[:, 1]})

    ship_package(points.sparkSession)
    sums = points.select(key, "x", "y").mapInPandas(squares, "fit int, total double, n double")
    rows = sums.groupBy("fit").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()  # a row per fit
    return {r["fit"]: r["total"] / r["n"] for r in rows if r["n"] and np.isfinite(r["total"])}


# ------------------------------------------------------------------ logistic

def _run_logistic_local(configs: list[optim.Config], scaled: np.ndarray, z: np.ndarray, x: np.ndarray,
                        y: np.ndarray, weight: np.ndarray | float = 1.0):
    """The finished run, the share classified right, and the parameters after each update of every problem."""
    feats = np.where(scaled[:, None], z[None, :], x[None, :])
    run = optim.Run(configs, 2)
    path: list[list] = [[] for _ in configs]

    def sums(t, idx, theta):
        for i, parameters in zip(idx, theta):
            path[i].append(parameters)
        return optim.logistic_sums(theta, feats[idx], y, weight)

    optim.fit_logistic(run, sums)
    p = optim.sigmoid(run.theta[:, 1:2] * feats + run.theta[:, 0:1])
    acc = ((p >= 0.5).astype(float) == y).mean(1) if len(y) else np.full(len(configs), np.nan)
    return run, acc, [np.array([*own[1:], last]) for own, last in zip(path, run.theta)]


def _bin_moments(rows: DataFrame, group: list[str], per_deviation: int) -> DataFrame:
    """Per group, bin of z and label: sums of the powers of the place in the bin, which goes from -1 to 1."""
    place = 2 * (F.col("z") * per_deviation - F.col("bin")) - 1
    return (rows.withColumn("bin", F.floor(F.col("z") * per_deviation)).withColumn("_u", place)
            .groupBy(*group, "bin", "y", "x_mean", "x_std")
            .agg(F.array(*[F.sum(F.pow("_u", F.lit(float(j)))) for j in range(BIN_MOMENTS)]).alias("moments")))


def _bin_points(bins: pd.DataFrame, per_deviation: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weighted points with the moments of the ``bins``: their z, label and weight."""
    at = np.cos(np.pi * (np.arange(BIN_MOMENTS) + 0.5) / BIN_MOMENTS)
    weight = np.linalg.solve(np.vander(at, increasing=True).T, np.vstack(bins["moments"]).T).T
    z = (bins["bin"].to_numpy(float)[:, None] + (at + 1) / 2) / per_deviation
    return z.ravel(), np.repeat(bins["y"].to_numpy(float), BIN_MOMENTS), weight.ravel()


def _shares_right(rows: DataFrame, group: list[str], lines: dict[tuple, np.ndarray]) -> dict[tuple, np.ndarray]:
    """Per key the share of rows that each of its ``lines`` (bias, weight on z) classifies right, in one pass."""
    cuts = {}
    for key, line in lines.items():
        bias, weight = line.T
        with np.errstate(all="ignore"):
            cut = np.where(weight == 0, np.where(bias >= 0, -np.inf, np.inf), -bias / weight)
        # A row at the cut counts as 1.
        cuts[key] = np.where(weight > 0, np.nextafter(cut, -np.inf), cut)
    ordered = {key: np.unique(cut) for key, cut in cuts.items()}
    number = {key: i for i, key in enumerate(ordered)}

    def count(frames):
        for pdf in frames:
            for key, own in pdf.groupby(group, sort=False):
                place = np.searchsorted(ordered[key], own["z"].to_numpy(float))
                found, n = np.unique(place * 2 + (own["y"].to_numpy(float) == 1), return_counts=True)
                yield pd.DataFrame({"key": number[key], "place": found // 2, "y": found % 2, "n": n})

    counts = (rows.where(_key_filter(group, list(lines))).select(*group, "z", "y").mapInPandas(count, "key int, place long, y int, n long")
              .groupBy("key", "place", "y").agg(F.sum("n").alias("n")).collect())  # at most two rows per line
    tables = {key: np.zeros((len(cut) + 1, 2)) for key, cut in ordered.items()}
    keys = list(ordered)
    for r in counts:
        tables[keys[r["key"]]][r["place"], r["y"]] = r["n"]
    out = {}
    for key, table in tables.items():
        below = table.cumsum(0)[np.searchsorted(ordered[key], cuts[key])]
        above, (bias, weight) = table.sum(0) - below, lines[key].T
        rising = below[:, 0] + above[:, 1]
        right = np.where((weight > 0) | (weight == 0), rising, below[:, 1] + above[:, 0])
        out[key] = right / max(1.0, table.sum())
    return out


def fit_logistic(points: DataFrame, group: list[str], problems: list[tuple[optim.Config, bool]],
                 local_row_limit: int = LOCAL_ROW_LIMIT, keep_history: bool = False) -> list[dict]:
    """Fit ``sigmoid(w z + b)`` for every group and (config, scaling) problem.

    ``points`` has the group columns, ``x`` and ``label`` (0 or 1).  Only x is
    standardised.  Returns one dict per (group, problem) with bias, weight,
    scaler, epochs, final loss and training accuracy after the last update.
    """
    ship_package(points.sparkSession)
    points = written(points.select(*group, "x", "label"))  # read by several steps
    scaler = fit_scalar_scaler(points, group, ["x"])
    rows = (points.join(scaler, group)
            .select(*group, F.col("x").cast("double").alias("x"),
                    ((F.col("x") - F.col("x_mean")) / F.col("x_std")).alias("z"),
                    F.col("label").cast("double").alias("y"), "x_mean", "x_std"))
    sizes = {tuple(r[g] for g in group): r["n"]
             for r in collect_small(rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n")))}
    fits_task = {k: n <= local_row_limit and n * len(problems) <= LOCAL_CELL_LIMIT for k, n in sizes.items()}
    small_keys = [k for k, ok in fits_task.items() if ok]
    large_keys = [k for k, ok in fits_task.items() if not ok]
    configs = [cfg for cfg, _ in problems]
    scaled = np.array([s for _, s in problems], bool)
    out: list[dict] = []
    if small_keys:
        out += _logistic_local(rows, group, small_keys, configs, scaled, keep_history)
    if large_keys:
        out += _logistic_binned(rows, group, large_keys, configs, scaled, keep_history)
    return out


def _logistic_binned(rows, group, keys, configs, scaled, keep_history):
    """Fits from moments per bin; those too steep for all bins from one pass over the rows per epoch."""
    done: dict[tuple, dict] = {}
    left = {(key, i) for key in keys for i in range(len(configs))}
    key_of = lambda f: tuple(f[g] for g in group)
    for per_deviation in (*BINS_PER_DEVIATION, None):
        if not left:
            break
        own_keys, own = [k for k in keys if any(k == key for key, _ in left)], sorted({i for _, i in left})
        chosen = [configs[i] for i in own], scaled[own]
        if per_deviation is None:
            fits = _logistic_distributed(rows, group, own_keys, *chosen, keep_history)
        else:
            fits = _logistic_local(rows, group, own_keys, *chosen, keep_history, per_deviation)
        for f in fits:
            at = key_of(f), own[f["problem"]]
            if at in left and f.pop("steepest", 0.0) <= STEEPEST_PER_BIN * (per_deviation or np.inf):
                left.remove(at)
                done[at] = f | {"problem": at[1]}
    lines: dict[tuple, list] = {}
    binned = [f for f in done.values() if "path" in f]
    for f in binned:
        lines.setdefault(key_of(f), []).append(np.array(f["path"]).reshape(-1, 2))
    if lines:
        shares = {key: iter(s) for key, s in _shares_right(rows, group, {key: np.vstack(own) for key, own in lines.items()}).items()}
        for f in binned:
            right = [float(next(shares[key_of(f)])) for _ in range(len(f.pop("path")) // 2)]
            f.update(accuracy=right[-1], hist_accuracy=right if keep_history else [])
    return [done[at] for at in sorted(done, key=lambda at: (keys.index(at[0]), at[1]))]


def _key_filter(group: list[str], keys: list[tuple]) -> Column:
    if len(group) == 1:
        return F.col(group[0]).isin([k[0] for k in keys])
    return F.struct(*group).isin([F.struct(*[F.lit(v) for v in k]) for k in keys])


def _logistic_local(rows, group, keys, configs, scaled, keep_history, per_deviation=None):
    """Fits inside one task per key, from its rows or, with ``per_deviation``, from the moments of bins.

    The latter come with the ``steepest`` weight on z of each fit and, instead of shares classified right, the ``path``
    of its lines: bias and weight on z after the last update or, with ``keep_history``, after each.
    """
    schema = ", ".join(f"{g} string" if rows.schema[g].dataType.simpleString() == "string"
                       else f"{g} {rows.schema[g].dataType.simpleString()}" for g in group)
    schema += (", problem int, bias double, weight double, x_mean double, x_std double, epochs int,"
               " loss double, accuracy double, n bigint, hist_loss array<double>, hist_lr array<double>,"
               " hist_accuracy array<double>")
    if per_deviation:
        schema += ", steepest double, path array<double>"

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        first, n = pdf.iloc[0], len(pdf)
        if per_deviation:
            n = round(sum(m[0] for m in pdf["moments"]))
            z, y, weight = _bin_points(pdf, per_deviation)
            x = z * first["x_std"] + first["x_mean"]
        else:
            z, x, y, weight = *(pdf[c].to_numpy(float) for c in ("z", "x", "y")), 1.0
        step = max(1, LOCAL_CELL_LIMIT // len(z))
        return pd.concat([fit_some(first, n, lo, configs[lo:lo + step], scaled[lo:lo + step], z, x, y, weight)
                          for lo in range(0, len(configs), step)])

    def fit_some(first, n, lo, configs, scaled, z, x, y, weight) -> pd.DataFrame:
        run, acc, path = _run_logistic_local(configs, scaled, z, x, y, weight)
        hist = {i: ([], []) for i in range(len(configs))}
        if keep_history:
            for i, _, loss, lr in run.history:
                hist[i][0].append(loss)
                hist[i][1].append(lr)
        res = {g: [first[g]] * len(configs) for g in group}
        res.update(problem=list(range(lo, lo + len(configs))), bias=run.theta[:, 0], weight=run.theta[:, 1],
                   x_mean=[float(first["x_mean"])] * len(configs),
                   x_std=[float(first["x_std"])] * len(configs), epochs=run.epochs, loss=run.loss,
                   accuracy=acc, n=[n] * len(configs),
                   hist_loss=[hist[i][0] for i in range(len(configs))],
                   hist_lr=[hist[i][1] for i in range(len(configs))],
                   hist_accuracy=[run.accuracies(i, acc[i]) if keep_history else [] for i in range(len(configs))])
        for i, (cfg, s) in enumerate(zip(configs, scaled)):
            if not s:
                res["x_mean"][i], res["x_std"][i] = 0.0, 1.0
        if per_deviation:
            for own, s in zip(path, scaled):
                if not s:
                    own[:] = np.stack([own[:, 0] + own[:, 1] * first["x_mean"], own[:, 1] * first["x_std"]], axis=1)
            # A weight that is no number ends a fit on rows as well; only passes over the rows tell how.
            res.update(steepest=[float(np.nan_to_num(np.abs(own[:, 1]), nan=np.inf).max()) for own in path],
                       path=[(own if keep_history else own[-1:]).ravel() for own in path])
        return pd.DataFrame(res)

    chosen = rows.where(_key_filter(group, keys))
    fitted = (_bin_moments(chosen, group, per_deviation) if per_deviation else chosen).groupBy(*group).applyInPandas(fit_group, schema)
    return [r.asDict() for r in fitted.collect()]


def _logistic_distributed(rows, group, keys, configs, scaled, keep_history):
    """One pass over the rows per epoch; each task returns partial sums per problem."""
    data = rows.where(_key_filter(group, keys)).persist()
    index = {k: i for i, k in enumerate(keys)}
    scalers = {tuple(r[g] for g in group): (r["x_mean"], r["x_std"])
               for r in data.select(*group, "x_mean", "x_std").distinct().collect()}
    n_cfg = len(configs)
    all_cfg = [replace(c) for _ in keys for c in configs]
    all_scaled = np.tile(scaled, len(keys))
    run = optim.Run(all_cfg, 2)

    def sums(t, idx, theta):
        params = np.zeros((len(all_cfg), 2))
        params[idx] = theta
        wanted = np.zeros(len(all_cfg), bool)
        wanted[idx] = True

        def partial(batches):
            acc = np.zeros((len(all_cfg), 5))
            for pdf in batches:
                gid = np.array([index[tuple(v)] for v in pdf[group].itertuples(index=False, name=None)])
                for k in np.unique(gid):
                    sel = gid == k
                    lo = k * n_cfg
                    probs = np.arange(lo, lo + n_cfg)
                    probs = probs[wanted[probs]]
                    if probs.size == 0:
                        continue
                    feats = np.where(all_scaled[probs][:, None], pdf["z"].to_numpy(float)[sel][None, :],
                                     pdf["x"].to_numpy(float)[sel][None, :])
                    acc[probs] += optim.logistic_sums(params[probs], feats, pdf["y"].to_numpy(float)[sel])
            yield pd.DataFrame({"problem": np.arange(len(all_cfg)), "s0": acc[:, 0], "s1": acc[:, 1],
                                "s2": acc[:, 2], "s3": acc[:, 3], "s4": acc[:, 4]})

        tot = (data.mapInPandas(partial, "problem long, s0 double, s1 double, s2 double, s3 double, s4 double")
               .groupBy("problem").agg(*[F.sum(f"s{j}").alias(f"s{j}") for j in range(5)])
               .orderBy("problem").collect())
        arr = np.array([[r[f"s{j}"] for j in range(5)] for r in tot])
        return arr[idx]

    optim.fit_logistic(run, sums)
    theta = run.theta

    def correct(batches):
        acc = np.zeros(len(all_cfg))
        for pdf in batches:
            gid = np.array([index[tuple(v)] for v in pdf[group].itertuples(index=False, name=None)])
            for k in np.unique(gid):
                sel = gid == k
                probs = np.arange(k * n_cfg, (k + 1) * n_cfg)
                feats = np.where(all_scaled[probs][:, None], pdf["z"].to_numpy(float)[sel][None, :],
                                 pdf["x"].to_numpy(float)[sel][None, :])
                p = optim.sigmoid(theta[probs, 1:2] * feats + theta[probs, 0:1])
                acc[probs] += ((p >= 0.5).astype(float) == pdf["y"].to_numpy(float)[sel]).sum(1)
        yield pd.DataFrame({"problem": np.arange(len(all_cfg)), "right": acc})

    right = {r["problem"]: r["right"] for r in data.mapInPandas(correct, "problem long, right double")
             .groupBy("problem").agg(F.sum("right").alias("right")).collect()}
    counts = {tuple(r[g] for g in group): r["n"]
              for r in data.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).collect()}
    data.unpersist()
    hist: dict[int, tuple[list, list]] = {}
    if keep_history:
        for i, _, loss, lr in run.history:
            h = hist.setdefault(i, ([], []))
            h[0].append(loss)
            h[1].append(lr)
    out = []
    for k, gi in index.items():
        for ci in range(n_cfg):
            i = gi * n_cfg + ci
            xm, xs = scalers[k] if scaled[ci] else (0.0, 1.0)
            rec = {g: v for g, v in zip(group, k)}
            n = counts[k]
            accuracy = right.get(i, 0.0) / n if n else None
            rec.update(problem=ci, bias=float(theta[i, 0]), weight=float(theta[i, 1]), x_mean=float(xm),
                       x_std=float(xs), epochs=int(run.epochs[i]), loss=float(run.loss[i]),
                       accuracy=accuracy, n=n,
                       hist_loss=hist.get(i, ([], []))[0], hist_lr=hist.get(i, ([], []))[1],
                       hist_accuracy=run.accuracies(i, accuracy) if keep_history and n else [])
            out.append(rec)
    return out
