"""Exact k-nearest-neighbour join.

Per join key (a data set, or a data set and fold) the training rows are put
into cells of bounded size (``cells``).  A query is first compared with the rows
of its own cell, and then only with those of cells that are no farther away
than the k-th neighbour found there, ties included.  How many cells that are
depends on how the data lie, not on how many rows there are; in many dimensions
without structure it can be most of them.

A cell may still be met by many queries, or hold many equal rows.  Both sides
of a cell are therefore hashed into blocks of bounded size, and every (query
block, training block) pair meets in one co-grouped task, which keeps the best
k per query (equal distances go to the smaller training id).  The task measures
pairs roughly first, by matrix products where the distance allows it, and passes
over groups of rows that lie too far away.  A window on the query id cuts the
candidates to the final k.  Where many queries reach many cells, they are searched
in lots, whose copied rows are deleted before the next lot starts.

An ``Index`` holds the training rows with their cells.  It can be stored and
searched by later applications, which read only the cells that their queries reach.

Distances (on already scaled vectors, computed by subtraction, not by the
``a^2 + b^2 - 2ab`` shortcut, so ties and tiny distances stay exact):
  euclidean  sqrt(sum (a-b)^2)        manhattan  sum |a-b|
  minkowski  (sum |a-b|^p)^(1/p)      cosine     1 - a.b / (|a||b|), 1 if a norm is 0
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package, shuffle_partitions, written
from ..sources.store import VersionedTable, write_table
from .cells import Cells, box_distances, placed
from .sizing import collect_small

METRICS = ("euclidean", "manhattan", "minkowski", "cosine")
# Each query block gets its own copy of the training rows that it meets, and the other way round.  A pair of full
# blocks takes a core some seconds to a minute, far longer than copying the rows, and is short enough for all cores to
# end at about the same time.  Rows of more than WIDE features count as several.
QUERY_BLOCK_ROWS = 16_384
TRAIN_BLOCK_ROWS = 262_144
WIDE = 64
# Training rows per cell.  Below this, comparing all rows costs less than searching cells twice.
CELL_ROWS = 131_072
# Most cells of one key are 2 ** MAX_DEPTH; beyond that cells grow and are searched in blocks.
MAX_DEPTH = 12
# Training rows per cell that the cuts are fitted on.
SAMPLE_PER_CELL = 32
# Most rows copied to cells at once, which bounds the disk that a search takes beside its inputs and results.
LOT_ROWS = 32_000_000
# Tasks of a search for each core; pairs of blocks differ in work, so a core that is done early takes another.
TASKS_PER_CORE = 8
# Pairs measured roughly at once; they should fit a core's cache.
TILE_QUERIES, TILE_ROWS = 128, 2048


def distances(q: np.ndarray, t: np.ndarray, metric: str, p: float = 2.0) -> np.ndarray:
    """Distance matrix (len(q) x len(t))."""
    if metric == "cosine":
        qn = np.sqrt((q * q).sum(1))
        tn = np.sqrt((t * t).sum(1))
        dot = q @ t.T
        with np.errstate(invalid="ignore", divide="ignore"):
            d = 1.0 - dot / (qn[:, None] * tn[None, :])
        return np.where((qn[:, None] == 0) | (tn[None, :] == 0), 1.0, d)
    diff = q[:, None, :] - t[None, :, :]
    if metric == "euclidean":
        return np.sqrt((diff * diff).sum(2))
    if metric == "manhattan":
        return np.abs(diff).sum(2)
    if metric == "minkowski":
        return (np.abs(diff) ** p).sum(2) ** (1.0 / p)
    raise ValueError(f"unknown distance {metric!r}")


def pair_distances(q: np.ndarray, t: np.ndarray, metric: str, p: float = 2.0) -> np.ndarray:
    """Distance of each row of ``q`` to the row of ``t`` at the same place."""
    if metric == "cosine":
        qn, tn = np.sqrt((q * q).sum(1)), np.sqrt((t * t).sum(1))
        with np.errstate(invalid="ignore", divide="ignore"):
            d = 1.0 - (q * t).sum(1) / (qn * tn)
        return np.where((qn == 0) | (tn == 0), 1.0, d)
    diff = q - t
    if metric == "euclidean":
        return np.sqrt((diff * diff).sum(1))
    if metric == "manhattan":
        return np.abs(diff).sum(1)
    return (np.abs(diff) ** p).sum(1) ** (1.0 / p)


class _Shortlist:
    """Finds the pairs that can lie within a distance, by rough distances in single precision where that is safe.

    Rows are moved to the middle of the training rows first, so that rounding is small beside their distances.
    ``rough`` is off by less than the allowance that ``limits`` adds, so no pair within the distance is missed.
    Orders above 2 are bounded by the Euclidean distance, which one matrix product gives for all pairs.
    """

    def __init__(self, q: np.ndarray, t: np.ndarray, metric: str, p: float):
        self.p = {"euclidean": 2.0, "manhattan": 1.0, "cosine": 2.0}.get(metric, p)
        self.cosine, self.product = metric == "cosine", self.p >= 2
        self.stretch = max(1, t.shape[1]) ** (0.5 - 1 / self.p) if self.product else 1.0
        if not self.cosine:
            middle = t.mean(0)
            q, t = q - middle, t - middle
        largest = max(np.abs(q).max(initial=0), np.abs(t).max(initial=0))
        kind = np.float32 if self.p >= 1 and largest < 1e15 else np.float64
        self.unit = (q.shape[1] + 8) * 2 * float(np.finfo(kind).eps)
        self.q_size, self.t_size = np.abs(q).sum(1), np.abs(t).sum(1)
        if self.product and not self.cosine:
            self.q_square = (q * q).sum(1)
            q, t = np.column_stack([q, np.ones(len(q))]), np.column_stack([-2 * t, (t * t).sum(1)])
        elif self.cosine:
            t = -t
        if self.p == 1:
            self.q_half, self.t_half = q.sum(1) / 2, (t.sum(1) / 2).astype(kind)
        self.q, self.t = q.astype(kind), np.ascontiguousarray(t.T, kind)
        self.total, self.gap = (np.empty(0, kind) for _ in range(2))

    def rough(self, rows: np.ndarray, cols: slice | np.ndarray) -> np.ndarray:
        """A number per pair that grows with its distance; valid until the next call."""
        q, t = self.q[rows], self.t[:, cols]
        n = len(q) * t.shape[1]
        if len(self.total) < n:  # fresh memory for every tile would cost more than the sums
            self.total, self.gap = np.empty(n, q.dtype), np.empty(n, q.dtype)
        total, gap = (a[:n].reshape(len(q), -1) for a in (self.total, self.gap))
        if self.product:
            return np.matmul(q, t, out=total)
        if self.p == 1:  # |a - b| / 2 = max(a, b) - a / 2 - b / 2; the share of a is in the limit
            total[:] = -self.t_half[cols]
            for j in range(len(t)):
                total += np.maximum(q[:, j, None], t[j], out=gap)
            return total
        total[:] = 0
        for j in range(len(t)):
            np.abs(np.subtract(q[:, j, None], t[j], out=gap), out=gap)
            total += np.power(gap, self.p, out=gap)
        return total

    def limits(self, rows: np.ndarray, cols: slice, radius: np.ndarray) -> np.ndarray:
        """The largest ``rough`` of a pair within ``radius``."""
        if self.cosine:
            limit = radius - 1 + 2 * self.unit
        else:
            size = self.q_size[rows] + self.t_size[cols].max()
            if self.product:
                limit = (radius * self.stretch) ** 2 * (1 + 1e-9) - self.q_square[rows] + self.unit * size * size + 1e-30
            elif self.p == 1:
                limit = radius / 2 * (1 + 1e-9) + self.q_half[rows] + self.unit * size + 1e-30
            else:
                limit = ((radius + self.unit * size) * (1 + self.unit * max(1, 1 / self.p))) ** self.p + 1e-30
        return np.nextafter(limit.astype(self.q.dtype), np.inf, dtype=self.q.dtype)


def _k_best(rows: np.ndarray, cols: np.ndarray, dist: np.ndarray, k: int):
    """The first k pairs of each row by distance, then by column."""
    order = np.lexsort((cols, dist, rows))
    rows, cols, dist = rows[order], cols[order], dist[order]
    keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[keep], cols[keep], dist[keep]


def nearest_pairs(qf: np.ndarray, tf: np.ndarray, k: int, metric: str, p: float = 2.0, radius: np.ndarray | None = None):
    """Per row of ``qf`` its k nearest rows of ``tf`` no farther than its ``radius``: both positions and the distance.

    Equal distances go to the smaller position in ``tf``.  The k nearest of a few training rows bound the distance of
    the k nearest of all; only pairs that a rough measure finds within that bound are measured exactly.
    """
    spot, place = placed(qf, metric), placed(tf, metric)
    # Near rows lie together, so that most queries pass over most tiles.
    tree = Cells.fitted(place, max(0, (len(tf) // TILE_ROWS).bit_length()))
    leaf, asked = tree.of(place), np.argsort(tree.of(spot), kind="stable")
    order = np.argsort(leaf, kind="stable")
    starts = np.flatnonzero(np.diff(leaf[order], prepend=-1))
    starts = np.concatenate([np.arange(a, b, TILE_ROWS) for a, b in zip(starts, [*starts[1:], len(tf)])])
    ends = [*starts[1:], len(tf)]
    place, tf, spot, qf = place[order], tf[order], spot[asked], qf[asked]
    low, high = np.minimum.reduceat(place, starts), np.maximum.reduceat(place, starts)
    bounds = np.full(len(qf), np.inf) if radius is None else radius[asked].astype(float)
    near = _Shortlist(spot, place, metric, p)
    found = []
    for lo in range(0, len(qf), TILE_QUERIES):
        rows = np.arange(lo, min(lo + TILE_QUERIES, len(qf)))
        bound, boxes = bounds[rows], box_distances(spot[rows], low, high, metric, p)
        if len(tf) >= 8 * k and np.isinf(bound).any():
            home = np.minimum(starts[boxes.argmin(1)], max(0, len(tf) - TILE_ROWS))
            for start in np.unique(home):
                own = np.flatnonzero(home == start)
                # The least of each of some groups; the k smallest of these are k different rows.
                n = min(len(tf), TILE_ROWS)
                per = min(16, n // (4 * k))
                if not per:
                    continue
                rough = near.rough(rows[own], slice(start, start + n // per * per)).reshape(len(own), per, -1)
                at = np.argpartition(rough.min(1), k - 1, axis=1)[:, :k]
                at = start + at + rough.shape[2] * np.take_along_axis(rough, at[:, None], 2).argmin(1)
                first = pair_distances(np.repeat(qf[rows[own]], k, axis=0), tf[at.ravel()], metric, p).reshape(len(own), k).max(1)
                bound[own] = np.fmin(bound[own], np.where(np.isnan(first), np.inf, first))
        best, waiting = [], 0
        for tile in boxes.min(0).argsort():
            # The allowance is far above the rounding of either side.
            own = np.flatnonzero(~(boxes[:, tile] > bound * (1 + 1e-9) + 1e-12))
            if not len(own):
                continue
            cols = slice(starts[tile], ends[tile])
            limits, rough = near.limits(rows[own], cols, bound[own]), near.rough(rows[own], cols)
            # Most queries find nothing in most tiles, which their smallest number tells at less cost than all of them.
            # Written so that a pair without a rough distance stays in.
            some = np.flatnonzero(~(rough.min(1) > limits))
            if not len(some):
                continue
            i, j = np.divmod(np.flatnonzero(~(rough[some] > limits[some, None])), cols.stop - cols.start)
            i, j = own[some[i]], cols.start + j
            d = pair_distances(qf[rows[i]], tf[j], metric, p)
            keep = ~(d > bound[i])
            best.append((i[keep], order[j[keep]], d[keep]))
            waiting += len(best[-1][0])
            if waiting > 8 * k * len(rows):
                best, waiting = [_k_best(*map(np.concatenate, zip(*best)), k)], 0
                i, _, d = best[0]
                full = np.flatnonzero(np.bincount(i, minlength=len(rows)) == k)
                last = d[np.searchsorted(i, full, "right") - 1]
                bound[full] = np.fmin(bound[full], np.where(np.isnan(last), np.inf, last))
        if best:
            i, j, d = _k_best(*map(np.concatenate, zip(*best)), k)
            found.append((rows[i], j, d))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    i, j, d = map(np.concatenate, zip(*found))
    return asked[i], j, d


def _fitted_cells(train: DataFrame, depths: dict[int, int], rows: dict[int, int], metric: str) -> dict[int, Cells]:
    """Cells of each key number with a depth above 0, fitted in one task per key on a bounded sample."""
    shares = [(g, d, min(1.0, SAMPLE_PER_CELL * 2**d / rows[g])) for g, d in depths.items() if d]
    wanted = F.broadcast(train.sparkSession.createDataFrame(shares, "_g int, _depth int, _share double"))
    drawn = F.pmod(F.xxhash64("train_id", F.lit("sample")), F.lit(1 << 30)) < F.col("_share") * (1 << 30)

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        cells = Cells.fitted(placed(np.vstack(sample["features"]), metric), int(sample["_depth"].iloc[0]))
        return pd.DataFrame({"_g": sample["_g"].iloc[:1], "dims": [cells.dims], "cuts": [cells.cuts]})

    fitted = (train.join(wanted, "_g").where(drawn).select("_g", "_depth", "features")
              .groupBy("_g").applyInPandas(fit, "_g int, dims array<bigint>, cuts array<double>"))
    return {r["_g"]: Cells(r["dims"], r["cuts"]) for r in collect_small(fitted)}


def _with_cell(df: DataFrame, cells: dict[int, Cells], metric: str) -> DataFrame:
    """Add ``_cell``, the cell of each row; 0 for keys that have only one."""
    if not cells:
        return df.withColumn("_cell", F.lit(0))

    @F.pandas_udf("int")
    def cell(groups: pd.Series, features: pd.Series) -> pd.Series:
        out = np.zeros(len(groups), np.int32)
        for g, at in groups.groupby(groups.to_numpy()).indices.items():
            if g in cells:
                out[at] = cells[g].of(placed(np.vstack(features.iloc[at]), metric))
        return pd.Series(out)

    return df.withColumn("_cell", cell("_g", "features"))


def _cells_in_reach(queries: DataFrame, cells: dict[int, Cells], metric: str, p: float) -> DataFrame:
    """One row per query and cell, other than its own, within the query's ``_radius``."""
    @F.pandas_udf("array<int>")
    def reach(groups: pd.Series, own: pd.Series, features: pd.Series, radius: pd.Series) -> pd.Series:
        out = [[]] * len(groups)
        for g, at in groups.groupby(groups.to_numpy()).indices.items():
            if g in cells:
                near = cells[g].within(placed(np.vstack(features.iloc[at]), metric), radius.to_numpy()[at], metric, p)
                for i, found in zip(at, near):
                    out[i] = found[found != own.iat[i]].tolist()
        return pd.Series(out)

    return queries.withColumn("_cell", F.explode(reach("_g", "_cell", "features", "_radius")))


def _search_cells(queries: DataFrame, train: DataFrame, carry: list[str], k: int, metric: str, p: float,
                  query_block_rows: int, train_block_rows: int) -> DataFrame:
    """Up to k candidates per query and training block of the cells that both sides name.

    Queries with a ``_radius`` only get those within it.
    """
    limit = [c for c in queries.columns if c == "_radius"]
    at = ["_g", "_cell"]
    weight = F.greatest(F.lit(1.0), F.size("features") / WIDE)
    blocks = lambda df, rows, name: df.groupBy(*at).agg(F.ceil(F.sum(weight) / rows).cast("int").alias(name))
    # At most 2 ** MAX_DEPTH rows for each key.
    sizes = F.broadcast(blocks(queries, query_block_rows, "_nqb").join(blocks(train, train_block_rows, "_ntb"), at))
    block = lambda name, n: F.pmod(F.xxhash64(name), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    # Fresh attributes, so that two sides with common origins can meet.
    fresh = lambda *names: [F.col(c).alias(c) for c in names]
    q = (queries.join(sizes, at).withColumn("_qb", block("query_id", "_nqb")).withColumn("_tb", every("_ntb"))
         .select(*fresh(*at, "_qb", "_tb", "query_id", "features", *limit)))
    t = (train.join(sizes, at).withColumn("_tb", block("train_id", "_ntb")).withColumn("_qb", every("_nqb"))
         .select(*fresh(*at, "_qb", "_tb", "train_id", "features", *carry)))
    carried = "".join(f", {c} {train.schema[c].dataType.simpleString()}" for c in carry)
    columns = ["_g", "query_id", "neighbor_id", "distance", *carry]

    def search(qpdf: pd.DataFrame, tpdf: pd.DataFrame) -> pd.DataFrame:
        if qpdf.empty or tpdf.empty:
            return pd.DataFrame({c: [] for c in columns})
        tpdf = tpdf.sort_values("train_id", kind="stable")
        t_ids = tpdf["train_id"].to_numpy()
        i, j, dist = nearest_pairs(np.vstack(qpdf["features"]), np.vstack(tpdf["features"]), k, metric, p,
                                   qpdf["_radius"].to_numpy() if limit else None)
        found = {"_g": qpdf["_g"].iloc[0], "query_id": qpdf["query_id"].to_numpy()[i], "neighbor_id": t_ids[j], "distance": dist}
        return pd.DataFrame(found | {c: tpdf[c].to_numpy()[j] for c in carry})

    by = [*at, "_qb", "_tb"]
    # A named number of parts: Spark would join parts by their bytes, which are few beside the work on them.
    parts = max(shuffle_partitions(q.sparkSession), TASKS_PER_CORE * q.sparkSession.sparkContext.defaultParallelism)
    q, t = q.repartition(parts, *by), t.repartition(parts, *by)
    return q.groupBy(*by).cogroup(t.groupBy(*by)).applyInPandas(
        search, "_g int, query_id bigint, neighbor_id bigint, distance double" + carried)


def _lots(sizes: list[tuple[int, int, int, int]], query_block_rows: int, lot_rows: int) -> list[list[tuple[int, int, int]]]:
    """Lots of at most ``lot_rows`` copied rows, each a list of (key number, slice of its queries, number of slices).

    ``sizes`` has the number of each key, and how many queries, training rows and cells it has.
    """
    lots, room = [], -1.0
    for g, asked, rows, cells in sizes:
        copies = asked * cells + rows * math.ceil(asked / query_block_rows)
        slices = max(1, math.ceil(copies / lot_rows))
        for i in range(slices):
            if copies / slices > room:
                lots.append([])
                room = lot_rows
            lots[-1].append((g, i, slices))
            room -= copies / slices
    return lots


def _of_lot(df: DataFrame, lot: list[tuple[int, int, int]]) -> DataFrame:
    """The rows of ``df`` whose queries are in ``lot``."""
    slices = F.broadcast(df.sparkSession.createDataFrame(lot, "_g int, _slice int, _slices int"))
    own = F.pmod(F.xxhash64("query_id", F.lit("lot")), F.col("_slices")) == F.col("_slice")
    return df.join(slices, "_g").where(own).drop("_slice", "_slices")


@dataclass
class Index:
    """Training rows in cells, ready for any number of searches by one kind of distance.

    ``groups`` has one row per combination of ``keys``: its number ``_g``, its row count ``n``, and the
    ``dims`` and ``cuts`` of its cells.  ``rows`` of a stored index are partitioned by ``_part``, one for each cell.
    """

    keys: list[str]
    metric: str
    carry: list[str]
    rows: DataFrame
    groups: DataFrame
    cells: dict[int, Cells]

    def save(self, path: str, per_key: DataFrame | None = None) -> None:
        """Store the index at ``path``, with the columns of ``per_key`` (scalers, say) beside each group.

        The groups are written last and name the version of the rows they belong to, so a reader never mixes two.
        """
        rows = self.rows.withColumn("_part", _part())
        # Without any row there would be no partition to read the columns from.
        by = ["_part"] if self.groups.count() else None
        version = VersionedTable(rows.sparkSession, f"{path}/rows").commit(rows.hint("rebalance", "_part"), by)
        groups = self.groups if per_key is None else self.groups.join(per_key, self.keys, "left")
        write_table(groups.withColumn("rows_version", F.lit(version)), f"{path}/groups")

    @classmethod
    def load(cls, spark, path: str, keys: list[str], metric: str = "euclidean") -> Index:
        """The index stored last at ``path``; ``groups`` also has the columns that were stored with it."""
        groups = VersionedTable(spark, f"{path}/groups").read()
        if groups is None:
            raise ValueError(f"no neighbour index is stored at {path}")
        found = collect_small(groups.select("_g", "dims", "cuts", "rows_version"))
        rows = VersionedTable(spark, f"{path}/rows").read(found[0]["rows_version"] if found else None)
        carry = [c for c in rows.columns if c not in ("_g", "_cell", "_part", "train_id", "features")]
        return cls(keys, metric, carry, rows, groups, {r["_g"]: Cells(r["dims"], r["cuts"]) for r in found if r["dims"]})

    def _reached(self, queries: DataFrame) -> DataFrame:
        """The rows of the cells that ``queries`` name; a stored index reads no other partition."""
        if "_part" not in self.rows.columns:
            return self.rows
        # At most 2 ** MAX_DEPTH numbers for each group.
        return self.rows.where(F.col("_part").isin([r[0] for r in queries.select(_part()).distinct().collect()]))

    def search(self, queries: DataFrame, k: int = 5, p: float = 2.0, query_block_rows: int = QUERY_BLOCK_ROWS,
               train_block_rows: int = TRAIN_BLOCK_ROWS, lot_rows: int = LOT_ROWS) -> DataFrame:
        """The k nearest rows of every query with the same keys; see ``knn_join``."""
        if k < 1 or p <= 0:
            raise ValueError("k and p must be positive")
        ship_package(queries.sparkSession)
        keys, carry, metric, cells = self.keys, self.carry, self.metric, self.cells
        numbers = F.broadcast(self.groups.select(*keys, "_g"))  # as many rows as ``build_index`` could collect
        q = queries.join(numbers, keys).select("_g", "query_id", "features")
        q = written(_with_cell(q, cells, metric))

        def best(candidates: DataFrame) -> DataFrame:
            w = Window.partitionBy("_g", "query_id").orderBy("distance", "neighbor_id")
            return candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)

        search = lambda side, own=F.lit(True): _search_cells(side, self._reached(side).where(own), carry, k, metric, p, query_block_rows, train_block_rows)
        nearest = best(search(q))
        if cells:
            nearest = written(nearest)
            # A query that found fewer than k rows in its own cell has to look everywhere.
            radius = nearest.where(F.col("rank") == k).select("_g", "query_id", F.col("distance").alias("_radius"))
            sizes = q.groupBy("_g").agg(F.count(F.lit(1)).alias("asked")).join(self.groups.select("_g", "n"), "_g")
            lots = _lots([(r["_g"], r["asked"], r["n"], len(cells[r["_g"]].cuts) + 1) for r in collect_small(sizes.orderBy("_g")) if r["_g"] in cells],
                         query_block_rows, lot_rows)
            found = nearest.drop("rank")
            for lot in lots:
                reached = _of_lot(q, lot).join(_of_lot(radius, lot), ["_g", "query_id"], "left").fillna(float("inf"), ["_radius"])
                farther = search(_cells_in_reach(reached, cells, metric, p), F.col("_g").isin(sorted({g for g, _, _ in lot})))
                found = found.unionByName(farther if len(lots) == 1 else written(farther))
            nearest = best(found)
        return nearest.join(numbers, "_g").select(*keys, "query_id", "rank", "neighbor_id", "distance", *carry)


def _part() -> Column:
    return (F.col("_g") * F.lit(2**MAX_DEPTH) + F.col("_cell")).alias("_part")


def build_index(train: DataFrame, keys: list[str], metric: str = "euclidean", carry: list[str] | None = None,
                cell_rows: int = CELL_ROWS, materialize: bool = True, keep_cells: bool = True) -> Index:
    """Put the rows of ``train`` (keys, ``train_id``, ``features``, ``carry``) into cells of about ``cell_rows`` rows.

    With ``materialize`` the rows are written first, since several steps read them; pass
    False when they follow from stored rows by a projection.  With ``keep_cells`` rows of
    several cells are written again with their cells, since a search reads them up to four times; pass
    False when they are stored next, or when ``train`` repeats each row so often that a copy takes too much disk.
    """
    if metric not in METRICS:
        raise ValueError(f"unknown distance {metric!r}")
    carry = carry or []
    spark = train.sparkSession
    ship_package(spark)
    train = train.select(*keys, "train_id", "features", *carry)
    if materialize:
        train = written(train)
    counts = collect_small(train.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))
    key_types = ", ".join(f"{c} {train.schema[c].dataType.simpleString()}" for c in keys)
    numbers = F.broadcast(spark.createDataFrame([(*(r[c] for c in keys), g) for g, r in enumerate(counts)],
                                                f"{key_types}, _g int"))
    rows = {g: r["n"] for g, r in enumerate(counts)}
    depths = {g: min(MAX_DEPTH, (-(-n // cell_rows) - 1).bit_length()) for g, n in rows.items()}
    t = train.join(numbers, keys).select("_g", "train_id", "features", *carry)
    cells = _fitted_cells(t, depths, rows, metric) if any(depths.values()) else {}
    t = _with_cell(t, cells, metric)
    if cells and keep_cells:
        t = written(t)
    cuts = lambda g: (cells[g].dims.tolist(), cells[g].cuts.tolist()) if g in cells else (None, None)
    groups = spark.createDataFrame([(*(r[c] for c in keys), g, r["n"], *cuts(g)) for g, r in enumerate(counts)],
                                   f"{key_types}, _g int, n bigint, dims array<bigint>, cuts array<double>")
    return Index(keys, metric, carry, t, groups, cells)


def knn_join(queries: DataFrame, train: DataFrame, keys: list[str], k: int = 5, metric: str = "euclidean",
             p: float = 2.0, carry: list[str] | None = None, query_block_rows: int = QUERY_BLOCK_ROWS,
             train_block_rows: int = TRAIN_BLOCK_ROWS, cell_rows: int = CELL_ROWS, materialize: bool = True,
             keep_cells: bool = True) -> DataFrame:
    """The k nearest training rows of every query row with the same ``keys``.

    ``queries``: keys, ``query_id``, ``features``.  ``train``: keys,
    ``train_id``, ``features`` and the ``carry`` columns, which are copied
    onto each neighbour row.  Returns keys, ``query_id``, ``rank`` (from 1),
    ``neighbor_id``, ``distance`` and the carried columns; a query gets
    ``min(k, n)`` neighbours.  Both sides are written once to the shared folder,
    since several steps read them; for ``train``, see ``materialize`` and ``keep_cells`` of ``build_index``.
    """
    index = build_index(train, keys, metric, carry, cell_rows, materialize, keep_cells)
    return index.search(queries, k, p, query_block_rows, train_block_rows)


def neighbor_weight(distance: Column, weighting: str = "uniform", sigma: float = 1.0) -> Column:
    """uniform 1; distance 1/d (1e10 when d < 1e-10); gaussian exp(-d^2 / (2 sigma^2))."""
    if weighting == "uniform":
        return F.lit(1.0)
    if weighting == "distance":
        return F.when(distance < 1e-10, F.lit(1e10)).otherwise(F.lit(1.0) / distance)
    if weighting == "gaussian":
        return F.exp(-(distance * distance) / F.lit(2.0 * sigma * sigma))
    raise ValueError(f"unknown weighting {weighting!r}")


def vote(neighbors: DataFrame, group: list[str], label: str = "label", weight: str = "w") -> DataFrame:
    """Label with the largest summed weight per group; ties go to the smallest label."""
    sums = neighbors.groupBy(*group, label).agg(F.sum(weight).alias("_w"))
    return (sums.groupBy(*group)
            .agg(F.max(F.struct(F.col("_w"), (-F.col(label)).alias("_neg"))).alias("_best"))
            .select(*group, (-F.col("_best._neg")).cast("int").alias("predicted")))


def weighted_mean(neighbors: DataFrame, group: list[str], target: str = "target", weight: str = "w") -> DataFrame:
    """``sum(w y) / sum(w)`` per group; 0 when the weights sum to 0."""
    agg = neighbors.groupBy(*group).agg(F.sum(F.col(weight) * F.col(target)).alias("_wy"),
                                        F.sum(weight).alias("_w"))
    return agg.select(*group, F.when(F.col("_w") == 0, F.lit(0.0))
                      .otherwise(F.col("_wy") / F.col("_w")).alias("prediction"))
