"""DuckDB SQL stating what the nearest-neighbour jobs return, by brute force over every pair."""

from .preparation_sql import CLEAN_ROWS, SCALED_QUERY_ROWS, STANDARDIZED_ROWS, fold_sides

# Per-pair distance expressions over the scaled arrays q.features and t.features.
_TERMS = "list_transform(q.features, lambda a, i: {})"
EUCLIDEAN = f"sqrt(list_sum({_TERMS.format('pow(a - t.features[i], 2)')}))"
MANHATTAN = f"list_sum({_TERMS.format('abs(a - t.features[i])')})"
MINKOWSKI_3 = f"pow(list_sum({_TERMS.format('pow(abs(a - t.features[i]), 3)')}), 1.0 / 3)"
COSINE = f"""CASE WHEN list_sum(list_transform(q.features, lambda a: a * a)) = 0
                   OR list_sum(list_transform(t.features, lambda b: b * b)) = 0 THEN 1.0
              ELSE 1 - list_sum({_TERMS.format('a * t.features[i]')})
                       / (sqrt(list_sum(list_transform(q.features, lambda a: a * a)))
                          * sqrt(list_sum(list_transform(t.features, lambda b: b * b)))) END"""


def five_nearest(distance: str) -> str:
    """The five nearest scaled training rows of each scaled query row, with their labels."""
    return f"""
WITH t AS ({STANDARDIZED_ROWS}), q AS ({SCALED_QUERY_ROWS}),
d AS (SELECT q.row_id AS query_id, q.dataset, t.row_id AS neighbor_id, t.label, {distance} AS distance
      FROM q JOIN t USING (dataset)),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS rank FROM d)
SELECT query_id, dataset, rank::INT AS rank, neighbor_id, distance, label FROM r WHERE rank <= 5
"""


def _join(distance: str) -> str:
    return f"SELECT query_id, rank, neighbor_id, distance FROM ({five_nearest(distance)})"


FIVE_NEAREST_EUCLIDEAN = _join(EUCLIDEAN)
FIVE_NEAREST_MANHATTAN = _join(MANHATTAN)
FIVE_NEAREST_MINKOWSKI_3 = _join(MINKOWSKI_3)
FIVE_NEAREST_COSINE = _join(COSINE)

NEIGHBOR_LISTS = f"""
SELECT query_id, list(neighbor_id ORDER BY rank) AS neighbor_ids, list(distance ORDER BY rank) AS distances
FROM ({five_nearest(EUCLIDEAN)}) GROUP BY query_id
"""

# Uniform vote of the five nearest rows; ties go to the smallest label.
MAJORITY_LABEL = f"""
WITH v AS (SELECT query_id, label, count(*) AS votes FROM ({five_nearest(EUCLIDEAN)}) GROUP BY ALL)
SELECT query_id, label::INT AS predicted FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, label) AS rn FROM v)
WHERE rn = 1
"""

VOTE_SHARES = f"""
WITH n AS ({five_nearest(EUCLIDEAN)}),
c AS (SELECT dataset, list(DISTINCT label ORDER BY label) AS classes FROM ({STANDARDIZED_ROWS}) GROUP BY dataset),
v AS (SELECT query_id, dataset, label, count(*) AS votes, sum(count(*)) OVER (PARTITION BY query_id) AS total
      FROM n GROUP BY query_id, dataset, label),
m AS (SELECT query_id, dataset, map(list(label), list(votes / total)) AS share FROM v GROUP BY query_id, dataset)
SELECT query_id, classes::INT[] AS classes,
       list_transform(classes, lambda k: coalesce(share[k], 0.0)) AS probabilities
FROM m JOIN c USING (dataset)
"""

# Regression rows: once per id, a target, finite features of the data set's width; the first
# 80 percent by row_id train, the rest are predicted from their five nearest training rows.
_TARGET_PARTS = """
WITH c AS (SELECT DISTINCT ON (r.row_id) r.row_id, r.dataset, r.features, r.target
           FROM target_rows r JOIN dataset_specs s USING (dataset)
           WHERE r.target IS NOT NULL AND r.features IS NOT NULL AND len(r.features) = s.n_features
             AND NOT list_bool_or(list_transform(r.features, lambda x: x IS NULL OR isnan(x) OR isinf(x)))),
p AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY row_id) - 1 AS pos,
             count(*) OVER (PARTITION BY dataset) AS n FROM c)
SELECT *, pos < floor(n * 8e-1) AS is_train FROM p
"""

UNIFORM_KNN_REGRESSION = f"""
WITH p AS ({_TARGET_PARTS}),
s AS (SELECT dataset, list(m ORDER BY j) AS means,
             list(CASE WHEN sd IS NULL OR sd < 1e-10 THEN 1.0 ELSE sd END ORDER BY j) AS stds
      FROM (SELECT dataset, j, avg(x) AS m, stddev_pop(x) AS sd
            FROM (SELECT dataset, unnest(features) AS x, generate_subscripts(features, 1) AS j FROM p WHERE is_train)
            GROUP BY dataset, j)
      GROUP BY dataset),
z AS (SELECT p.row_id, p.dataset, p.target, p.is_train,
             list_transform(p.features, lambda x, i: (x - s.means[i]) / s.stds[i]) AS features
      FROM p JOIN s USING (dataset)),
d AS (SELECT q.row_id, q.dataset, q.target, t.target AS neighbor_target, t.row_id AS neighbor_id,
             {EUCLIDEAN} AS distance
      FROM z q JOIN z t ON q.dataset = t.dataset AND NOT q.is_train AND t.is_train),
r AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY distance, neighbor_id) AS rank FROM d)
SELECT row_id, dataset, any_value(target) AS target, avg(neighbor_target) AS prediction
FROM r WHERE rank <= 5 GROUP BY row_id, dataset
"""


def _fold_neighbors(rows: str, y: str) -> str:
    """Each held-out row of each fold with its five nearest training rows of that fold."""
    return f"""
WITH f AS ({fold_sides(rows, y)}),
d AS (SELECT q.dataset, q.cv, q.row_id AS query_id, q.{y} AS truth, t.row_id AS neighbor_id, t.{y} AS value,
             {EUCLIDEAN} AS distance
      FROM f q JOIN f t ON q.dataset = t.dataset AND q.cv = t.cv AND q.role = 'test' AND t.role = 'train')
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, cv, query_id ORDER BY distance, neighbor_id)
                         AS rank FROM d)
WHERE rank <= 5
"""


KNN_CV_ACCURACY = f"""
WITH v AS (SELECT dataset, cv, query_id, truth, value AS label, count(*) AS votes
           FROM ({_fold_neighbors(CLEAN_ROWS, "label")}) GROUP BY ALL),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, cv, query_id ORDER BY votes DESC, label)
                               AS place FROM v) WHERE place = 1),
a AS (SELECT dataset, cv, avg(CASE WHEN truth = label THEN 1.0 ELSE 0.0 END) AS acc FROM p GROUP BY dataset, cv)
SELECT dataset, count(*)::INT AS folds, avg(acc) AS mean_accuracy FROM a GROUP BY dataset
"""

_CLEAN_TARGETS = _TARGET_PARTS.replace("SELECT *, pos < floor(n * 8e-1) AS is_train FROM p",
                                       "SELECT row_id, dataset, features, target FROM c")

KNN_CV_R2 = f"""
WITH p AS (SELECT dataset, cv, query_id, any_value(truth) AS target, avg(value) AS prediction
           FROM ({_fold_neighbors(_CLEAN_TARGETS, "target")}) GROUP BY dataset, cv, query_id),
f AS (SELECT dataset, cv, sum(pow(prediction - target, 2)) AS res, var_pop(target) * count(*) AS tot
      FROM p GROUP BY dataset, cv),
r AS (SELECT dataset, CASE WHEN tot = 0 THEN NULL ELSE 1 - res / tot END AS r2 FROM f)
SELECT dataset, count(r2)::INT AS folds, avg(r2) AS mean_r2 FROM r GROUP BY dataset
"""

# Held-out accuracy of every nearest-neighbour configuration of the grid: the 80/20 split of the
# clean labelled rows, features scaled with training statistics when the configuration scales.
def grid_accuracy(scaling: str) -> str:
    """Accuracy per configuration and data set; ``scaling`` is the SQL condition for scaled features."""
    return f"""
WITH g AS (SELECT config_id, coalesce(k, 5) AS k, coalesce(distance, 'euclidean') AS distance,
                  CASE WHEN distance = 'minkowski' THEN coalesce(p_norm, 2.0) ELSE 2.0 END AS p,
                  coalesce(weighting, 'uniform') AS weighting, coalesce(sigma, 1.0) AS sigma, {scaling} AS scaling
           FROM param_grid WHERE model = 'knn'),
metric AS (SELECT DISTINCT distance, p, scaling FROM g),
parts AS (SELECT *, pos < floor(n * 8e-1) AS is_train
          FROM (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY row_id) - 1 AS pos,
                       count(*) OVER (PARTITION BY dataset) AS n FROM ({CLEAN_ROWS}))),
s AS (SELECT dataset, list(m ORDER BY j) AS means,
             list(CASE WHEN sd IS NULL OR sd < 1e-10 THEN 1.0 ELSE sd END ORDER BY j) AS stds
      FROM (SELECT dataset, j, avg(x) AS m, stddev_pop(x) AS sd
            FROM (SELECT dataset, unnest(features) AS x, generate_subscripts(features, 1) AS j
                  FROM parts WHERE is_train)
            GROUP BY dataset, j)
      GROUP BY dataset),
sides AS (SELECT p.row_id, p.dataset, p.label, p.is_train, false AS scaled, p.features FROM parts p
          UNION ALL
          SELECT p.row_id, p.dataset, p.label, p.is_train, true AS scaled,
                 list_transform(p.features, lambda x, i: (x - s.means[i]) / s.stds[i]) AS features
          FROM parts p JOIN s USING (dataset)),
d AS (SELECT m.distance AS metric, m.p, m.scaling, q.dataset, q.row_id AS query_id, q.label AS truth,
             t.row_id AS neighbor_id, t.label,
             CASE m.distance
               WHEN 'manhattan' THEN {MANHATTAN}
               WHEN 'minkowski' THEN pow(list_sum({_TERMS.format('pow(abs(a - t.features[i]), m.p)')}), 1.0 / m.p)
               WHEN 'cosine' THEN {COSINE}
               ELSE {EUCLIDEAN} END AS dist
      FROM metric m JOIN sides q ON q.scaled = m.scaling AND NOT q.is_train
      JOIN sides t ON t.scaled = m.scaling AND t.is_train AND t.dataset = q.dataset),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY metric, p, scaling, query_id
                                                  ORDER BY dist, neighbor_id) AS rank FROM d)
      WHERE rank <= (SELECT max(k) FROM g)),
w AS (SELECT g.config_id, r.dataset, r.query_id, r.truth, r.label,
             sum(CASE g.weighting WHEN 'distance' THEN CASE WHEN r.dist < 1e-10 THEN 1e10 ELSE 1 / r.dist END
                                  WHEN 'gaussian' THEN exp(-(r.dist * r.dist) / (2 * g.sigma * g.sigma))
                                  ELSE 1.0 END) AS weight
      FROM r JOIN g ON g.distance = r.metric AND g.p = r.p AND g.scaling = r.scaling AND r.rank <= g.k
      GROUP BY g.config_id, r.dataset, r.query_id, r.truth, r.label),
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY config_id, query_id ORDER BY weight DESC, label)
                               AS place FROM w) WHERE place = 1)
SELECT config_id, dataset, avg(CASE WHEN truth = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM v GROUP BY config_id, dataset
"""


KNN_GRID_ACCURACY = grid_accuracy("coalesce(scaling, true)")
KNN_GRID_UNSCALED_ACCURACY = grid_accuracy("false")
