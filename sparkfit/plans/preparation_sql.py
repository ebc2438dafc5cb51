"""DuckDB SQL stating what the preparation jobs return, over views named like the tables.

Used by the tests as an independent statement of each job's result.
"""

# Latest version of each labelled row and the first failing check (or 'ok').
CHECKED_ROWS = """
WITH latest AS (
  SELECT row_id, dataset, features, label, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY recorded_at DESC) AS rn FROM feature_rows)
  WHERE rn = 1
)
SELECT l.*, CASE
    WHEN l.features IS NULL THEN 'null_features'
    WHEN s.n_features IS NULL OR len(l.features) <> s.n_features THEN 'bad_width'
    WHEN list_bool_or(list_transform(l.features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'bad_value'
    WHEN l.label IS NULL THEN 'null_label'
    ELSE 'ok' END AS reason
FROM latest l LEFT JOIN dataset_specs s USING (dataset)
"""

CLEAN_ROWS = f"SELECT row_id, dataset, features, label, recorded_at FROM ({CHECKED_ROWS}) WHERE reason = 'ok'"

ROWS_PER_CHECK_RESULT = f"SELECT dataset, reason, count(*)::BIGINT AS rows FROM ({CHECKED_ROWS}) GROUP BY ALL"

CLEAN_TRAINING_ROWS = CLEAN_ROWS

DATASET_PROFILE = f"""
WITH c AS ({CLEAN_ROWS}),
per_class AS (SELECT dataset, label, count(*) AS k FROM c GROUP BY ALL),
top AS (SELECT dataset, arg_max(label, k * 1000000000 - label) AS top_class, max(k) AS top_k,
               count(*)::BIGINT AS n_classes FROM per_class GROUP BY dataset),
agg AS (SELECT dataset, count(*)::BIGINT AS n_rows, min(list_min(features)) AS min_value,
               max(list_max(features)) AS max_value FROM c GROUP BY dataset)
SELECT a.dataset, a.n_rows, s.n_features, t.n_classes, a.min_value, a.max_value, t.top_class::INT AS top_class,
       t.top_k / a.n_rows AS top_share
FROM agg a JOIN top t USING (dataset) JOIN dataset_specs s USING (dataset)
"""

CLASS_PRIORS = f"""
WITH c AS ({CLEAN_ROWS})
SELECT dataset, label, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS prior
FROM c GROUP BY dataset, label
"""

FIRST_FEATURE = f"SELECT row_id, dataset, features[1] AS x, label FROM ({CLEAN_ROWS}) WHERE len(features) > 0"

BINARY_INDICATORS = f"""
SELECT row_id, dataset, list_transform(features, lambda x: CASE WHEN x > 0.5 THEN 1 ELSE 0 END) AS bits, label
FROM ({CLEAN_ROWS})
"""

ONE_HOT_LABELS = f"""
WITH c AS ({CLEAN_ROWS}), w AS (SELECT dataset, greatest(max(label) + 1, 0) AS width FROM c GROUP BY dataset)
SELECT row_id, dataset,
       CASE WHEN width <= 0 THEN []::DOUBLE[]
            ELSE list_transform(range(width), lambda i: CASE WHEN i = label THEN 1.0 ELSE 0.0 END) END AS onehot
FROM c JOIN w USING (dataset)
"""

POSITIONS = f"""
SELECT *, (row_number() OVER (PARTITION BY dataset ORDER BY row_id) - 1)::BIGINT AS pos,
       count(*) OVER (PARTITION BY dataset) AS n
FROM ({CLEAN_ROWS})
"""

TRAIN_TEST_PARTS = f"""
SELECT row_id, dataset, pos, CASE WHEN pos < floor(n * 8e-1) THEN 'train' ELSE 'test' END AS part
FROM ({POSITIONS})
"""

FIVE_FOLDS = f"""
SELECT row_id, dataset, pos,
       CASE WHEN n // 5 > 0 AND pos < 5 * (n // 5) THEN (pos // (n // 5))::INT END AS fold
FROM ({POSITIONS})
"""

CLEAN_MULTI_ROWS = """
SELECT DISTINCT ON (row_id) m.row_id, m.dataset, m.features, m.targets
FROM multi_rows m JOIN dataset_specs s USING (dataset)
WHERE m.features IS NOT NULL AND m.targets IS NOT NULL
  AND len(m.features) = s.n_features AND len(m.targets) = s.n_outputs
  AND NOT list_bool_or(list_transform(m.features, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
  AND NOT list_bool_or(list_transform(m.targets, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
"""

VALIDATION_PARTS = f"""
WITH r AS (SELECT *, (row_number() OVER (PARTITION BY dataset ORDER BY row_id) - 1)::BIGINT AS pos,
                  count(*) OVER (PARTITION BY dataset) AS n FROM ({CLEAN_MULTI_ROWS}))
SELECT row_id, dataset, pos, CASE WHEN pos >= n - floor(n * 2e-1) THEN 'validation' ELSE 'train' END AS part FROM r
"""

SCALER = f"""
SELECT dataset, list(m ORDER BY j) AS means, list(CASE WHEN s IS NULL OR s < 1e-10 THEN 1.0 ELSE s END ORDER BY j) AS stds
FROM (SELECT dataset, j, avg(x) AS m, stddev_pop(x) AS s
      FROM (SELECT dataset, unnest(features) AS x, generate_subscripts(features, 1) AS j FROM ({CLEAN_ROWS}))
      GROUP BY dataset, j)
GROUP BY dataset
"""

STANDARDIZED_ROWS = f"""
SELECT c.row_id, c.dataset,
       list_transform(c.features, lambda x, i: (x - s.means[i]) / s.stds[i]) AS features, c.label
FROM ({CLEAN_ROWS}) c JOIN ({SCALER}) s USING (dataset)
"""

VALID_QUERY_ROWS = """
SELECT q.row_id, q.dataset, q.features FROM query_rows q JOIN dataset_specs d USING (dataset)
WHERE q.features IS NOT NULL AND len(q.features) = d.n_features
  AND NOT list_bool_or(list_transform(q.features, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
"""

SCALED_QUERY_ROWS = f"""
SELECT q.row_id, q.dataset, list_transform(q.features, lambda x, i: (x - s.means[i]) / s.stds[i]) AS features
FROM ({VALID_QUERY_ROWS}) q JOIN ({SCALER}) s USING (dataset)
"""

CLEAN_POINTS = """
SELECT DISTINCT ON (point_id) point_id, dataset, x, y FROM xy_points
WHERE x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x) AND y IS NOT NULL AND NOT isnan(y) AND NOT isinf(y)
"""

SQUARED_FEATURE_POWERS = f"""
WITH p AS ({CLEAN_POINTS}),
s AS (SELECT dataset, avg(x) AS m, CASE WHEN stddev_pop(x) < 1e-10 THEN 1.0 ELSE stddev_pop(x) END AS sd
      FROM p GROUP BY dataset)
SELECT point_id, dataset, [1.0, (x - m) / sd, pow((x - m) / sd, 2)] AS powers, y FROM p JOIN s USING (dataset)
"""


def fold_sides(rows: str, y: str) -> str:
    """Per (dataset, cv): every row outside fold cv (role 'train') and fold cv's rows (role 'test').

    ``rows`` yields row_id, dataset, features and column ``y``. Folds are five contiguous runs by
    row_id (the remainder always trains); both sides are scaled with the training side's means and
    population deviations (below 1e-10 taken as 1).
    """
    return f"""
WITH r AS (SELECT *, CASE WHEN n // 5 > 0 AND pos < 5 * (n // 5) THEN pos // (n // 5) END AS fold
           FROM (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY row_id) - 1 AS pos,
                        count(*) OVER (PARTITION BY dataset) AS n FROM ({rows}))),
cv AS (SELECT DISTINCT dataset, fold AS cv FROM r WHERE fold IS NOT NULL),
sides AS (SELECT cv.cv, CASE WHEN r.fold = cv.cv THEN 'test' ELSE 'train' END AS role, r.*
          FROM cv JOIN r ON r.dataset = cv.dataset),
s AS (SELECT dataset, cv, list(m ORDER BY j) AS means,
             list(CASE WHEN sd IS NULL OR sd < 1e-10 THEN 1.0 ELSE sd END ORDER BY j) AS stds
      FROM (SELECT dataset, cv, j, avg(x) AS m, stddev_pop(x) AS sd
            FROM (SELECT dataset, cv, unnest(features) AS x, generate_subscripts(features, 1) AS j
                  FROM sides WHERE role = 'train')
            GROUP BY dataset, cv, j)
      GROUP BY dataset, cv)
SELECT sides.dataset, sides.cv, sides.role, sides.row_id, sides.{y},
       list_transform(sides.features, lambda x, i: (x - s.means[i]) / s.stds[i]) AS features
FROM sides JOIN s USING (dataset, cv)
"""
