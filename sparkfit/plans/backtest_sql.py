"""DuckDB SQL stating what the monthly backtest returns: every month's training table is rebuilt and refitted."""

_VALID = """r.features IS NOT NULL AND len(r.features) = s.n_features AND r.label IS NOT NULL
  AND NOT list_bool_or(list_transform(r.features, lambda x: x IS NULL OR isnan(x) OR isinf(x)))"""

ACCURACY_BY_MONTH = f"""
WITH v AS (SELECT *, recorded_at AT TIME ZONE 'UTC' AS seen FROM feature_rows),
latest AS (SELECT row_id, arg_max(dataset, seen) AS dataset, arg_max({{'f': features}}, seen).f AS features,
                  arg_max({{'l': label}}, seen).l AS label, date_trunc('month', min(seen))::DATE AS month FROM v GROUP BY row_id),
tests AS (SELECT r.* FROM latest r JOIN dataset_specs s USING (dataset) WHERE {_VALID}),
months AS (SELECT DISTINCT month FROM tests),
known AS (SELECT m.month, v.row_id, arg_max(v.dataset, seen) AS dataset, arg_max({{'f': v.features}}, seen).f AS features,
                 arg_max({{'l': v.label}}, seen).l AS label FROM months m JOIN v ON v.seen < m.month GROUP BY ALL),
train AS (SELECT r.* FROM known r JOIN dataset_specs s USING (dataset) WHERE {_VALID}),
x AS (SELECT month, dataset, row_id, label, unnest(features) AS x, generate_subscripts(features, 1) AS j FROM train),
sc AS (SELECT month, dataset, j, avg(x) AS m, CASE WHEN stddev_pop(x) < 1e-10 THEN 1.0 ELSE stddev_pop(x) END AS sd FROM x GROUP BY ALL),
c AS (SELECT month, dataset, label, j, avg((x - m) / sd) AS mean, greatest(var_pop((x - m) / sd), 1e-9) AS var, count(*) AS n
      FROM x JOIN sc USING (month, dataset, j) GROUP BY ALL),
sizes AS (SELECT month, dataset, count(*) AS n_train FROM train GROUP BY ALL),
t AS (SELECT month, dataset, row_id, label, unnest(features) AS x, generate_subscripts(features, 1) AS j FROM tests),
scores AS (SELECT month, dataset, row_id, t.label, c.label AS cls,
                  ln(any_value(c.n / n_train)) + sum(-pow((x - m) / sd - mean, 2) / (2 * var) - 0.5 * ln(2 * pi() * var)) AS score
           FROM t JOIN sc USING (month, dataset, j) JOIN c USING (month, dataset, j) JOIN sizes USING (month, dataset) GROUP BY ALL),
said AS (SELECT DISTINCT ON (row_id) row_id, cls FROM scores ORDER BY row_id, score DESC, cls)
SELECT dataset, month, coalesce(any_value(n_train), 0)::BIGINT AS n_train, count(*)::BIGINT AS n_test,
       CASE WHEN any_value(n_train) > 0 THEN avg(CASE WHEN cls = label THEN 1.0 ELSE 0.0 END) END AS accuracy
FROM tests LEFT JOIN sizes USING (month, dataset) LEFT JOIN said USING (row_id) GROUP BY dataset, month
"""
