"""DuckDB SQL stating what the stored-network jobs return: a forward pass and losses over it."""

from .preparation_sql import CLEAN_MULTI_ROWS, CLEAN_ROWS

# Per (net, layer): weight rows W[out][in], biases b[out] and the activation. A position stored
# more than once keeps its entry with the largest param_id; a position never stored is 0.
_LAYERS = """
WITH p AS (SELECT * FROM net_params
           QUALIFY row_number() OVER (PARTITION BY net, layer, in_idx, out_idx ORDER BY param_id DESC) = 1),
d AS (SELECT net, layer, any_value(activation) AS act, coalesce(max(in_idx), -1) + 1 AS n_in,
             max(out_idx) + 1 AS n_out, map(list({'i': coalesce(in_idx, -1), 'o': out_idx}), list(value)) AS m
      FROM p GROUP BY net, layer)
SELECT net, layer, act,
       list_transform(range(n_out), lambda o: list_transform(range(n_in), lambda i: coalesce(m[{'i': i, 'o': o}], 0.0)))
         AS w,
       list_transform(range(n_out), lambda o: coalesce(m[{'i': -1, 'o': o}], 0.0)) AS b
FROM d
"""

# Rows a net scores: its data set's clean multi-output rows when it has any, else its clean labelled rows.
_NET_ROWS = f"""
WITH nets AS (SELECT DISTINCT net, dataset FROM net_params),
m AS ({CLEAN_MULTI_ROWS}),
multi_sets AS (SELECT DISTINCT dataset FROM multi_rows)
SELECT n.net, m.row_id, m.features, m.targets, NULL::INT AS label FROM nets n JOIN m USING (dataset)
UNION ALL
SELECT n.net, c.row_id, c.features, NULL::DOUBLE[] AS targets, c.label FROM nets n JOIN ({CLEAN_ROWS}) c USING (dataset)
WHERE n.dataset NOT IN (SELECT dataset FROM multi_sets)
"""

_PRE = "list_transform(l.b, lambda bias, o: bias + list_sum(list_transform(h.v, lambda x, i: x * l.w[o][i])))"

NET_OUTPUTS = f"""
WITH RECURSIVE l AS ({_LAYERS}),
r AS ({_NET_ROWS}),
h(net, row_id, layer, v) AS (
  SELECT net, row_id, 0, features FROM r
  UNION ALL
  SELECT h.net, h.row_id, l.layer,
         CASE l.act
           WHEN 'relu' THEN list_transform({_PRE}, lambda z: greatest(z, 0.0))
           WHEN 'leaky_relu' THEN list_transform({_PRE}, lambda z: CASE WHEN z > 0 THEN z ELSE 0.01 * z END)
           WHEN 'sigmoid' THEN list_transform({_PRE}, lambda z: 1 / (1 + exp(-least(greatest(z, -500.0), 500.0))))
           WHEN 'tanh' THEN list_transform({_PRE}, lambda z: tanh(least(greatest(z, -500.0), 500.0)))
           WHEN 'softmax' THEN list_transform(list_transform({_PRE}, lambda z: z - list_max({_PRE})),
                                              lambda e: exp(e))
           ELSE {_PRE} END
  FROM h JOIN l ON l.net = h.net AND l.layer = h.layer + 1
),
last AS (SELECT net, max(layer) AS layer FROM net_params GROUP BY net),
o AS (SELECT h.net, h.row_id, CASE WHEN l.act = 'softmax' THEN list_transform(h.v, lambda e: e / list_sum(h.v))
                                   ELSE h.v END AS outputs
      FROM h JOIN last USING (net, layer) JOIN l USING (net, layer))
SELECT o.net, o.row_id, o.outputs, r.targets, r.label FROM o JOIN r USING (net, row_id)
"""

NET_PREDICTIONS = f"SELECT net, row_id, outputs FROM ({NET_OUTPUTS})"

NET_CLASSES = f"""
SELECT net, row_id, label, (list_position(outputs, list_max(outputs)) - 1)::INT AS predicted,
       list_max(outputs) AS confidence
FROM ({NET_OUTPUTS}) WHERE label IS NOT NULL
"""


def _mean_cell_loss(term: str) -> str:
    """Mean over rows and outputs of ``term`` (in output p and target {t}) per net on multi-output rows."""
    cell = term.format(t="targets[k]")
    return f"""
SELECT net, count(*)::BIGINT AS n,
       sum(list_sum(list_transform(outputs, lambda p, k: {cell}))) / sum(len(outputs)) AS value
FROM ({NET_OUTPUTS}) WHERE targets IS NOT NULL GROUP BY net
"""


SQUARED_ERROR = _mean_cell_loss("pow(p - {t}, 2)")
HUBER_ONE = _mean_cell_loss("CASE WHEN abs(p - {t}) <= 1 THEN 0.5 * pow(p - {t}, 2) ELSE abs(p - {t}) - 0.5 END")
BINARY_LOG_LOSS = _mean_cell_loss(
    "-{t} * ln(least(greatest(p, 1e-15), 1 - 1e-15)) - (1 - {t}) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15))")

CATEGORICAL_LOG_LOSS = f"""
SELECT net, count(*)::BIGINT AS n,
       avg(CASE WHEN label >= 0 AND label < len(outputs)
                THEN -ln(least(greatest(outputs[label + 1], 1e-15), 1 - 1e-15)) ELSE 0.0 END) AS value
FROM ({NET_OUTPUTS}) WHERE label IS NOT NULL GROUP BY net
"""

POOLED_R2 = f"""
WITH s AS (SELECT * FROM ({NET_OUTPUTS}) WHERE targets IS NOT NULL),
c AS (SELECT net, row_id, unnest(outputs) AS p, unnest(targets) AS t, generate_subscripts(outputs, 1) AS k FROM s),
per AS (SELECT net, k, sum(pow(t - p, 2)) AS res, var_pop(t) * count(*) AS tot FROM c GROUP BY net, k),
n AS (SELECT net, count(*)::BIGINT AS n FROM s GROUP BY net)
SELECT net, any_value(n.n) AS n, CASE WHEN sum(tot) = 0 THEN NULL ELSE 1 - sum(res) / sum(tot) END AS value
FROM per JOIN n USING (net) GROUP BY net
"""
