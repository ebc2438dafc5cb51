"""DuckDB SQL stating what the naive Bayes fitting jobs return."""

from .preparation_sql import CLEAN_ROWS, POSITIONS, VALID_QUERY_ROWS, fold_sides

TRAINING_ROWS = f"SELECT * FROM ({POSITIONS}) WHERE pos < floor(n * 8e-1)"

TRAINING_CELLS = f"""
SELECT dataset, label, j - 1 AS feature_idx, x
FROM (SELECT dataset, label, unnest(features) AS x, generate_subscripts(features, 1) AS j FROM ({TRAINING_ROWS}))
"""

TRAINING_PRIORS = f"""
SELECT dataset, label, count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS prior
FROM ({TRAINING_ROWS}) GROUP BY dataset, label
"""

GAUSSIAN_CLASS_STATISTICS = f"""
WITH cells AS ({TRAINING_CELLS}),
sc AS (SELECT dataset, feature_idx, avg(x) AS m,
              CASE WHEN stddev_pop(x) < 1e-10 THEN 1.0 ELSE stddev_pop(x) END AS sd
       FROM cells GROUP BY dataset, feature_idx)
SELECT c.dataset, c.label, c.feature_idx::INT AS feature_idx, avg((c.x - sc.m) / sc.sd) AS mean,
       greatest(var_pop((c.x - sc.m) / sc.sd), 1e-9) AS variance, any_value(p.prior) AS prior
FROM cells c JOIN sc USING (dataset, feature_idx) JOIN ({TRAINING_PRIORS}) p USING (dataset, label)
GROUP BY c.dataset, c.label, c.feature_idx
"""

MULTINOMIAL_PROBABILITIES = f"""
WITH cells AS ({TRAINING_CELLS}),
s AS (SELECT dataset, label, feature_idx, sum(x) AS s FROM cells GROUP BY ALL),
w AS (SELECT dataset, label, sum(s) AS sc, count(*) AS d FROM s GROUP BY ALL)
SELECT s.dataset, s.label, s.feature_idx::INT AS feature_idx, (s.s + 1.0) / (w.sc + 1.0 * w.d) AS p, p.prior
FROM s JOIN w USING (dataset, label) JOIN ({TRAINING_PRIORS}) p USING (dataset, label)
"""

BERNOULLI_PROBABILITIES = f"""
WITH cells AS ({TRAINING_CELLS})
SELECT c.dataset, c.label, c.feature_idx::INT AS feature_idx,
       (sum(CASE WHEN c.x > 0.5 THEN 1 ELSE 0 END) + 1.0) / (count(*) + 2.0) AS p, any_value(p.prior) AS prior
FROM cells c JOIN ({TRAINING_PRIORS}) p USING (dataset, label)
GROUP BY c.dataset, c.label, c.feature_idx
"""

GAUSSIAN_FEATURE_IMPORTANCE = f"""
SELECT dataset, feature_idx, 1 / (avg(variance) + 1e-10) AS importance
FROM ({GAUSSIAN_CLASS_STATISTICS}) GROUP BY dataset, feature_idx
"""

# Multinomial and Bernoulli importance: population variance across classes of each feature's probability.
MULTINOMIAL_FEATURE_IMPORTANCE = f"""
SELECT dataset, feature_idx, var_pop(p) AS importance FROM ({MULTINOMIAL_PROBABILITIES}) GROUP BY dataset, feature_idx
"""

BERNOULLI_FEATURE_IMPORTANCE = f"""
SELECT dataset, feature_idx, var_pop(p) AS importance FROM ({BERNOULLI_PROBABILITIES}) GROUP BY dataset, feature_idx
"""


def gaussian_posteriors(rows: str) -> str:
    """Predicted label, classes and posteriors of ``rows`` (row_id, dataset, label, features) under the fitted models."""
    return f"""
WITH sc AS (SELECT dataset, feature_idx, avg(x) AS m,
              CASE WHEN stddev_pop(x) < 1e-10 THEN 1.0 ELSE stddev_pop(x) END AS sd
       FROM ({TRAINING_CELLS}) GROUP BY dataset, feature_idx),
cells AS (SELECT row_id, dataset, label, unnest(features) AS x, generate_subscripts(features, 1) - 1 AS feature_idx
          FROM ({rows})),
z AS (SELECT c.row_id, c.dataset, c.label, c.feature_idx, (c.x - sc.m) / sc.sd AS z
      FROM cells c JOIN sc USING (dataset, feature_idx)),
scores AS (SELECT z.row_id, z.dataset, z.label, g.label AS cls,
                  ln(g.prior) + sum(-pow(z.z - g.mean, 2) / (2 * g.variance) - 0.5 * ln(2 * pi() * g.variance)) AS score
           FROM z JOIN ({GAUSSIAN_CLASS_STATISTICS}) g USING (dataset, feature_idx)
           GROUP BY z.row_id, z.dataset, z.label, g.label, g.prior),
s AS (SELECT *, exp(score - max(score) OVER (PARTITION BY row_id)) AS e FROM scores),
p AS (SELECT *, e / sum(e) OVER (PARTITION BY row_id) AS post,
             row_number() OVER (PARTITION BY row_id ORDER BY score DESC, cls) AS place FROM s)
SELECT row_id, dataset, label, max(CASE WHEN place = 1 THEN cls END)::INT AS predicted,
       list(cls ORDER BY cls)::INT[] AS classes, list(post ORDER BY cls) AS probabilities,
       max(CASE WHEN cls = label THEN post END) AS true_post, max(post) AS top_post
FROM p GROUP BY row_id, dataset, label
"""


GAUSSIAN_POSTERIORS = gaussian_posteriors(f"SELECT * FROM ({POSITIONS}) WHERE pos >= floor(n * 8e-1)")

NEW_ROW_CLASSES = f"""
SELECT row_id, dataset, predicted, classes, probabilities
FROM ({gaussian_posteriors(f"SELECT *, NULL::INT AS label FROM ({VALID_QUERY_ROWS})")})
"""

GAUSSIAN_PREDICTIONS = f"SELECT row_id, dataset, label, predicted FROM ({GAUSSIAN_POSTERIORS})"

GAUSSIAN_CLASS_POSTERIORS = f"SELECT row_id, classes, probabilities FROM ({GAUSSIAN_POSTERIORS})"

MEAN_LOG_POSTERIOR = f"""
SELECT dataset, count(*)::BIGINT AS n, avg(coalesce(ln(true_post + 1e-15), 0.0)) AS value
FROM ({GAUSSIAN_POSTERIORS}) GROUP BY dataset
"""

MACRO_REPORT = f"""
WITH s AS ({GAUSSIAN_POSTERIORS}),
c AS (SELECT DISTINCT dataset, unnest(classes) AS cls FROM s),
k AS (SELECT c.dataset, c.cls,
             count(CASE WHEN s.label = c.cls AND s.predicted = c.cls THEN 1 END) AS tp,
             count(CASE WHEN s.predicted = c.cls AND s.label IS DISTINCT FROM c.cls THEN 1 END) AS fp,
             count(CASE WHEN s.label = c.cls AND s.predicted <> c.cls THEN 1 END) AS fn
      FROM c JOIN s USING (dataset) GROUP BY c.dataset, c.cls),
m AS (SELECT *, tp / (tp + fp + 1e-15) AS p, tp / (tp + fn + 1e-15) AS r FROM k)
SELECT dataset, sum(tp) / (sum(tp) + sum(fp) + sum(fn)) AS accuracy, avg(p) AS precision, avg(r) AS recall,
       avg(2 * p * r / (p + r + 1e-15)) AS f1
FROM m GROUP BY dataset
"""

CONFIDENCE_BY_OUTCOME = f"""
SELECT dataset, coalesce(avg(CASE WHEN label = predicted THEN top_post END), 0.0) AS correct_confidence,
       coalesce(avg(CASE WHEN label <> predicted THEN top_post END), 0.0) AS wrong_confidence
FROM ({GAUSSIAN_POSTERIORS}) GROUP BY dataset
"""

# Gaussian naive Bayes refitted on each fold's training side and scored on its held-out rows.
GAUSSIAN_CV_ACCURACY = f"""
WITH f AS ({fold_sides(CLEAN_ROWS, "label")}),
tc AS (SELECT dataset, cv, label, unnest(features) AS z, generate_subscripts(features, 1) AS j
       FROM f WHERE role = 'train'),
pri AS (SELECT dataset, cv, label, count(*) / sum(count(*)) OVER (PARTITION BY dataset, cv) AS prior
        FROM f WHERE role = 'train' GROUP BY dataset, cv, label),
g AS (SELECT dataset, cv, label, j, avg(z) AS mean, greatest(var_pop(z), 1e-9) AS variance
      FROM tc GROUP BY dataset, cv, label, j),
qc AS (SELECT dataset, cv, row_id, label AS truth, unnest(features) AS z, generate_subscripts(features, 1) AS j
       FROM f WHERE role = 'test'),
sc AS (SELECT qc.dataset, qc.cv, qc.row_id, qc.truth, g.label,
              ln(any_value(pri.prior)) + sum(-pow(qc.z - g.mean, 2) / (2 * g.variance)
                                             - 0.5 * ln(2 * pi() * g.variance)) AS score
       FROM qc JOIN g USING (dataset, cv, j) JOIN pri USING (dataset, cv, label)
       GROUP BY qc.dataset, qc.cv, qc.row_id, qc.truth, g.label),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, cv, row_id ORDER BY score DESC, label)
                               AS place FROM sc) WHERE place = 1),
a AS (SELECT dataset, cv, avg(CASE WHEN truth = label THEN 1.0 ELSE 0.0 END) AS acc FROM p GROUP BY dataset, cv)
SELECT dataset, count(*)::INT AS folds, avg(acc) AS mean_accuracy FROM a GROUP BY dataset
"""

# Cross-validated accuracy of every naive Bayes configuration of the grid: per configuration its
# folds, model type, smoothing (alpha 0 for none) and scaling; each fold's model is refitted on the
# other rows. Missing options take the defaults gaussian, laplace with alpha 1, 5 folds and
# scaling for the Gaussian model only. A multinomial class whose smoothed value is negative for a
# present feature has no defined score and never wins, like one scored minus infinity.
NB_GRID_ACCURACY = f"""
WITH g AS (SELECT config_id, coalesce(nb_type, 'gaussian') AS nb_type,
                  CASE WHEN coalesce(smoothing, 'laplace') = 'none' THEN 0.0 ELSE coalesce(alpha, 1.0) END AS alpha,
                  coalesce(folds, 5) AS kf, coalesce(scaling, coalesce(nb_type, 'gaussian') = 'gaussian') AS scaling
           FROM param_grid WHERE model = 'naive_bayes'),
p AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY row_id) - 1 AS pos,
             count(*) OVER (PARTITION BY dataset) AS n FROM ({CLEAN_ROWS})),
rf AS (SELECT fk.kf, p.*, CASE WHEN n // fk.kf > 0 AND pos < fk.kf * (n // fk.kf) THEN pos // (n // fk.kf) END AS fold
       FROM (SELECT DISTINCT kf FROM g) fk, p),
cv AS (SELECT DISTINCT kf, dataset, fold AS cv FROM rf WHERE fold IS NOT NULL),
cells AS (SELECT cv.kf, cv.cv, rf.dataset, rf.fold IS NOT DISTINCT FROM cv.cv AS held_out, rf.row_id, rf.label,
                 unnest(rf.features) AS x, generate_subscripts(rf.features, 1) AS j
          FROM cv JOIN rf ON rf.kf = cv.kf AND rf.dataset = cv.dataset),
sc AS (SELECT kf, cv, dataset, j, avg(x) AS m, CASE WHEN stddev_pop(x) < 1e-10 THEN 1.0 ELSE stddev_pop(x) END AS sd
       FROM cells WHERE NOT held_out GROUP BY kf, cv, dataset, j),
cc AS (SELECT g.config_id, g.nb_type, g.alpha, c.kf, c.cv, c.dataset, c.held_out, c.row_id, c.label, c.j,
              CASE WHEN g.scaling THEN (c.x - sc.m) / sc.sd ELSE c.x END AS z
       FROM g JOIN cells c ON c.kf = g.kf
       JOIN sc ON sc.kf = c.kf AND sc.cv = c.cv AND sc.dataset = c.dataset AND sc.j = c.j),
pri AS (SELECT config_id, cv, dataset, label, count(*) / sum(count(*)) OVER (PARTITION BY config_id, cv, dataset) AS prior
        FROM (SELECT DISTINCT config_id, cv, dataset, row_id, label FROM cc WHERE NOT held_out)
        GROUP BY config_id, cv, dataset, label),
st AS (SELECT config_id, any_value(nb_type) AS nb_type, any_value(alpha) AS alpha, cv, dataset, label, j,
              avg(z) AS mean, greatest(var_pop(z), 1e-9) AS variance, sum(z) AS s,
              count(CASE WHEN z > 0.5 THEN 1 END) AS ones, count(*) AS cnt
       FROM cc WHERE NOT held_out GROUP BY config_id, cv, dataset, label, j),
mo AS (SELECT *, CASE nb_type
                   WHEN 'multinomial' THEN (s + alpha) / (sum(s) OVER (PARTITION BY config_id, cv, dataset, label)
                                                          + alpha * count(*) OVER (PARTITION BY config_id, cv, dataset, label))
                   WHEN 'bernoulli' THEN (ones + alpha) / (cnt + 2 * alpha) END AS pr
       FROM st),
scores AS (SELECT q.config_id, q.cv, q.dataset, q.row_id, q.label AS truth, mo.label,
                  ln(any_value(pri.prior)) + sum(CASE mo.nb_type
                    WHEN 'multinomial' THEN CASE WHEN q.z <= 0 THEN 0.0 WHEN mo.pr > 0 THEN q.z * ln(mo.pr)
                                                 WHEN mo.pr = 0 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END
                    WHEN 'bernoulli' THEN CASE WHEN q.z > 0.5 THEN ln(mo.pr) ELSE ln(1 - mo.pr) END
                    ELSE -pow(q.z - mo.mean, 2) / (2 * mo.variance) - 0.5 * ln(2 * pi() * mo.variance) END) AS score
           FROM cc q JOIN mo USING (config_id, cv, dataset, j)
           JOIN pri ON pri.config_id = q.config_id AND pri.cv = q.cv AND pri.dataset = q.dataset
                   AND pri.label = mo.label
           WHERE q.held_out
           GROUP BY q.config_id, q.cv, q.dataset, q.row_id, q.label, mo.label),
best AS (SELECT * FROM (SELECT *, row_number() OVER (
                                    PARTITION BY config_id, cv, row_id
                                    ORDER BY CASE WHEN isnan(score) THEN '-inf'::DOUBLE ELSE score END DESC, label)
                                  AS place FROM scores) WHERE place = 1),
acc AS (SELECT config_id, dataset, cv, avg(CASE WHEN truth = label THEN 1.0 ELSE 0.0 END) AS a
        FROM best GROUP BY config_id, dataset, cv)
SELECT config_id, dataset, avg(a) AS mean_accuracy FROM acc GROUP BY config_id, dataset
"""
