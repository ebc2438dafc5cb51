"""DuckDB SQL stating what the stored-model scoring and evaluation jobs return."""

XY_FOR_SCORING = """
SELECT DISTINCT ON (point_id) point_id, dataset, x, y FROM xy_points
WHERE x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)
"""

STORED_REGRESSION_PREDICTIONS = f"""
SELECT m.model_id, p.point_id, p.y, m.degree,
       list_sum(list_transform(m.coefficients, lambda c, i: c * pow((p.x - m.x_mean) / m.x_std, i - 1)))
         * m.y_std + m.y_mean AS prediction
FROM ({XY_FOR_SCORING}) p JOIN saved_models m USING (dataset)
WHERE m.family IN ('linear', 'polynomial')
"""

SAVED_REGRESSION_SCORES = f"SELECT model_id, point_id, prediction FROM ({STORED_REGRESSION_PREDICTIONS})"

SAVED_REGRESSION_METRICS = f"""
WITH s AS (SELECT * FROM ({STORED_REGRESSION_PREDICTIONS}) WHERE y IS NOT NULL AND NOT isnan(y) AND NOT isinf(y)),
a AS (SELECT model_id, count(*)::BIGINT AS n, avg(pow(prediction - y, 2)) AS mse, avg(abs(prediction - y)) AS mae,
             sum(pow(prediction - y, 2)) AS res, var_pop(y) * count(*) AS tot, any_value(degree) AS degree
      FROM s GROUP BY model_id),
r AS (SELECT *, CASE WHEN tot = 0 THEN NULL ELSE 1 - res / tot END AS r2 FROM a)
SELECT model_id, n, mse, mae, r2,
       CASE WHEN n <= degree + 1 THEN r2 ELSE 1 - (1 - r2) * (n - 1) / (n - degree - 1) END AS adjusted_r2
FROM r
"""

STORED_LOGISTIC_PROBABILITIES = """
WITH p AS (SELECT DISTINCT ON (point_id) point_id, dataset, x, label FROM binary_points
           WHERE x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)),
s AS (SELECT m.model_id, p.point_id, p.label,
             m.coefficients[2] * (p.x - m.x_mean) / m.x_std + m.coefficients[1] AS s
      FROM p JOIN saved_models m USING (dataset) WHERE m.family = 'logistic')
SELECT model_id, point_id, label,
       CASE WHEN s > 500 THEN 1.0 WHEN s < -500 THEN 0.0 ELSE 1 / (1 + exp(-s)) END AS probability
FROM s
"""

LOGISTIC_PROBABILITIES = f"SELECT model_id, point_id, probability FROM ({STORED_LOGISTIC_PROBABILITIES})"

LOGISTIC_CLASSES = f"""
SELECT model_id, point_id, CASE WHEN probability >= 0.5 THEN 1 ELSE 0 END AS predicted
FROM ({STORED_LOGISTIC_PROBABILITIES})
"""

SAVED_LOGISTIC_METRICS = f"""
WITH s AS (SELECT *, CASE WHEN probability >= 0.5 THEN 1 ELSE 0 END AS predicted
           FROM ({STORED_LOGISTIC_PROBABILITIES}) WHERE label IN (0, 1)),
a AS (SELECT model_id, count(*)::BIGINT AS n, avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS accuracy,
             sum(CASE WHEN predicted = 1 AND label = 1 THEN 1 ELSE 0 END) AS tp,
             sum(CASE WHEN predicted = 1 AND label <> 1 THEN 1 ELSE 0 END) AS fp,
             sum(CASE WHEN predicted <> 1 AND label = 1 THEN 1 ELSE 0 END) AS fn,
             avg(CASE WHEN label = 1 THEN -ln(probability + 1e-8) ELSE -ln(1 - probability + 1e-8) END) AS log_loss
      FROM s GROUP BY model_id),
b AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM a)
SELECT model_id, n, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1, log_loss
FROM b
"""

# Scores of the clean points under each stored logistic model; the first 80 percent by point_id train.
_LOGISTIC_SCORES = """
WITH c AS (SELECT DISTINCT ON (point_id) point_id, dataset, x, label FROM binary_points
           WHERE x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x) AND label IN (0, 1)),
p AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY point_id) - 1
                  < floor(count(*) OVER (PARTITION BY dataset) * 8e-1) AS is_train FROM c),
s AS (SELECT m.model_id, m.dataset, p.is_train, p.label,
             m.coefficients[2] * (p.x - m.x_mean) / m.x_std + m.coefficients[1] AS score
      FROM p JOIN saved_models m USING (dataset) WHERE m.family = 'logistic')
SELECT * FROM s WHERE model_id NOT IN (SELECT model_id FROM s WHERE score IS NULL OR isnan(score) OR isinf(score))
"""

# The area under the curve comes from the mean ranks of the label-1 points.
BEST_DECISION_THRESHOLDS = f"""
WITH s AS ({_LOGISTIC_SCORES}),
a AS (SELECT model_id, score, sum(label) OVER w AS tp, count(*) OVER w AS said, sum(label) OVER (PARTITION BY model_id) AS ones
      FROM s WHERE is_train
      WINDOW w AS (PARTITION BY model_id ORDER BY score DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
b AS (SELECT DISTINCT ON (model_id) model_id, score AS threshold FROM a WHERE ones > 0
      ORDER BY model_id, 2 * tp / (said + ones) DESC, score DESC),
t AS (SELECT s.*, b.threshold, rank() OVER (PARTITION BY model_id ORDER BY score)
             + (count(*) OVER (PARTITION BY model_id, score) - 1) / 2 AS place
      FROM s JOIN b USING (model_id) WHERE NOT is_train),
n AS (SELECT model_id, dataset, threshold, sum(label) AS ones, sum(1 - label) AS zeros,
             sum(label) FILTER (score >= threshold) AS tp, count(*) FILTER (score >= threshold) AS said,
             sum(label) FILTER (score >= 0) AS tp0, count(*) FILTER (score >= 0) AS said0,
             sum(place) FILTER (label = 1) AS places FROM t GROUP BY ALL)
SELECT model_id, dataset, threshold,
       CASE WHEN said + ones = 0 THEN 0.0 ELSE 2 * coalesce(tp, 0) / (said + ones) END AS f1,
       CASE WHEN said0 + ones = 0 THEN 0.0 ELSE 2 * coalesce(tp0, 0) / (said0 + ones) END AS default_f1,
       CASE WHEN ones * zeros > 0 THEN (places - ones * (ones + 1) / 2) / (ones * zeros) END AS auc
FROM n
"""
