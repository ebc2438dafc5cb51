"""DuckDB SQL stating the final tables of the streaming jobs once they have caught up."""

from .loading_sql import CLASSIFICATION_LINES, REGRESSION_LINES, VECTOR_TARGET_LINES, XY_LINES
from .regression_sql import STORED_LOGISTIC_PROBABILITIES

# Latest version of every labelled row, counted per data set, UTC day of recorded_at and label.
DAILY_CLASS_COUNTS = """
WITH latest AS (SELECT * FROM feature_rows
                QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY recorded_at DESC) = 1)
SELECT dataset, CAST(recorded_at AS DATE) AS day, label, count(*)::BIGINT AS rows
FROM latest GROUP BY dataset, day, label
"""

# Every parsed line of the four loader kinds in one typed table.
TYPED_LINES = f"""
SELECT line_id, 'regression' AS kind, file_name, line_no, features, target FROM ({REGRESSION_LINES})
UNION ALL
SELECT line_id, 'nn_regression' AS kind, file_name, line_no, features, targets[1] AS target
FROM ({VECTOR_TARGET_LINES})
UNION ALL
SELECT line_id, 'classification' AS kind, file_name, line_no, features, label::DOUBLE AS target
FROM ({CLASSIFICATION_LINES})
UNION ALL
SELECT line_id, 'polynomial' AS kind, file_name, line_no, [x] AS features, y AS target FROM ({XY_LINES})
"""

# Probability and class of every point under every stored logistic model of its data set.
LOGISTIC_POINT_SCORES = f"""
SELECT model_id, point_id, probability, CASE WHEN probability >= 0.5 THEN 1 ELSE 0 END AS predicted
FROM ({STORED_LOGISTIC_PROBABILITIES})
"""
